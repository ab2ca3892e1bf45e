"""Comparing Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("job_postings", "posting_skills", "wage_predictions_a", "wage_predictions_b",
          "oes_national", "skill_taxonomy", "archive_files")


def plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if hasattr(v, "tolist"):
        return plain(v.tolist())
    return v


def _key(row):
    return repr(tuple(float(f"{x:.5g}") if isinstance(x, float) else x for x in row))


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(plain(x) for x in r) for r in cur.fetchall()]


def same_rows(left, right, rel=1e-9):
    """Multisets of rows equal, doubles up to a relative tolerance."""
    if len(left) != len(right):
        return False
    a = sorted((tuple(plain(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(plain(x) for x in r) for r in right), key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not (math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))):
                    return False
            elif x != y:
                return False
    return True


def assert_matches_sql(df, data_dir, sql):
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert same_rows(got, expected), f"{len(got)} rows from Spark, {len(expected)} from SQL"
