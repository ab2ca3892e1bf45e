"""Hand-worked cases: small invented postings and skills with known panels."""

import math

import pytest
from pyspark.sql import functions as F

from skillpanel.operators import cleaning, moments, panels, skills, survey, wages
from skillpanel.plans import pipeline
from skillpanel.sources.postings import POSTING_SCHEMA
from skillpanel.sources.skills import conform_skill_lines
from skillpanel.spec import PanelSpec

# Invented postings, all of January 2015: (job_id, soc, naics3, min/max salary, min/max hourly).
POSTINGS = [
    (1, "11-1021", 522, 80000.0, 100000.0, 40.0, 50.0),  # two skills in one cluster
    (2, "11-1021", 522, None, 60000.0, None, None),  # one bound; a skill without cluster
    (3, "15-1132", 511, 0.0, 0.0, 0.0, 0.0),  # single-row cell; zero wage
    (4, "55-1011", 928, None, None, None, None),  # military
    (5, None, 522, None, None, None, None),  # no occupation
    (6, "41-1011", None, 50000.0, 70000.0, 0.0, 0.0),  # no industry; zero hourly wage
    (7, "15-1132", 511, None, None, 30.0, None),  # no skills; hourly wage only
    (8, "41-2031", 452, None, None, None, None),  # posting whose skills have no cluster
]
SKILLS = [
    (1, "SQL", "Databases", "IT"),
    (1, "Indexing", "Databases", "IT"),
    (1, "Budgeting", "Budget", "Finance"),
    (2, "SQL", "Databases", "IT"),
    (2, "Teamwork", None, None),
    (3, "Py\tthon", "Scripting", "IT"),
    (3, None, "Databases", "IT"),
    (4, "SQL", "Databases", "IT"),
    (5, "SQL", "Databases", "IT"),
    (6, "SQL", "Databases", "IT"),
    (8, "Teamwork", None, None),
    (99, "SQL", "Databases", "IT"),
]


def make_postings(spark, rows=POSTINGS, t=2015, m=1):
    full = []
    for job_id, soc, naics3, lo, hi, hlo, hhi in rows:
        rec = {f.name: None for f in POSTING_SCHEMA.fields}
        rec.update(job_id=job_id, t=t, m=m, soc=soc, naics3=naics3, min_salary=lo, max_salary=hi,
                   min_hourly=hlo, max_hourly=hhi)
        full.append(tuple(rec[f.name] for f in POSTING_SCHEMA.fields))
    return spark.createDataFrame(full, POSTING_SCHEMA)


def make_skills(spark, rows=SKILLS, t=2015, m=1):
    raw = spark.createDataFrame(
        [(j, t, m, s, c, f) for j, s, c, f in rows],
        "job_id long, t int, m int, skill string, skill_cluster string, skill_cluster_family string",
    )
    return conform_skill_lines(raw)


@pytest.fixture(scope="module")
def fact(spark):
    return pipeline.build_fact(make_postings(spark), make_skills(spark), PanelSpec())


@pytest.fixture(scope="module")
def built(fact):
    return pipeline.build_panels(fact, PanelSpec())


def rounded(rows):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows)


def test_fact_rows(fact):
    assert fact.count() == 7
    assert sorted({r.job_id for r in fact.collect()}) == [1, 2, 3, 8]


def test_skill_counts_and_weights(built):
    counts = {(r.naics3, r.soc6, r.s): r.n for r in built["skill_counts"].collect()}
    weights = {(r.naics3, r.soc6, r.s): round(r.weight, 6) for r in built["skill_weights"].collect()}
    assert counts == {
        (452, "412031", "Teamwork"): 1,
        (511, "151132", "Python"): 1,
        (522, "111021", "Budgeting"): 1,
        (522, "111021", "Indexing"): 1,
        (522, "111021", "SQL"): 2,
        (522, "111021", "Teamwork"): 1,
    }
    assert weights[(522, "111021", "SQL")] == 0.833333
    assert weights[(522, "111021", "Budgeting")] == 0.333333
    assert weights[(522, "111021", "Teamwork")] == 0.5


def test_cluster_and_family_panels(built):
    cc = {(r.naics3, r.sc): r.n for r in built["cluster_counts"].collect()}
    cw = {(r.naics3, r.sc): r.weight for r in built["cluster_weights"].collect()}
    assert cc == {(511, "Scripting"): 1, (522, "Budget"): 1, (522, "Databases"): 2}
    # Two Databases skills of posting 1 add 2 / sc_n: not deduplicated.
    assert cw == {(511, "Scripting"): 1.0, (522, "Budget"): 0.5, (522, "Databases"): 2.0}
    fw = {(r.naics3, r.scf): r.weight for r in built["family_weights"].collect()}
    assert fw == {(511, "IT"): 1.0, (522, "Finance"): 0.5, (522, "IT"): 2.0}


def test_summaries(built):
    cells = {r.naics3: r for r in built["cell_summary"].collect()}
    big = cells[522]
    assert big.n_rows == 5
    assert round(big.s_n_mean, 6) == 2.6 and round(big.s_n_std, 6) == 0.547723 and big.s_n_median == 3.0
    assert round(big.sc_n_mean, 6) == 1.6 and big.sc_n_median == 2.0
    assert cells[452].sc_n_mean == 0.0 and cells[452].s_n_std is None
    year = built["year_summary"].collect()[0]
    assert year.n_rows == 7
    assert round(year.s_n_mean, 6) == 2.142857 and round(year.s_n_std, 6) == 0.899735
    assert year.s_n_median == 2.0 and year.sc_n_median == 1.0
    assert round(year.sc_n_std, 6) == 0.755929 and year.scf_n_mean == year.sc_n_mean


def test_repeated_skill_counts_twice_but_breadth_once(spark):
    rows = [(1, "SQL", "Databases", "IT"), (1, "SQL", "Databases", "IT"), (1, "Excel", "Office", "IT")]
    fact = pipeline.build_fact(make_postings(spark, POSTINGS[:1]), make_skills(spark, rows), PanelSpec())
    counts = {r.s: (r.n, r.weight) for r in panels.counts_and_weights(fact, ["naics3", "soc6", "t"]).collect()}
    assert counts["SQL"][0] == 2
    assert {r.s_n for r in fact.collect()} == {2}
    assert math.isclose(counts["SQL"][1], 1.0)


def test_null_dim_missing_from_cells_but_in_year(spark):
    spec = PanelSpec(dims=("msa",))
    fact = pipeline.build_fact(make_postings(spark), make_skills(spark), spec)
    built = pipeline.build_panels(fact, spec)
    assert built["cell_summary"].count() == 0
    assert built["year_summary"].collect()[0].n_rows == fact.count() > 0


def test_same_posting_in_two_months(spark):
    p = make_postings(spark, POSTINGS[:1], m=1).unionByName(make_postings(spark, POSTINGS[:1], m=2))
    s = make_skills(spark, SKILLS[:1], m=1).unionByName(make_skills(spark, SKILLS[:1], m=2))
    built = pipeline.build_panels(pipeline.build_fact(p, s, PanelSpec()), PanelSpec())
    assert built["skill_counts"].collect()[0].n == 2
    assert built["cluster_counts"].collect()[0].n == 1


def test_classify_occupation(spark):
    got = {r.job_id: r.occ_type for r in cleaning.classify_occupation(make_postings(spark)).collect()}
    assert got == {
        1: "is_top_manager", 2: "is_top_manager", 3: "is_professional", 7: "is_professional",
        6: "is_middle_manager", 4: "other", 8: "other",
    }


def test_advertised_wages(spark):
    got = {r.job_id: (r.wage_a, r.wage_h) for r in wages.advertised_wages(make_postings(spark)).collect()}
    assert got == {1: (90000.0, 45.0), 2: (60000.0, None)}


OES_ROWS = [
    (2011, "00-0000", "total", None, "1000", "21", "43680"),
    (2011, "11-1021", None, None, "300", "50", "104000"),
    (2011, "15-1132", None, None, "100", "40", "83200"),
    (2011, "25-2021", None, None, "600", "*", "55000"),
    (2015, "11-0000", None, "major", "900", "55", "114400"),
    (2015, "11-1021", None, "detailed", "200", "60", "124800"),
    (2015, "15-1132", None, "detailed", "600", "50", "104000"),
    (2015, "29-1061", None, "detailed", "50", "#", "#"),
]


def oes_raw(spark, rows=OES_ROWS):
    return spark.createDataFrame(
        [(y, c, f"Title {c}", g, og, te, h, a, h, a) for y, c, g, og, te, h, a in rows],
        "year int, occ_code string, occ_title string, grp string, occ_group string, tot_emp string, "
        "h_mean string, a_mean string, h_median string, a_median string",
    )


def test_prepare_oes(spark):
    got = {(r.year, r.occ_code): r.emp_share for r in survey.prepare_oes(oes_raw(spark)).collect()}
    assert got == {(2011, "11-1021"): 0.75, (2011, "15-1132"): 0.25, (2015, "11-1021"): 0.25, (2015, "15-1132"): 0.75}


def test_oes_rejects_unknown_year(spark):
    with pytest.raises(survey.UnknownSurveyYear, match="2019"):
        survey.oes_detail_rows(oes_raw(spark, [(2019, "11-1021", None, "detailed", "1", "1", "1")]))


def test_join_oes(spark):
    p = cleaning.exclude_soc(cleaning.soc_hierarchy(make_postings(spark)))
    got = {r.job_id: (r.wage_a_weighted, r.wage_h_weighted) for r in wages.join_oes(p, survey.prepare_oes(oes_raw(spark))).collect()}
    assert got == {1: (31200.0, 15.0), 2: (31200.0, 15.0), 3: (78000.0, 37.5), 7: (78000.0, 37.5)}


def test_moments(spark):
    values = [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0]
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(values)], "g string, piece int, x double")
    state = moments.group_moments(df, ["g"], "x").collect()[0]
    assert (state.n, state.mean, round(state.m2, 9)) == (8, 5.0, 32.0)
    pieces = moments.group_moments(df.withColumn("piece", (F.col("piece") >= 3).cast("int")), ["g", "piece"], "x")
    merged = moments.merge_moments(pieces, ["g"]).collect()[0]
    assert (merged.n, merged.mean, round(merged.m2, 9)) == (8, 5.0, 32.0)
    final = moments.finalize_moments(moments.group_moments(df, ["g"], "x")).collect()[0]
    assert round(final.std_pop, 12) == 2.0 and round(final.std_samp, 6) == 2.13809


def test_finalize_edge_states(spark):
    states = spark.createDataFrame([("a", 1, 7.0, 0.0), ("b", 0, 0.0, 0.0)], "g string, n long, mean double, m2 double")
    got = {r.g: (r.mean, r.std_pop, r.std_samp) for r in moments.finalize_moments(states).collect()}
    assert got == {"a": (7.0, 0.0, 0.0), "b": (None, None, None)}


def test_breadth_counts_null_clusters_as_zero(spark):
    b = {r.job_id: (r.s_n, r.sc_n, r.scf_n) for r in skills.posting_skill_breadth(make_skills(spark)).collect()}
    assert b[8] == (1, 0, 0) and b[1] == (3, 2, 2) and b[3] == (1, 1, 1)
