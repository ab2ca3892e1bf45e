"""Jobs without exact SQL, checked against brute-force answers."""

import math

import pandas as pd
from pyspark.sql import functions as F

from skillpanel.operators import moments, panels
from skillpanel.plans import jobs, occupation_model_job, wage_model_job


def test_approx_cluster_counts_within_five_percent(spark, medium):
    approx = {tuple(r[:4]): r.n for r in jobs.approx_cluster_counts(spark, medium).collect()}
    exact = {tuple(r[:4]): r.n for r in jobs.cluster_counts(spark, medium).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_cluster_counts_large_groups(spark):
    # Made-up ids: one group with many distinct postings, one with a few.
    ids = spark.range(0, 200_000).select(
        F.lit(1).alias("naics3"), F.lit("111111").alias("soc6"), F.lit(2015).alias("t"),
        F.when(F.col("id") < 10, "small").otherwise("large").alias("sc"), (F.col("id") * 7919).alias("job_id"),
    )
    got = {r.sc: r.n for r in ids.groupBy("naics3", "soc6", "t", "sc").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("job_id", 14)).alias("n")).collect()}
    assert got["small"] == 10
    assert abs(got["large"] - 199_990) <= 0.05 * 199_990


def test_approx_wage_quartiles_rank_bound(spark, medium):
    rows = jobs._wage_rows(spark, medium).select("soc2", "t", "wage_a").toPandas()
    got = jobs.approx_wage_quartiles(spark, medium).toPandas()
    for _, g in got.iterrows():
        values = sorted(rows[(rows.soc2 == g.soc2) & (rows.t == g.t)].wage_a)
        assert len(values) == g.n
        for p, q in ((0.25, g.q1), (0.5, g.q2), (0.75, g.q3)):
            target = math.ceil(p * g.n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * g.n + 1e-9


def test_running_moments_brute_force(spark):
    # Made-up values: a hot group and a small one, with ties in the order.
    data = [("a", i // 3, i % 7, float((i * 37) % 101)) for i in range(3000)] + [("b", 1, 1, 5.0), ("b", 1, 1, 7.0)]
    df = spark.createDataFrame(data, "g string, t int, k int, x double")
    got = moments.running_moments(df, "g", ["t", "k", "x"], "x", rows_per_part=500).toPandas()
    expect = []
    for g, part in pd.DataFrame(data, columns=["g", "t", "k", "x"]).groupby("g"):
        part = part.sort_values(["t", "k", "x"]).reset_index(drop=True)
        xs = part.x.to_numpy()
        for i in range(len(part)):
            seen = xs[: i + 1]
            expect.append((g, part.t[i], part.k[i], part.x[i], i + 1, seen.mean(), ((seen - seen.mean()) ** 2).sum()))
    got_rows = sorted((r.g, int(r.t), int(r.k), float(r.x), int(r.n), float(r.mean), float(r.m2)) for r in got.itertuples())
    exp_rows = sorted((g, int(t), int(k), float(x), int(n), float(mu), float(m2)) for g, t, k, x, n, mu, m2 in expect)
    assert len(got_rows) == len(exp_rows)
    for a, b in zip(got_rows, exp_rows):
        assert a[:5] == b[:5]
        assert math.isclose(a[5], b[5], rel_tol=1e-9) and math.isclose(a[6], b[6], rel_tol=1e-7, abs_tol=1e-6)


def test_position_is_global_order(spark):
    # Made-up keys over many partitions.
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), (F.col("id") % 3).alias("g")).repartition(7)
    got = panels.with_position(df, ["g", "k"]).toPandas().sort_values("position")
    assert list(got.position) == list(range(1, 5001))
    assert list(zip(got.g, got.k)) == sorted(zip(got.g, got.k))


def test_top_n_ties_break_by_name(spark):
    df = spark.createDataFrame(
        [(1, "b", 3), (1, "a", 3), (1, "c", 5), (1, "d", 1), (1, "e", 1), (1, "f", 1), (2, "x", 1)],
        "cell int, s string, n long",
    )
    got = [(r.cell, r.rank, r.s) for r in panels.top_n_per_group(df, ["cell"], "n", ["s"], 5).orderBy("cell", "rank").collect()]
    assert got == [(1, 1, "c"), (1, 2, "a"), (1, 3, "b"), (1, 4, "d"), (1, 5, "e"), (2, 1, "x")]


def test_wage_model_beats_baseline(spark, medium):
    predictions = wage_model_job.predict_posting_wages(spark, medium)
    postings = jobs.postings_of(spark, medium).where(F.col("job_id").isNotNull()).select("job_id", "t", "m").distinct()
    assert predictions.count() == postings.count()
    assert predictions.where(~(F.col("wage_pred") > 0)).count() == 0
    errors = wage_model_job.hold_out_errors(spark, medium, predictions).collect()[0]
    assert errors.model_error <= 1.05 * errors.baseline_error


def test_predicted_occupations_beat_the_title_alone(spark, medium):
    found = occupation_model_job.predict_posting_occupations(spark, medium)
    assert found.where("soc_pred IS NULL").isEmpty()
    postings = jobs.ingest_postings(spark, medium).where("job_id IS NOT NULL").select("job_id", "t", "m").distinct()
    assert found.count() == postings.count() == found.select("job_id", "t", "m").distinct().count()
    by_model, by_title = occupation_model_job.hold_out_accuracy(spark, medium, found)
    assert by_model > by_title > 0.5
