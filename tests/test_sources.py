"""Archive choice, landing by period, panel files on disk, and plan shape."""

import pytest
from pyspark.sql import functions as F

from skillpanel.operators import panels
from skillpanel.plans import jobs, pipeline
from skillpanel.sources import catalog as cat
from skillpanel.sources import panel_files
from skillpanel.sources.landing import land_by_period, read_landed
from skillpanel.sources.postings import POSTING_SCHEMA, conform_posting_lines
from skillpanel.spec import PanelSpec


def listing(spark, paths):
    return spark.createDataFrame([(p,) for p in paths], "path string")


def test_catalog_periods(spark):
    got = cat.catalog_archives(listing(spark, [
        "Main/2012/postings_2012-04.zip", "Main/2012/postings_2012-04.zip.md5", "Main/README.txt",
        "Skill/2008/skills_2008-13_2008-03.zip", "Skill/x/nodate.zip",
    ])).collect()
    assert sorted((r.path, r.dataset, r.t, r.m) for r in got) == [
        ("Main/2012/postings_2012-04.zip", "Main", 2012, 4),
        ("Skill/2008/skills_2008-13_2008-03.zip", "Skill", 2008, 3),
        ("Skill/x/nodate.zip", "Skill", None, None),
    ]


def test_select_periods_prefers_original_and_drops_months_without_postings(spark):
    c = cat.catalog_archives(listing(spark, [
        "Main/2012/postings_2012-04.zip", "Main/2012/postings_2012-04_fix.zip", "Skill/2012/skills_2012-04.zip",
        "Skill/2012/skills_2012-05.zip",
    ]))
    got = sorted(tuple(r) for r in cat.select_periods(c, [2012], range(1, 13)).collect())
    assert got == [("Main", 2012, 4, "Main/2012/postings_2012-04.zip"), ("Skill", 2012, 4, "Skill/2012/skills_2012-04.zip")]


def test_missing_skills_archive_stops_the_job(spark):
    c = cat.catalog_archives(listing(spark, ["Main/2013/postings_2013-02.zip"]))
    with pytest.raises(Exception, match="no skills archive for chosen month 2013-02"):
        cat.select_periods(c, [2013], [2]).collect()
    with pytest.raises(cat.MissingSkillsArchive, match="2013-02"):
        cat.check_skills_present(cat.select_periods(c, [2013], [2], check_skills=False))


def test_landing_replaces_only_the_periods_it_reads(spark, scratch):
    def lines(rows):
        recs = []
        for job_id, t, m in rows:
            rec = {f.name: None for f in POSTING_SCHEMA.fields}
            rec.update(job_id=job_id, t=t, m=m)
            recs.append(tuple(rec[f.name] for f in POSTING_SCHEMA.fields))
        return spark.createDataFrame(recs, POSTING_SCHEMA).withColumnRenamed("firm", "employer")

    def chosen(periods):
        return spark.createDataFrame([("Main", t, m, f"p{t}{m}") for t, m in periods], "dataset string, t int, m int, path string")

    path = f"{scratch}/landed"
    first = lines([(1, 2015, 1), (2, 2015, 2)])
    land_by_period(spark, lambda c: conform_posting_lines(first.join(c.select("t", "m"), ["t", "m"], "left_semi")), chosen([(2015, 1), (2015, 2)]), "Main", path)
    second = lines([(3, 2015, 2)])
    land_by_period(spark, lambda c: conform_posting_lines(second.join(c.select("t", "m"), ["t", "m"], "left_semi")), chosen([(2015, 2)]), "Main", path)
    got = sorted((r.job_id, r.m) for r in read_landed(spark, path, POSTING_SCHEMA).collect())
    assert got == [(1, 1), (3, 2)]
    # Completing only missing periods leaves landed ones as they are.
    third = lines([(9, 2015, 1), (4, 2015, 3)])
    land_by_period(spark, lambda c: conform_posting_lines(third.join(c.select("t", "m"), ["t", "m"], "left_semi")),
                   chosen([(2015, 1), (2015, 3)]), "Main", path, only_missing=True)
    got = sorted((r.job_id, r.m) for r in read_landed(spark, path, POSTING_SCHEMA).collect())
    assert got == [(1, 1), (3, 2), (4, 3)]


def test_panel_files_round_trip_text_exactly(spark, scratch):
    spec = PanelSpec(dims=("firm",))
    # Made-up employer and skill spellings with tabs, quotes, accents, empty text and nulls.
    rows = [("Acme\tInc", 2015, "Café ", 3), ('Say "Hi" Ltd', 2015, "", 1), ("  ", 2016, "05", 2), ("x\x85y", 2016, "Älv", 4)]
    table = spark.createDataFrame(rows, "firm string, t int, s string, n long")
    schema = panel_files.panel_schema("skill_counts", spec, {"firm": "string"})
    panel_files.write_panel(table, f"{scratch}/p", schema)
    back = panel_files.read_panel(spark, f"{scratch}/p", schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    # Replacing one year leaves the other untouched.
    panel_files.write_panel(table.where("t = 2016").withColumn("n", F.lit(9).cast("long")), f"{scratch}/p", schema, 2016)
    got = sorted((r.t, r.n) for r in panel_files.read_panel(spark, f"{scratch}/p", schema).collect())
    assert got == [(2015, 1), (2015, 3), (2016, 9), (2016, 9)]
    # A year left without rows loses its old ones.
    panel_files.write_panel(table.limit(0), f"{scratch}/p", schema, 2016)
    got = sorted((r.t, r.n) for r in panel_files.read_panel(spark, f"{scratch}/p", schema).collect())
    assert got == [(2015, 1), (2015, 3)]


def test_stack_panels_keeps_null_values(spark):
    spec = PanelSpec()
    table = spark.createDataFrame([(2015, 1, None, 2.0)], "t int, n_rows long, s_n_std double, s_n_mean double")
    got = pipeline.stack_panels({"year_summary": table}, spec, {"naics3": "int", "soc6": "string"}).collect()
    assert sorted((r.measure, r.value) for r in got) == [("n_rows", 1.0), ("s_n_mean", 2.0), ("s_n_std", None)]
    assert all(r.naics3 is None and r.soc6 is None and r.item is None for r in got)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_prunes_columns_and_stays_in_the_jvm(spark, small):
    plan = _plan(jobs.skill_counts(spark, small))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = jobs.fact_of(spark, small).select("s")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<job_id:bigint,archive:string,skill:string" in scan


def test_survey_join_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in _plan(jobs.postings_with_oes_wages(spark, small))


def test_top_n_is_a_group_limit(spark, small):
    counts = panels.skill_counts(jobs.fact_of(spark, small), ["naics3", "soc6", "t"])
    plan = panels.top_n_per_group(counts, ["naics3", "soc6", "t"], "n", ["s"], 5)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
