"""Jobs run again after their delivery changed must not return old rows."""

import os
import shutil

import duckdb
from pyspark.sql import functions as F

from skillpanel.plans import jobs, panel_job
from skillpanel.plans.panel_job import PanelInputs
from skillpanel.sources import panel_files
from skillpanel.spec import PanelSpec


def copy_delivery(source, target):
    """Copy a delivery's tables, but not their permissions: the source may be read-only."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            shutil.copyfile(f"{source}/{name}", f"{target}/{name}")
    return target


def keep_lines(data, table, condition):
    """Keep only the lines of a delivery table that meet a condition."""
    path = f"{data}/{table}.parquet"
    duckdb.sql(f"COPY (SELECT * FROM '{path}' WHERE {condition}) TO '{path}.new' (FORMAT parquet)")
    os.replace(f"{path}.new", path)


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty()


def test_emptied_and_changed_months_leave_no_old_rows(spark, small, scratch):
    data = copy_delivery(small, os.path.join(scratch, "delivery"))
    before = jobs.ingest_postings(spark, data)
    t, m = before.groupBy("t", "m").count().orderBy("t", "m").first()[:2]
    lines = spark.read.parquet(f"{small}/job_postings.parquet")
    emptied = lines.where(~F.col("archive").contains(f"{t:04d}-{m:02d}")).where(F.col("job_id") % 3 != 0)
    changed = os.path.join(scratch, "changed")
    emptied.write.parquet(changed)
    os.replace(f"{data}/job_postings.parquet", os.path.join(scratch, "old"))
    os.replace(changed, f"{data}/job_postings.parquet")
    fresh = os.path.join(scratch, "fresh")
    shutil.copytree(data, fresh)
    again, wanted = jobs.ingest_postings(spark, data), jobs.ingest_postings(spark, fresh)
    assert again.where((F.col("t") == t) & (F.col("m") == m)).count() == 0
    assert again.count() == wanted.count() > 0
    assert again.exceptAll(wanted).isEmpty()


def test_resumed_job_builds_only_missing_years(spark, small, scratch, monkeypatch):
    spec = PanelSpec(dims=("soc2",), years=(2015, 2016))
    built = []
    whole = panel_job.refresh_year

    def stops_at_2016(*args):
        if args[4] == 2016 and not built[1:]:
            built.append(2016)
            raise RuntimeError("stopped")
        built.append(args[4])
        return whole(*args)

    monkeypatch.setattr(panel_job, "refresh_year", stops_at_2016)
    try:
        panel_job.resumable_panel_job(spark, small, spec, scratch)
    except RuntimeError:
        pass
    resumed = panel_job.resumable_panel_job(spark, small, spec, scratch)
    assert built == [2015, 2016, 2016]
    plain = panel_job.run_panel_job(spark, small, spec, os.path.join(scratch, "plain"))
    assert plain.count() > 0
    same(resumed, plain)


def test_changed_and_emptied_years_equal_a_fresh_run(spark, small, scratch, monkeypatch):
    data = copy_delivery(small, os.path.join(scratch, "delivery"))
    spec = PanelSpec(dims=("soc2",), years=(2015, 2016))
    built = []
    whole = panel_job.refresh_year
    monkeypatch.setattr(panel_job, "refresh_year", lambda *args: built.append(args[4]) or whole(*args))
    resumed, refreshed = os.path.join(scratch, "resumed"), os.path.join(scratch, "refreshed")
    panel_job.resumable_panel_job(spark, data, spec, resumed)
    panel_job.run_panel_job(spark, data, spec, refreshed)
    changes = [
        ("posting_skills", "archive NOT LIKE '%2016-0%'"),
        ("posting_skills", "archive NOT LIKE '%2016%' OR skill_cluster_family IS NULL"),
        ("job_postings", "archive NOT LIKE '%2016%'"),
    ]
    for number, (table, condition) in enumerate(changes):
        built.clear()
        keep_lines(data, table, condition)
        fresh = panel_job.run_panel_job(spark, data, spec, os.path.join(scratch, f"fresh-{number}"))
        same(panel_job.resumable_panel_job(spark, data, spec, resumed), fresh)
        assert built == [2016]
        same(whole(spark, data, spec, refreshed, 2016), fresh.where("t = 2016"))
        types = panel_job.posting_dim_types(spec)
        same(panel_job.reload_panels(spark, panel_files.panel_folder(refreshed, spec), spec, types), fresh)
    assert fresh.where("t = 2016").isEmpty() and not fresh.isEmpty()


def test_no_predictions_give_no_panels(spark, small, scratch):
    spec = PanelSpec(dims=("soc2",), years=(2015,))
    none = jobs.predictions_of(spark, small).limit(0)
    assert panel_job.run_panel_job(spark, small, spec, scratch, PanelInputs(predictions=none)).count() == 0


def test_sample_runs_leave_full_tables_alone(spark, small, scratch):
    spec = PanelSpec(dims=("soc2",), years=(2015,), months=(1, 2))
    full = panel_job.run_panel_job(spark, small, spec, scratch).cache()
    sample = panel_job.run_panel_job(spark, small, PanelSpec(**{**spec.__dict__, "rows_per_file": 20}), scratch)
    assert 0 < sample.count() < full.count()
    types = panel_job.posting_dim_types(spec)
    same(panel_job.reload_panels(spark, panel_files.panel_folder(scratch, spec), spec, types), full)
    names = os.listdir(panel_files.panel_folder(scratch, spec))
    assert len(names) == 16 and sum(n.startswith("test_") for n in names) == 8


def test_first_lines_of_an_archive_over_several_files(spark, scratch):
    # Files of very different sizes, which Spark reads in another order than they stand.
    sizes = [3, 5000, 40]
    start = 0
    for number, size in enumerate(sizes):
        rows = spark.range(start, start + size, numPartitions=1).selectExpr("id", "if(id % 2 = 0, 'a', 'b') AS archive")
        rows.toPandas().to_parquet(f"{scratch}/part-{number}.parquet", row_group_size=700)
        start += size
    got = panel_job.head_per_archive(spark.read.parquet(scratch), 1000).collect()
    assert sorted(r.id for r in got) == list(range(2000))


def test_years_to_build_are_landed_together(spark, small, scratch, monkeypatch):
    landings = []
    land = panel_job.land_inputs
    monkeypatch.setattr(panel_job, "land_inputs", lambda *args: landings.append(args) or land(*args))
    spec = PanelSpec(dims=("soc2",), years=(2015, 2016))
    first = panel_job.resumable_panel_job(spark, small, spec, scratch)
    assert len(landings) == 1
    same(panel_job.resumable_panel_job(spark, small, spec, scratch), first)
    assert len(landings) == 1
