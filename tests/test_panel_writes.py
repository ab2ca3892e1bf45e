"""Writing the fact and the panels moves no rows between tasks, and takes little space."""

import gzip
import uuid
from pathlib import Path

from skillpanel.plans import panel_job
from skillpanel.sources import panel_files
from skillpanel.spec import PanelSpec


def stages_of(spark, action):
    """Number of stages that the Spark jobs of an action have."""
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group))


def test_fact_is_written_where_it_is(spark, scratch):
    spec = PanelSpec(dims=("soc2",))
    fact = spark.range(50).selectExpr(
        "'11' soc2", "int(2015 + id % 2) t", "1 m", "id job_id", "'a' s", "'b' sc", "'c' scf", "1L s_n", "1L sc_n", "1L scf_n"
    )
    assert stages_of(spark, lambda: panel_job.materialize_fact(spark, fact, spec, scratch + "/fact")) == 1
    assert spark.read.parquet(scratch + "/fact").where("t = 2016").count() == 25


def test_panels_are_written_where_they_are(spark, scratch):
    spec = PanelSpec(dims=("soc2",))
    schema = panel_files.panel_schema("skill_counts", spec, {"soc2": "string"})
    table = spark.range(50).selectExpr("string(id) soc2", "int(2015 + id % 2) t", "'a' s", "id n")
    assert stages_of(spark, lambda: panel_files.write_panel(table, scratch + "/p", schema)) == 1
    assert stages_of(spark, lambda: panel_files.write_panel(table.where("t = 2016"), scratch + "/p", schema, 2016)) == 1
    read = panel_files.read_panel(spark, scratch + "/p", schema)
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, table.collect()))


def test_panels_are_written_compressed(spark, scratch):
    spec = PanelSpec(dims=("firm",))
    schema = panel_files.panel_schema("skill_counts", spec, {"firm": "string"})
    table = spark.range(5000).selectExpr("'Employer ' || id % 50 firm", "int(2015 + id % 2) t", "'Skill ' || id s", "id n")
    for path, rows, year in ((scratch + "/all", table, None), (scratch + "/one", table.where("t = 2016"), 2016)):
        panel_files.write_panel(rows, path, schema, year)
        files = [f.read_bytes() for f in Path(path).rglob("part-*")]
        text = [gzip.decompress(f) for f in files]
        assert all(x.startswith(b"firm\tt\ts\tn\n") for x in text)
        assert sum(map(len, files)) < sum(map(len, text)) / 2
        assert sorted(map(tuple, panel_files.read_panel(spark, path, schema).collect())) == sorted(map(tuple, rows.collect()))
