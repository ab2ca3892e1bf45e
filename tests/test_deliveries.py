"""Zipped deliveries and corrected files, against brute force."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from skillpanel.operators.survey import UnknownSurveyYear, prepare_oes
from skillpanel.plans import jobs, panel_job
from skillpanel.sources.delivery import Delivery
from skillpanel.sources.redelivery import redelivery_changes
from skillpanel.sources.survey_files import add_survey_year
from skillpanel.sources.zipped_delivery import land_archives, unreadable_archives
from skillpanel.spec import PanelSpec


def zipped(text: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("lines.txt", text.encode("latin-1"))
    return bytearray(out.getvalue())


def test_archives_land_once_in_any_order(spark, scratch):
    # Made-up lines with quotes, a line break within a value, and the columns in either order.
    main = zipped('job_id\tsoc\temployer\r\n7\t11-1011\t"A ""B""\r\nC"\r\n7\t11-1011\tna\r\n\t\tD\x85E\r\n')
    skill = zipped("skill\tskill_cluster\tskill_cluster_family\tjob_id\r\nÉ\x0bx\tna\t\t7\r\nna\tq\tq\t7\r\nSQL\tq\tq\t7\r\n")
    rows = [("Main/2021/p_2021-03_00.zip", main), ("Skill/2021/s_2021-03_00.zip", skill), ("Skill/2021/s_2021-04_00.zip", skill[:60])]
    archives = spark.createDataFrame(rows, "path string, content binary")
    land_archives(spark, archives.where("path LIKE 'Skill%'"), scratch)
    for _ in range(2):
        postings, skills = land_archives(spark, archives, scratch)
        assert sorted((r.job_id or 0, r.t, r.m, r.firm or "") for r in postings.collect()) == [
            (0, 2021, 3, "D\x85E"), (7, 2021, 3, ""), (7, 2021, 3, 'A "B"\r\nC'),
        ]
        assert sorted((r.job_id, r.s, r.sc or "") for r in skills.collect()) == [(7, "SQL", "q"), (7, "Éx", "")]
    assert [r.archive for r in unreadable_archives(spark, scratch).collect()] == ["Skill/2021/s_2021-04_00.zip"]


def test_broken_archives_stop_no_other(spark, scratch):
    # Made-up archives: no lines at all, surplus fields early and late, a quote left open, no file inside.
    head = "skill\tjob_id\r\n"
    nothing = io.BytesIO()
    zipfile.ZipFile(nothing, "w").close()
    broken = {
        "empty": zipped(""), "early": zipped(head + "SQL\t7\t8\r\n"), "late": zipped(head + "SQL\t7\r\n" * 3 + "SQL\t7\t8\r\n"),
        "open": zipped(head + 'SQL\t7\r\n"C\t7\r\n'), "none": bytearray(nothing.getvalue()),
    }
    rows = [(f"Skill/2021/{name}_2021-05.zip", content) for name, content in broken.items()]
    sound = [("Skill/2021/sound_2021-05.zip", zipped(head + "SQL\t7\r\n")), ("Skill/2021/header_2021-05.zip", zipped(head))]
    _, skills = land_archives(spark, spark.createDataFrame(rows + sound, "path string, content binary"), scratch)
    assert [(r.job_id, r.s) for r in skills.collect()] == [(7, "SQL")]
    assert sorted(r.archive for r in unreadable_archives(spark, scratch).collect()) == sorted(path for path, _ in rows)


def test_delivered_years_join_the_saved_panels(spark, scratch):
    # Made-up postings whose skills come in other archives of the same month.
    def archives(year, skill):
        main = zipped("job_id\tsoc\tnaics3\r\n7\t11-1011\t541\r\n8\t11-1011\t541\r\n")
        first, second = zipped("skill\tjob_id\r\nSQL\t7\r\n"), zipped(f"skill\tjob_id\r\n{skill}\t7\r\n{skill}\t8\r\n")
        return [(f"Main/{year}/p_{year}-03_00.zip", main), (f"Skill/{year}/s_{year}-03_00.zip", first), (f"Skill/{year}/s_{year}-03_01.zip", second)]

    def panels(files):
        postings, skills = land_archives(spark, spark.createDataFrame(files, "path string, content binary"), f"{scratch}/landed")
        stacked = panel_job.write_years(spark, postings, skills, PanelSpec(), f"{scratch}/out")
        return {(r.t, r.item): r.value for r in stacked.where("panel = 'skill_weights'").collect()}

    assert panels(archives(2021, "C")[:2]) == {(2021, "SQL"): 1.0}
    assert panels(archives(2021, "C")) == {(2021, "SQL"): 0.5, (2021, "C"): 1.5}
    assert panels(archives(2022, "R")) == {(2021, "SQL"): 0.5, (2021, "C"): 1.5, (2022, "SQL"): 0.5, (2022, "R"): 1.5}
    nothing = spark.createDataFrame([], "path string, content binary")
    postings, skills = land_archives(spark, nothing, f"{scratch}/none")
    assert panel_job.write_years(spark, postings, skills, PanelSpec(), f"{scratch}/none").count() == 0


def test_zipped_delivery_job(spark, small):
    first = jobs.zipped_delivery_ingest(spark, small)
    n = first.count()
    assert n > 0 and jobs.zipped_delivery_ingest(spark, small).count() == n


def test_corrected_file_against_its_original(spark, small):
    lines = Delivery(spark, small).posting_lines()
    archive = lines.groupBy("archive").count().orderBy(F.desc("count"), "archive").first()[0]
    old = lines.where(F.col("archive") == archive)
    ids = sorted(r[0] for r in old.select("job_id").distinct().collect())
    # Made-up corrections: the first posting is gone, the second has another city, a new one comes in.
    city = F.when(F.col("job_id") == ids[1], F.lit("Elsewhere")).otherwise(F.col("city"))
    new = old.where(F.col("job_id") != ids[0]).withColumn("city", city)
    new = new.union(old.where(F.col("job_id") == ids[0]).withColumn("job_id", F.lit(-5).cast("long"))).withColumn("archive", F.lit("fix"))
    names = "dataset string, t int, m int, path string"
    catalog = spark.createDataFrame([("Main", 2015, 1, p) for p in (archive, "fix", "without lines")], names)
    got = redelivery_changes(old.union(new).union(new), catalog, catalog.where(F.col("path") == archive))
    assert {r.path: tuple(r)[3:] for r in got.collect()} == {
        "fix": (1, 1, 1, len(ids) - 2), "without lines": (0, len(ids), 0, 0),
    }


def test_survey_years_are_added_one_by_one(spark, small, scratch):
    raw = Delivery(spark, small).oes()
    for year in (2018, 2011, 2018):  # either layout, any order, one year twice
        saved = add_survey_year(spark, raw.where(F.col("year") == year), year, scratch)
    wanted = prepare_oes(raw).where(F.col("year").isin(2011, 2018))
    assert saved.count() == wanted.count() > 0 and saved.exceptAll(wanted).isEmpty()
    with pytest.raises(UnknownSurveyYear):
        add_survey_year(spark, raw.where(F.col("year") == 2018), 2019, scratch)
