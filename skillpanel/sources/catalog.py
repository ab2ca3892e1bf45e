"""Which delivery archives exist, and which ones a job reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A file period in a file name: four digits, a hyphen and a month 01-12.
PERIOD_PATTERN = r"(\d{4})-(0[1-9]|1[0-2])"

POSTINGS_DATASET = "Main"
SKILLS_DATASET = "Skill"


class MissingSkillsArchive(RuntimeError):
    """A chosen month has a postings archive but no skills archive."""


def catalog_archives(listing: DataFrame) -> DataFrame:
    """Zip archives of a delivery listing with their dataset and file period.

    ``listing`` has a relative ``path`` per file. Only files whose name ends
    in '.zip' are kept; checksums and readmes drop out. ``dataset`` is the
    first path segment, ``t`` and ``m`` the first YYYY-MM in the file name
    (null when there is none).
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    year = F.nullif(F.regexp_extract(name, PERIOD_PATTERN, 1), F.lit(""))
    month = F.nullif(F.regexp_extract(name, PERIOD_PATTERN, 2), F.lit(""))
    return listing.where(name.endswith(".zip")).select(
        "path",
        F.substring_index(F.col("path"), "/", 1).alias("dataset"),
        year.cast("int").alias("t"),
        month.cast("int").alias("m"),
    )


def list_delivery_folder(spark: SparkSession, root: str) -> DataFrame:
    """List the zip files below a delivery folder as a catalog listing.

    Uses the binary-file source for the listing only; file contents are
    never read here (the content column is pruned).
    """
    # Paths come back as URIs (file:/..., hdfs://host/...); the part after
    # the delivery folder is the relative path the catalog works with.
    base = root.rstrip("/").split("://", 1)[-1]
    base = base.split(":", 1)[-1] if base.startswith(("file:", "hdfs:", "s3a:")) else base
    marker = base.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    start = F.instr(F.col("path"), marker) + F.lit(len(marker))
    return files.withColumn("path", F.substr(F.col("path"), start))


def select_periods(
    catalog: DataFrame,
    years: Iterable[int],
    months: Iterable[int],
    check_skills: bool = True,
) -> DataFrame:
    """One postings and one skills archive per requested month.

    For each (dataset, t, m) the smallest path in binary order wins, so an
    original beats its '_fix' copy. Months without a postings archive are
    dropped for both datasets. With ``check_skills``, any job reading the
    result stops with an error naming a month that keeps a postings archive
    but has no skills archive; the check is part of the plan, so it costs no
    separate pass.
    """
    years, months = [int(y) for y in years], [int(m) for m in months]
    chosen = (
        catalog.where(
            F.col("dataset").isin(POSTINGS_DATASET, SKILLS_DATASET)
            & F.col("t").isin(years)
            & F.col("m").isin(months)
        )
        .groupBy("dataset", "t", "m")
        .agg(F.min("path").alias("path"))
    )
    # At most two rows (one per dataset) share a month, so this window is tiny.
    month = Window.partitionBy("t", "m")
    chosen = chosen.withColumns(
        {
            "_has_postings": F.max((F.col("dataset") == POSTINGS_DATASET).cast("int")).over(month) == 1,
            "_has_skills": F.max((F.col("dataset") == SKILLS_DATASET).cast("int")).over(month) == 1,
        }
    ).where(F.col("_has_postings"))
    if check_skills:
        message = F.format_string("no skills archive for chosen month %04d-%02d", F.col("t"), F.col("m"))
        chosen = chosen.withColumn(
            "path", F.when(F.col("_has_skills"), F.col("path")).otherwise(F.raise_error(message).cast("string"))
        )
    return chosen.select("dataset", "t", "m", "path")


def check_skills_present(chosen: DataFrame) -> None:
    """Raise ``MissingSkillsArchive`` now if a chosen month lacks a skills archive.

    The chosen set has at most one row per dataset and calendar month, so the
    few offending periods are safe to bring to the driver for the message.
    """
    posting_months = chosen.where(F.col("dataset") == POSTINGS_DATASET).select("t", "m")
    skill_months = chosen.where(F.col("dataset") == SKILLS_DATASET).select("t", "m")
    missing = posting_months.join(skill_months, ["t", "m"], "left_anti").orderBy("t", "m").collect()
    if missing:
        periods = ", ".join(f"{r.t:04d}-{r.m:02d}" for r in missing)
        raise MissingSkillsArchive(f"no skills archive for chosen month(s): {periods}")


def archives_of(chosen: DataFrame, dataset: str) -> DataFrame:
    """The chosen archives of one dataset as (archive, t, m).

    At most one row per calendar month of the requested years, so joins
    broadcast it safely whatever the size of the delivery.
    """
    return chosen.where(F.col("dataset") == dataset).select(F.col("path").alias("archive"), "t", "m")
