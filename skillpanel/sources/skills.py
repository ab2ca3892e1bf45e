"""Skill lines: conform the vendor's columns and land them by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpanel.functions import null_if_missing, null_if_sentinel, strip_control_chars
from skillpanel.sources.catalog import SKILLS_DATASET, archives_of
from skillpanel.sources.landing import land_by_period, read_landed

# Vendor header names of a skills file and the names used here.
VENDOR_SKILL_COLUMNS = {
    "BGTJobId": "job_id",
    "Skill": "skill",
    "SkillCluster": "skill_cluster",
    "SkillClusterFamily": "skill_cluster_family",
}

SKILL_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("m", T.IntegerType()),
        T.StructField("s", T.StringType()),
        T.StructField("sc", T.StringType()),
        T.StructField("scf", T.StringType()),
    ]
)
SKILL_COLUMNS = tuple(f.name for f in SKILL_SCHEMA.fields)


def conform_skill_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Skill rows (job_id, t, m, s, sc, scf) from raw skill lines with t and m.

    Missing tokens and the -999 id become null on the raw value; lines without
    id or skill are dropped; control characters are deleted from the three
    names. Null clusters and families stay. Columns named in ``keep`` come first;
    rows with a ``problem`` among them are no lines and always stay.
    """
    if isinstance(lines.schema["job_id"].dataType, T.StringType):
        job_id = null_if_sentinel(null_if_missing(F.col("job_id")).try_cast("bigint"))
    else:
        job_id = null_if_sentinel(F.col("job_id").cast("bigint"))
    skill = null_if_missing(F.col("skill").cast("string"))
    whole = F.col("job_id").isNotNull() & F.col("s").isNotNull()
    return lines.select(
        *keep,
        job_id.alias("job_id"),
        F.col("t").cast("int").alias("t"),
        F.col("m").cast("int").alias("m"),
        strip_control_chars(skill).alias("s"),
        strip_control_chars(null_if_missing(F.col("skill_cluster").cast("string"))).alias("sc"),
        strip_control_chars(null_if_missing(F.col("skill_cluster_family").cast("string"))).alias("scf"),
    ).where(whole | F.col("problem").isNotNull() if "problem" in keep else whole)


def conform_skills(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Skill rows of the chosen skills archives, stamped with their period.

    ``chosen`` only holds months that have a postings archive, and has one
    row per dataset and month, so it is broadcast.
    """
    periods = F.broadcast(archives_of(chosen, SKILLS_DATASET))
    return conform_skill_lines(lines.join(periods, "archive"))


def land_skills(
    spark: SparkSession,
    lines: DataFrame,
    chosen: DataFrame,
    path: str,
    only_missing: bool = False,
) -> DataFrame:
    """Write conformed skills as Parquet partitioned by t and m; read them back."""
    land_by_period(spark, lambda c: conform_skills(lines, c), chosen, SKILLS_DATASET, path, only_missing)
    return read_landed_skills(spark, path)


def read_landed_skills(spark: SparkSession, path: str) -> DataFrame:
    return read_landed(spark, path, SKILL_SCHEMA)
