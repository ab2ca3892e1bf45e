"""Stream sources: posting and skill lines arriving as files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw line layouts as the vendor tables hold them.
POSTING_LINE_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("archive", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("job_date", T.TimestampType()),
        T.StructField("title", T.StringType()),
        *[
            T.StructField(c, T.StringType())
            for c in (
                "soc", "soc_name", "employer", "sector", "sector_name", "naics3", "naics4", "naics5",
                "naics6", "city", "state", "county", "fips_state", "fips_county", "fips",
            )
        ],
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        *[
            T.StructField(c, T.StringType())
            for c in ("msa", "msa_name", "best_fit_msa", "best_fit_msa_name", "best_fit_msa_type")
        ],
        *[T.StructField(c, T.DoubleType()) for c in ("min_salary", "max_salary", "min_hourly", "max_hourly")],
    ]
)

SKILL_LINE_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("archive", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("skill", T.StringType()),
        T.StructField("skill_cluster", T.StringType()),
        T.StructField("skill_cluster_family", T.StringType()),
    ]
)


def line_stream(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Lines as they land: every new Parquet file in ``folder`` is read once.

    A micro-batch takes all files that wait, so a backlog uses the whole
    cluster; ``files_per_batch`` bounds it where memory or latency asks for that.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
