"""Landing conformed rows as Parquet partitioned by file period (t, m)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# True in the one row of each landed period that is no line of a file.
MARKER = "_landed"


def landed_periods(spark: SparkSession, path: str) -> DataFrame | None:
    """Periods (t, m) already present in a landed table, or None if there is none.

    Only the partition columns are selected, so no data column is read.
    """
    try:
        return spark.read.parquet(path).select("t", "m").distinct()
    except AnalysisException:
        return None


def land_by_period(
    spark: SparkSession,
    build: Callable[[DataFrame], DataFrame],
    chosen: DataFrame,
    dataset: str,
    path: str,
    only_missing: bool = False,
) -> None:
    """Write ``build(chosen)`` partitioned by t and m, replacing only those periods.

    Dynamic partition overwrite replaces exactly the periods the run writes and
    leaves every other period in place; the commit moves whole period folders,
    so a stopped run leaves no partial period behind. Every chosen period also gets
    one marker row, which readers skip: a period that has no lines any more is
    then overwritten too, instead of keeping its old rows. With ``only_missing``,
    periods already landed are left out of ``chosen`` before building.
    """
    if only_missing:
        done = landed_periods(spark, path)
        if done is not None:
            # At most one row per calendar month: safe to bring to the driver.
            todo = chosen.where(F.col("dataset") == dataset).join(done, ["t", "m"], "left_anti")
            missing = [(r.t, r.m) for r in todo.select("t", "m").collect()]
            if not missing:
                return
            wanted = F.lit(False)
            for t, m in missing:
                wanted = wanted | ((F.col("t") == t) & (F.col("m") == m))
            chosen = chosen.where(wanted)
    markers = chosen.where(F.col("dataset") == dataset).select("t", "m", F.lit(True).alias(MARKER)).distinct()
    rows = build(chosen).unionByName(markers, allowMissingColumns=True)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("t", "m")
        .parquet(path)
    )


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a landed table back with its declared schema and column order."""
    stored = T.StructType([*schema.fields, T.StructField(MARKER, T.BooleanType())])
    df = spark.read.schema(stored).parquet(path).where(F.col(MARKER).isNull())
    return df.select(*[f.name for f in schema.fields])
