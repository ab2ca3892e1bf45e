"""Shared pieces of the corpus operators: tables, white space, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpanel.workspace import shared_root

# ASCII white space, as a character class for Java's and Spark's patterns.
WHITE = r"[\x20\x09-\x0D]"
# A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder. Operators write their intermediate results below the shared root, so it is settled first."""
    shared_root(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def running_total(
    rows: DataFrame, groups: list[str], order: list[str], value: Column, name: str, slices: int = 1024
) -> DataFrame:
    """Add the total of ``value`` over the rows that stand before a row in its group.

    Rows stand in the order of a hash of ``order``, then of ``order`` itself.
    A group is cut into ``slices`` ranges of that hash: each range is summed
    with map-side aggregation, and only its own rows are sorted together, so a
    group with a third of all rows still spreads over the cluster. Null keys
    form a group of their own. Rows equal in ``order`` stand in any order.
    """
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices))).withColumn("_value", value)
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    starts = sums.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    starts = starts.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_start")
    on = F.lit(True)
    for key in keys:
        on = on & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    inside = Window.partitionBy(*keys).orderBy(F.xxhash64(*order), *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, on)
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop(*[f"_of_{k}" for k in keys], "_start", "_slice", "_value")
    )
