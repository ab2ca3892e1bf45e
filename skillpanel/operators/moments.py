"""Mergeable moment states (count, mean, M2) and what is built from them.

A state (n, mean, m2) of a set of values has m2 = sum of squared deviations
from the mean. States of disjoint sets merge exactly (Chan et al.), so they
can be kept per month and folded into years, maintained by a stream, or
computed in pieces and combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.joins import broadcast_if_small

# Running states are computed over range partitions of about this many rows.
RUNNING_ROWS_PER_PART = 2_000_000


def moment_state(col: str) -> list[F.Column]:
    """Aggregate expressions for the state of ``col``: n, mean, m2."""
    return [
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        (F.var_pop(col) * F.count(col)).alias("m2"),
    ]


def group_moments(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Moment state of ``col`` per group (partial aggregation, any group size)."""
    return df.groupBy(*keys).agg(*moment_state(col))


def merge_moments(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold several states per group into one.

    N = sum n; mean = sum(n * mean) / N; M2 = sum(m2 + n * (mean - merged
    mean)^2). States with n = 0 are ignored. Each group holds one state per
    piece (for example per month), so the window over it is small.
    """
    live = states.where(F.col("n") > 0)
    w = Window.partitionBy(*keys)
    merged_mean = F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w)
    return (
        live.withColumn("_mu", merged_mean)
        .groupBy(*keys)
        .agg(
            F.sum("n").cast("long").alias("n"),
            F.first("_mu").alias("mean"),
            F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("_mu"), 2)).alias("m2"),
        )
    )


def finalize_moments(states: DataFrame) -> DataFrame:
    """Mean, population and sample standard deviation from states.

    Both deviations are 0 for a single value; everything is null for n = 0.
    """
    n = F.col("n")
    return states.withColumns(
        {
            "mean": F.when(n > 0, F.col("mean")),
            "std_pop": F.when(n == 1, F.lit(0.0)).when(n > 1, F.sqrt(F.col("m2") / n)),
            "std_samp": F.when(n == 1, F.lit(0.0)).when(n > 1, F.sqrt(F.col("m2") / (n - 1))),
        }
    ).drop("m2")


def running_moments(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    col: str,
    rows_per_part: int = RUNNING_ROWS_PER_PART,
) -> DataFrame:
    """State of ``col`` after each row, within each group in ``order``.

    A distributed prefix scan, so a group holding most rows is still spread
    over many tasks:

    1. Range-partition by (group, order) and checkpoint, fixing contiguous
       pieces of each group's order in numbered partitions.
    2. Aggregate one state per (partition, group) -- a small table -- and fold
       the states of earlier partitions into each piece's starting state.
    3. Compute running states within each piece with a window over
       (partition, group), whose size is bounded by the partition size, and
       merge the piece's starting state into every row.
    """
    spark = df.sparkSession
    n_rows = df.count()
    parts = max(1, -(-n_rows // rows_per_part))
    spark_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(parts, min(spark_parts, max(1, n_rows // 1000)))
    sort_cols = [group, *order]
    pieces = (
        df.repartitionByRange(parts, *[F.col(c).asc() for c in sort_cols])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )

    # Starting state of each piece: the merge of all earlier pieces of its
    # group. Sums are taken around the group mean to keep them well scaled.
    piece = pieces.groupBy("_part", group).agg(*moment_state(col))
    per_group = Window.partitionBy(group)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    centre = F.sum(F.col("n") * F.col("mean")).over(per_group) / F.sum("n").over(per_group)
    piece = piece.withColumn("_c", centre).withColumn("_d", F.col("mean") - F.col("_c"))
    n0 = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    s1 = F.coalesce(F.sum(F.col("n") * F.col("_d")).over(earlier), F.lit(0.0))
    s2 = F.coalesce(
        F.sum(F.col("m2") + F.col("n") * F.col("_d") * F.col("_d")).over(earlier), F.lit(0.0)
    )
    start = piece.select(
        "_part",
        group,
        n0.alias("_n0"),
        F.when(n0 > 0, F.col("_c") + s1 / n0).alias("_mean0"),
        F.when(n0 > 0, s2 - s1 * s1 / n0).otherwise(F.lit(0.0)).alias("_m20"),
    )

    # Running state within each piece, then merged with the piece's start.
    within = Window.partitionBy("_part", group).orderBy(*[F.col(c).asc() for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = pieces.select(
        *df.columns,
        "_part",
        F.count(col).over(within).alias("_k"),
        F.avg(col).over(within).alias("_mk"),
        (F.var_pop(col).over(within) * F.count(col).over(within)).alias("_m2k"),
    )
    # One row per (partition, group): broadcast unless the group key is
    # unexpectedly fine-grained.
    joined = local.join(broadcast_if_small(start), ["_part", group])
    n_all = F.col("_n0") + F.col("_k")
    delta = F.col("_mk") - F.col("_mean0")
    mean = F.when(F.col("_n0") == 0, F.col("_mk")).otherwise(
        F.col("_mean0") + delta * F.col("_k") / n_all
    )
    m2 = F.when(F.col("_n0") == 0, F.col("_m2k")).otherwise(
        F.col("_m20") + F.col("_m2k") + delta * delta * F.col("_n0") * F.col("_k") / n_all
    )
    return joined.select(
        *df.columns,
        n_all.cast("long").alias("n"),
        mean.alias("mean"),
        m2.alias("m2"),
    )


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], col: str, accuracy: int = 10_000
) -> DataFrame:
    """Exact count and approximate quartiles of ``col`` per group.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most n / accuracy, and every answer is a value of the
    group.
    """
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            *keys,
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("q2"),
            F.col("_q")[2].alias("q3"),
        )
    )
