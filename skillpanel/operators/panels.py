"""The skill-demand panels: counts, weights and breadth summaries.

All panels are hash aggregates with a partial (map-side) stage, so a very
common skill or a large cell is combined on every executor before the shuffle.
Distinct counts go through Spark's two-level distinct aggregation, which first
deduplicates (key, posting) pairs and then counts, so a hot key never holds
its postings in one task. Exact medians use the value-count map of
``median``; breadth counts are small integers, so those maps stay tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Skill hierarchy levels and the breadth count each level's weights use.
LEVELS = {"s": "s_n", "sc": "sc_n", "scf": "scf_n"}
BREADTH = ("s_n", "sc_n", "scf_n")
SUMMARY_STATS = ("mean", "std", "median")

COUNT_PANELS = {"skill_counts": "s", "cluster_counts": "sc", "family_counts": "scf"}
WEIGHT_PANELS = {"skill_weights": "s", "cluster_weights": "sc", "family_weights": "scf"}
PANEL_NAMES = (
    "skill_counts",
    "cluster_counts",
    "family_counts",
    "skill_weights",
    "cluster_weights",
    "family_weights",
    "cell_summary",
    "year_summary",
)


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are all present: groups with a null key are dropped."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _weight(level: str) -> Column:
    return F.sum(F.try_divide(F.lit(1.0), F.col(LEVELS[level]))).alias("weight")


def skill_counts(fact: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Fact rows per cell and skill: mentions, not postings."""
    keys = [*cell, "s"]
    return _non_null(fact, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def distinct_posting_counts(fact: DataFrame, cell: Sequence[str], level: str) -> DataFrame:
    """Distinct postings per cell and cluster (``sc``) or family (``scf``)."""
    keys = [*cell, level]
    return _non_null(fact, keys).groupBy(*keys).agg(F.count_distinct("job_id").alias("n"))


def cluster_counts(fact: DataFrame, cell: Sequence[str]) -> DataFrame:
    return distinct_posting_counts(fact, cell, "sc")


def family_counts(fact: DataFrame, cell: Sequence[str]) -> DataFrame:
    return distinct_posting_counts(fact, cell, "scf")


def level_weights(fact: DataFrame, cell: Sequence[str], level: str) -> DataFrame:
    """Sum of 1 / breadth over the fact rows of each cell and level key.

    Rows are not deduplicated: two skills of one cluster in a posting add
    2 / sc_n, as the weights are defined.
    """
    keys = [*cell, level]
    return _non_null(fact, keys).groupBy(*keys).agg(_weight(level))


def skill_weights(fact: DataFrame, cell: Sequence[str]) -> DataFrame:
    return level_weights(fact, cell, "s")


def cluster_weights(fact: DataFrame, cell: Sequence[str]) -> DataFrame:
    return level_weights(fact, cell, "sc")


def family_weights(fact: DataFrame, cell: Sequence[str]) -> DataFrame:
    return level_weights(fact, cell, "scf")


def counts_and_weights(fact: DataFrame, cell: Sequence[str], level: str = "s") -> DataFrame:
    """Counts (n) and weights of skills, clusters or families in one aggregate.

    n is the number of fact rows for skills, and of distinct postings for the others.
    """
    keys = [*cell, level]
    n = F.count(F.lit(1)) if level == "s" else F.count_distinct("job_id")
    return _non_null(fact, keys).groupBy(*keys).agg(n.alias("n"), _weight(level))


def _summary_measures(
    mean_std: Sequence[str] = (), mean_only: Sequence[str] = ()
) -> list[Column]:
    measures = [F.count(F.lit(1)).alias("n_rows")]
    for x in BREADTH:
        measures += [
            F.avg(x).alias(f"{x}_mean"),
            F.stddev_samp(x).alias(f"{x}_std"),
            F.median(x).cast("double").alias(f"{x}_median"),
        ]
    for x in mean_std:
        measures += [F.avg(x).alias(f"{x}_mean"), F.stddev_samp(x).alias(f"{x}_std")]
    for x in mean_only:
        measures += [F.avg(x).alias(f"{x}_mean")]
    return measures


def cell_summary(
    fact: DataFrame,
    cell: Sequence[str],
    wage_mean_std: Sequence[str] = (),
    wage_mean_only: Sequence[str] = (),
) -> DataFrame:
    """Per cell: fact rows, and mean, sample deviation and exact median of
    each breadth count; optionally mean and deviation of wage columns.

    A posting with k skill rows weighs k times in every statistic.
    """
    return _non_null(fact, cell).groupBy(*cell).agg(*_summary_measures(wage_mean_std, wage_mean_only))


def year_summary(
    fact: DataFrame,
    time_keys: Sequence[str] = ("t",),
    wage_mean_std: Sequence[str] = (),
    wage_mean_only: Sequence[str] = (),
) -> DataFrame:
    """The summary measures per period over all of its fact rows.

    Computed from rows, not from cell summaries: medians do not combine, and
    rows with a null dimension count here though no cell holds them.
    """
    return fact.groupBy(*time_keys).agg(*_summary_measures(wage_mean_std, wage_mean_only))


def top_n_per_group(
    panel: DataFrame, group: Sequence[str], measure: str, tie_break: Sequence[str], n: int = 5
) -> DataFrame:
    """The n rows with the largest measure per group, with a 1-based rank.

    Ties are broken by ``tie_break`` ascending. The filter on row_number is
    planned as a group limit, which keeps at most n rows per group on each
    executor before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break])
    return panel.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total order over all rows.

    A global sort range-partitions the rows; each row gets its offset within
    its sorted partition, and the partitions' row counts (one small row per
    partition) give each partition's starting offset. No step moves all rows
    to one task. The sorted rows are checkpointed so both passes see the same
    partitions.
    """
    ordered = (
        df.orderBy(*[F.col(c).asc() for c in order])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over that small table is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # The lower 33 bits of the generated id are the row number in its partition.
    in_part = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + in_part + 1).cast("long"))
        .drop("_part", "_row", "_offset")
    )
