"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.workspace import written

# Largest lookup table broadcast to every task. The survey table has about a
# thousand occupations per year and the skill taxonomy a few thousand skills;
# anything far beyond that is joined by shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast after checking its row count.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so the planner falls back to a shuffle join (with adaptive
    skew handling) instead of shipping it to every executor.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def last_of_chains(links: DataFrame, start: str, next: str) -> DataFrame:
    """Follow links from ``start`` to ``next`` to the end of each chain: rows (start, next) with the last one.

    Chains don't run in circles. Each round doubles how far a row looks ahead, and
    is written, so chains end after a few rounds and a lost executor costs one.
    """
    ahead = written(links.select(start, next))
    while True:
        further = ahead.select(F.col(start).alias(next), F.col(next).alias("_further"))
        ahead = written(ahead.join(further, next, "left").select(start, F.coalesce("_further", next).alias(next), "_further"))
        if ahead.where("_further IS NOT NULL").isEmpty():
            return ahead.select(start, next)
        ahead = ahead.drop("_further")
