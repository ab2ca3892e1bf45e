"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach: rows (node, component).

    Alternates two steps until no link changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest of them instead. Trees
    grow flat in about log(n) rounds, and no node's links meet in one task: the
    smallest neighbour is a map-side aggregate, joined back. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    pairs = pairs.checkpoint()
    state = _state(pairs)
    while True:
        both = pairs.select("high", "low").union(pairs.select(F.col("low"), F.col("high")))
        pairs = _to_smallest(both.toDF("node", "near")).where("near > node").select(F.col("near").alias("high"), "low")
        pairs = _to_smallest(pairs.distinct().toDF("node", "near"))
        own = pairs.select(F.col("node").alias("high"), "low")
        pairs = pairs.select(F.col("near").alias("high"), "low").union(own).where("high != low").distinct().checkpoint()
        before, state = state, _state(pairs)
        if state == before:
            roots = pairs.select(F.col("low").alias("node")).distinct()
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )


def _to_smallest(near: DataFrame) -> DataFrame:
    """(node, near, low): with the smallest of a node and its neighbours."""
    low = near.groupBy("node").agg(F.min("near").alias("low"))
    return near.join(low, "node").select("node", "near", F.least("node", "low").alias("low"))


def _state(pairs: DataFrame) -> tuple:
    """Count and checksum of the links; equal when nothing changed."""
    mixed = F.xxhash64("high", "low")
    return tuple(pairs.agg(F.count("*"), F.sum(F.shiftright(mixed, 24)), F.bit_xor(mixed)).first())
