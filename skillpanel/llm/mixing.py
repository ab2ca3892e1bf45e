"""Mixing sources to target weights by entropy balancing.

Of all ways to reach given token totals, entropy balancing takes the one that
stays closest to the corpus as it is: each document's rate is the exponential
of a sum of multipliers, one for each constraint that the document falls under.
Newton's method finds the multipliers on the convex dual problem; each step is
one aggregate in Spark. Rates then become whole copies of documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.corpus import WORD, running_total, table, whole_text

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Each source's target tokens.

    ``sizes`` has one row for each source: source, source_size. Sources in the
    order of their names (null last) weigh ``weights`` in turn and share the
    total; none gets more than ``most`` times its size, and what exceeds that
    is shared anew among the others by weight. Returns source, source_size, target.
    """
    # One row for each source, so this is small whatever the corpus holds.
    rows = sizes.orderBy(F.col("source").asc_nulls_last()).toPandas()
    size = rows["source_size"].to_numpy(dtype=float)
    weight = pd.Series([weights[i % len(weights)] for i in range(len(rows))], dtype=float).to_numpy()
    target, open_ = size * most, size > 0
    while open_.any():
        left = size.sum() - target[~open_].sum()
        share = left * weight / weight[open_].sum()
        over = open_ & (share > size * most)
        if not over.any():
            target[open_] = share[open_]
            break
        open_ &= ~over
    rows["target"] = target
    kind = sizes.schema["source"].dataType.simpleString()
    names = [None if pd.isna(s) else s for s in rows["source"]]
    data = [(s, int(n), float(t)) for s, n, t in zip(names, rows["source_size"], target, strict=True)]
    return sizes.sparkSession.createDataFrame(data, f"source {kind}, source_size long, target double")


def balance_rates(
    cells: DataFrame, targets: dict[str, DataFrame], size: str = "size", close: float = 1e-6, steps: int = 60
) -> DataFrame:
    """Add each row's rate, so that size times rate adds up to every target.

    ``targets`` names columns of ``cells``; each table has that column, once for
    each value, and target. Rows with the same values get the same rate, so pass
    totals for each combination of values rather than single documents. With
    several columns the targets must be within reach together; a step takes the
    columns in turn, each by a Newton step on its own multipliers.
    """
    cells = cells.withColumn("_tilt", F.lit(0.0)).checkpoint()
    for _ in range(steps):
        off = 0.0
        for column, wanted in targets.items():
            got = cells.groupBy(column).agg(F.sum(F.col(size) * F.exp("_tilt")).alias("got"))
            both = got.join(wanted.select(F.col(column).alias("_value"), "target"), F.col(column).eqNullSafe(F.col("_value")))
            # The dual's gradient over its curvature, kept short so that no step overshoots far.
            ratio = F.when(F.col("got") > 0, F.col("target") / F.col("got") - 1).otherwise(0.0)
            step = both.select("_value", F.least(ratio, F.lit(1.0)).alias("step"), ratio.alias("ratio")).checkpoint()
            off = max(off, step.agg(F.max(F.abs("ratio"))).first()[0] or 0.0)
            cells = cells.join(step, F.col(column).eqNullSafe(F.col("_value")), "left")
            cells = cells.withColumn("_tilt", F.col("_tilt") + F.coalesce("step", F.lit(0.0))).drop("_value", "step", "ratio")
        cells = cells.checkpoint()
        if off < close:
            break
    return cells.withColumn("rate", F.exp("_tilt")).drop("_tilt")


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Of a source's open documents, a set whose sizes come nearest to what is left of its target.

    Every sum that the first n documents can reach is a bit of a whole number. Sums of
    very long documents are counted in larger steps, about a millionth of all.
    """
    group = group.sort_values(["size", "key"], ascending=[False, True])
    step = max(1, int(group["size"].sum()) >> 20)
    sizes = [int(n) // step for n in group["size"]]
    reached = [1]
    for n in sizes:
        reached.append(reached[-1] | reached[-1] << n)
    left = max(0, round(float(group["left"].iloc[0]) / step))
    below = (reached[-1] & ((2 << left) - 1)).bit_length() - 1
    above = reached[-1] >> left
    nearest = left + (above & -above).bit_length() - 1 if above else below
    at = below if left - below <= nearest - left else nearest
    taken = []
    for i in range(len(sizes) - 1, -1, -1):
        if not reached[i] >> at & 1:
            taken.append(i)
            at -= sizes[i]
    return group[["key"]].iloc[taken]


def whole_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Turn rates into copies whose sizes add up to each source's target.

    ``docs`` has key, source, size, rate and target. Every document gets its
    rate rounded down. Documents of a source and of like size then get one copy
    more, in the order of a hash of their keys, until their share of the target
    is reached. The few documents around that point in each size class, a number
    that doesn't grow with the corpus, are chosen together so that the source
    comes as near to its target as they allow. Adds copies (int).

    Tables with a row for each source, or for each of its size classes (64 at
    most), are broadcast: targets are kept by source, so sources are few.
    """
    docs = docs.withColumn("_whole", F.floor(F.col("rate") + 1e-4).cast("int"))
    docs = docs.withColumn("_class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
    docs = running_total(docs, ["source", "_class"], [key], F.col("size"), "_before").checkpoint()
    rest = F.greatest(F.col("rate") - F.col("_whole"), F.lit(0.0))
    classes = docs.groupBy("source", "_class").agg(F.sum("size").alias("_all"))
    classes = F.broadcast(classes.select(F.col("source").alias("_s"), F.col("_class").alias("_c"), "_all"))
    docs = docs.join(classes, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c"))).drop("_s", "_c")
    share = rest * F.col("_all")
    edge = (F.abs(F.col("_before") - share) < 4 * F.pow(F.lit(2.0), "_class")) & (rest > 1e-3) & (F.col("size") > 0)
    docs = docs.withColumn("_edge", edge)
    docs = docs.withColumn("_more", (F.col("_before") + F.col("size") <= share) & (F.col("size") > 0) & ~F.col("_edge"))
    left = docs.groupBy(F.col("source").alias("_s")).agg(
        (F.max("target") - F.sum(F.col("size") * (F.col("_whole") + F.col("_more").cast("int")))).alias("left")
    )
    filled = (
        docs.where("_edge").select(F.col(key).alias("key"), "source", "size")
        .join(F.broadcast(left), F.col("source").eqNullSafe(F.col("_s")))
        .drop("_s")
        .groupBy("source")
        .applyInPandas(_fill, docs.select(F.col(key).alias("key")).schema)
        .distinct()
    )
    docs = docs.join(filled.withColumn("_filled", F.lit(1)), F.col(key) == F.col("key"), "left").drop("key")
    copies = F.col("_whole") + F.col("_more").cast("int") + F.coalesce("_filled", F.lit(0))
    return docs.withColumn("copies", copies).drop("_whole", "_class", "_before", "_all", "_edge", "_more", "_filled")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Reads doc_id, text and source; a text's size is its number of words. Returns
    doc_id, source, size, source_size, target and copies, the same on every
    run. Null texts and texts without words have size 0 and are taken once, or
    as often as the whole part of their source's rate says. Null is a source of its own.
    """
    sized = docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))
    sized = sized.checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    rates = balance_rates(sizes, {"source": targets.select("source", "target")}, "source_size")
    rates = rates.join(targets.select(F.col("source").alias("_s"), "target"), F.col("source").eqNullSafe(F.col("_s")))
    rates = F.broadcast(rates.drop("_s").withColumnRenamed("source", "_s"))
    return whole_copies(sized.join(rates, sized["source"].eqNullSafe(rates["_s"])).drop("_s")).drop("rate")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of each document.

    Returns doc_id, size, source_size, target (of its source) and taken.
    """
    mixed = mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_copies(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    copies = mix(docs).where(F.col("copies") > 0).select(F.col("doc_id").alias("_id"), "copies")
    taken = docs.join(copies.groupBy("_id").agg(F.max("copies").alias("_copies")), docs["doc_id"].eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_id", "_copies", "_copy")
