"""Near-duplicate vectors: all pairs with a cosine of 0.95 or more.

Unit vectors with a cosine of c lie sqrt(2 - 2c) apart. After a rotation each vector is
split into blocks of about 21 dimensions; of two near vectors, at least one block lies
within its share of the squared distance (pigeonhole). So the blocks are joined one by
one, each by range:

1. The signs of a block's coordinates are its cell. A vector goes to its own cell and
   to those that reach within half the allowed distance, nearest first: the midpoint
   of two near vectors is that close to both, so they meet in its cell.
2. Who meets is compared by all signs at once, and what is near is taken together into
   clusters.
3. At high dimensions a vector reaches more cells than it goes to, so near vectors may
   still stand in different clusters. Each cluster's close members become a ball, every
   other vector a ball of its own, and all balls are compared with each other. By the
   triangle inequality, near vectors stand in the same ball or in balls that reach each
   other; those are taken together.
4. Within each of these groups the cosine of every pair is computed from the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from math import acos, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.components import components
from skillpanel.llm.corpus import table
from skillpanel.llm.simhash import links_in_shards

MIN_COSINE = 0.95
BLOCK = 21
# Cells of a block that a vector goes to at most. Of random pairs with a cosine of just
# MIN_COSINE, 99 in 100 meet; of those with 0.97, 999 in 1,000. The balls find the rest.
CELLS = 12
# Coordinates of a block whose sign may differ in a neighbouring cell: those nearest to zero.
TURNED = 8
# Groups above this many vectors are compared part by part, in several tasks.
PART = 4096
# A group has up to so many parts, and more only if a part would hold more vectors than
# PART_ROWS: each vector is sent once for every part.
PARTS = 8
PART_ROWS = 131_072
# What single precision may lose of a cosine.
ROUNDING = 1e-5


@cache
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows as unit vectors, in double precision."""
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_size(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and rotated unit vectors, for each number of dimensions."""
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, _units(vectors.to_numpy()[at]) @ _rotation(int(size))


def _bits(signs: np.ndarray) -> np.ndarray:
    return signs.astype(np.int64) @ (np.int64(1) << np.arange(signs.shape[1], dtype=np.int64))


def signs(vector: str) -> Column:
    """The signs of a rotated vector's first 64 coordinates, as a long."""

    @F.pandas_udf("long")
    def of(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), dtype=np.int64)
        for at, rotated in _by_size(vectors):
            out[at] = _bits(rotated[:, :64] > 0)
        return pd.Series(out)

    return of(F.col(vector))


def cells(vector: str, min_cosine: float = MIN_COSINE, most: int = CELLS) -> Column:
    """The cells of all blocks that a vector goes to, as an array of longs."""
    # Each set of coordinates that may change their signs together.
    turns = (np.arange(1 << TURNED)[:, None] >> np.arange(TURNED)) & 1

    @F.pandas_udf("array<long>")
    def of(vectors: pd.Series) -> pd.Series:
        out: list = [None] * len(vectors)
        for at, rotated in _by_size(vectors):
            size = rotated.shape[1]
            edges = np.linspace(0, size, max(1, round(size / BLOCK)) + 1).round().astype(int)
            found, near = [], []
            for number, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                block = rotated[:, start:end]
                close = np.argsort(np.abs(block), axis=1)[:, :TURNED]
                sets = turns[: 1 << close.shape[1], : close.shape[1]]
                # Squared distance to the cell where a set of signs is turned.
                away = np.take_along_axis(block, close, 1) ** 2 @ sets.T
                first = np.argsort(away, axis=1)[:, :most]
                flips = (np.int64(1) << close) @ sets.T
                own = _bits(block > 0)[:, None] ^ np.take_along_axis(flips, first, 1)
                found.append(own + (np.int64(number) << 40) + (np.int64(size) << 50))
                near.append(np.take_along_axis(away, first, 1) <= (2 - 2 * min_cosine) * (end - start) / size / 4)
            for i, row, kept in zip(at, np.hstack(found), np.hstack(near), strict=True):
                out[i] = row[kept]
        return pd.Series(out)

    return of(F.col(vector))


def angle(vector: str, other: str) -> Column:
    """The angle between two vectors of the same length."""

    @F.pandas_udf("double")
    def of(vectors: pd.Series, others: pd.Series) -> pd.Series:
        out, sizes = np.zeros(len(vectors)), vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            cosine = (_units(vectors.to_numpy()[at]) * _units(others.to_numpy()[at])).sum(axis=1)
            out[at] = np.arccos(np.clip(cosine, -1, 1))
        return pd.Series(out)

    return of(F.col(vector), F.col(other))


def _compare(task: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each vector of a task: how many it links with here, and the smallest key that links lead to.

    Vectors stand in the order of their keys. A task with two parts compares only across
    them. Vectors with a radius are the centres of balls: these link if any two points of
    theirs may be near.
    """
    left = right = _units(task["vector"].to_numpy())
    least = min_cosine
    if "radius" in task:
        # cos(a + b) = cos a cos b - sin a sin b, as two more dimensions.
        radius = task["radius"].to_numpy()
        reach = radius + acos(min_cosine)
        left, right = (
            np.column_stack(x).astype(np.float32) for x in ((left, -np.cos(reach), np.sin(reach)), (right, np.cos(radius), np.sin(radius)))
        )
        least = -ROUNDING
    low, high = task["low"].iloc[0], task["high"].iloc[0]
    rows, columns = (np.flatnonzero(task["part"].to_numpy() == x) for x in (low, high))
    left, right = left[rows], right[columns]
    copies = task["copies"].to_numpy()
    links, group = np.zeros(len(task), dtype=np.int64), np.arange(len(task))
    for i, j in product(range(0, len(rows), 512), range(0, len(columns), 4096)):
        near = left[i : i + 512] @ right[j : j + 4096].T >= least
        ours, theirs = rows[i : i + 512], columns[j : j + 4096]
        if low == high:
            near &= ours[:, None] != theirs
        linked = near.any(axis=1)
        if not linked.any():
            continue
        near, ours = near[linked], ours[linked]
        links[ours] += near @ copies[theirs]
        if low != high:
            links[theirs] += copies[ours] @ near
        for row, found in zip(ours, near, strict=True):
            joined = np.unique(group[np.append(theirs[found], row)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    keys = task["first"].to_numpy()
    return pd.DataFrame({"first": keys, "links": links, "least": keys[group]})


def _compared(rows: DataFrame, min_cosine: float) -> DataFrame:
    """Every two vectors of a group compared: rows (first, links, least), several for a vector.

    ``rows`` has the columns group, first, copies and vector, and radius for balls.
    """
    size = F.count("*")
    most = F.greatest(F.least(F.ceil(size / PART), F.lit(PARTS)), F.ceil(size / PART_ROWS))
    parts = rows.groupBy("group").agg(most.alias("parts"), size.alias("members")).where("members > 1")
    # Every two parts of a group meet in one task.
    own = F.pmod(F.xxhash64("first"), F.col("parts"))
    tasks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda j: F.struct(F.least("part", j).alias("low"), F.greatest("part", j).alias("high")))
    spread = rows.join(parts, "group").withColumn("part", own).withColumn("t", F.explode(tasks)).select("part", "t.*", *rows.columns)
    place = ["group", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            edges = np.flatnonzero((held[place].to_numpy()[1:] != held[place].to_numpy()[:-1]).any(axis=1)) + 1
            done = [_compare(held[a:b], min_cosine) for a, b in zip(np.r_[0, edges], edges, strict=False)]
            if done:
                yield pd.concat(done)
                held = held[edges[-1] :]
        if held is not None and len(held):
            yield _compare(held, min_cosine)

    ordered = spread.repartition(*place).sortWithinPartitions(*place, "first")
    return ordered.mapInPandas(compare, "first long, links long, least long")


def _clusters(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """``distinct`` with a cluster for each vector: near vectors share one."""
    differing = acos(min_cosine) / pi
    max_bits = round(64 * differing + 4.5 * sqrt(64 * differing * (1 - differing)))
    met = links_in_shards(distinct.select(F.explode(cells("vector", min_cosine)).alias("shard"), "print"), max_bits)
    groups = components(met)
    return distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "first", "copies", "vector", F.xxhash64(F.coalesce("component", "print"), F.size("vector")).alias("cluster")
    )


def _groups(clustered: DataFrame, min_cosine: float) -> DataFrame:
    """Rows (group, first, copies, vector): all near vectors share a group, whatever their clusters."""
    centres = clustered.groupBy("cluster").agg(F.min_by("vector", "first").alias("centre"))
    placed = clustered.join(centres, "cluster").withColumn("away", angle("vector", "centre"))
    close = F.col("away") <= acos(min_cosine) / 2
    placed = placed.select(
        "first",
        "copies",
        "vector",
        F.xxhash64(F.when(close, F.col("centre")).otherwise(F.col("vector"))).alias("ball"),
        F.when(close, F.col("away")).otherwise(0.0).alias("away"),
    ).checkpoint()
    balls = placed.groupBy("ball").agg(F.min_by("vector", "away").alias("vector"), F.max("away").alias("radius"))
    # Vectors of different lengths are never compared.
    balls = balls.select(F.size("vector").cast("long").alias("group"), F.col("ball").alias("first"), F.lit(1).cast("long").alias("copies"), "vector", "radius")
    joined = components(_compared(balls, min_cosine), "first", "least")
    return placed.join(joined, placed["ball"] == joined["node"], "left").select(
        F.coalesce("component", "ball").alias("group"), "first", "copies", "vector"
    )


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Each row's number of near rows and the smallest key that they lead to.

    Returns key, n_links (other rows with a cosine of at least ``min_cosine``) and
    component_id. Keys are longs. Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, and neither do rows without a key; vectors of
    different lengths don't link. Equal vectors are compared once for all.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    # Adding zero makes the negative zero an ordinary one.
    plain = F.when(usable, F.transform(vector, lambda x: x + F.lit(0).cast("float")))
    rows = vectors.select(F.col(key).alias("key"), plain.alias("vector"))
    name = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("print", signs("vector")).checkpoint()

    compared = _compared(_groups(_clusters(distinct, min_cosine), min_cosine), min_cosine).checkpoint()
    groups = components(compared, "first", "least").toDF("first", "component")
    links = compared.groupBy("first").agg(F.sum("links").alias("links"))
    found = distinct.join(links, "first", "left").join(groups, "first", "left").select(
        *name,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    return rows.select("key", *[F.when(F.col("vector").isNotNull(), h).alias(n) for h, n in zip(name, ("h1", "h2"), strict=True)]).join(
        found, ["h1", "h2"], "left"
    ).select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; the smallest of each group is kept."""
    found = near_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
