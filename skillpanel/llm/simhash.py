"""SimHash near-dedup: fingerprints, and all links within a few bits.

Fingerprints are 64 bits long. The search takes every different fingerprint
once, however many documents share it:

1. Two fingerprints that differ in at most d bits agree wholly on two of d + 2
   blocks of bits. For each two blocks, fingerprints that agree there form a
   shard; only a shard's members can be near through these blocks.
2. A large shard is split further by the distance to vantage points. By the
   triangle inequality, near fingerprints differ by at most d in that distance,
   so each ring overlaps the next by d and no link is lost at its edge.
3. Within a shard, a vantage-point tree halves the members by distance as long
   as the triangle bound prunes anything, and compares what remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.components import components
from skillpanel.llm.corpus import table

SHINGLE = 4
MAX_BITS = 4
# Shards above this many fingerprints are split by vantage points.
SHARD_ROWS = 20_000
# Splits of a shard follow its size, up to this many vantage points.
MAX_SPLITS = 8


def _hashes(words: list[bytes], shingle: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of a text's shingles, in runs of bounded size."""
    if len(words) < shingle:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], dtype=np.uint64)
        return
    digest, join, step = xxhash.xxh64_intdigest, b" ".join, 1 << 16
    for at in range(0, len(words) - shingle + 1, step):
        part = words[at : at + step + shingle - 1]
        runs = zip(*[part[k:] for k in range(shingle)], strict=False)
        yield np.fromiter((digest(join(run), 42) for run in runs), dtype=np.uint64)


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """A bit is set if more than half of the shingle hashes have it; no words: 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in _hashes(words, shingle):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", shingle: int = SHINGLE) -> Column:
    """The 64-bit SimHash fingerprint of a text, as a long. Null counts as empty.

    Words are split at ASCII white space, with A-Z in lower case.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(F.col(text))


def _block_masks(max_bits: int) -> list[int]:
    """For each two of max_bits + 2 blocks of a fingerprint, their bits (signed)."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _shards(prints: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """Rows (shard, print): every near pair shares a shard."""
    agreed = [F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_block_masks(max_bits))]
    rows = prints.select("print", F.explode(F.array(*agreed)).alias("s")).select("print", F.xxhash64("s.blocks", "s.bits").alias("shard"))
    large = rows.groupBy("shard").agg(F.count("*").alias("size")).where(F.col("size") > shard_rows)
    # A split parts a shard into about three overlapping rings.
    splits = F.least(F.ceil(F.log2(F.col("size") / shard_rows)), F.lit(MAX_SPLITS))
    rows = rows.join(large.select("shard", splits.alias("splits")), "shard", "left")
    width = 2 * max_bits + 1

    def rings(path: Column, level: Column) -> Column:
        """Extend each path by the ring of the next vantage point, and by its neighbour at the edge."""
        vantage = F.xxhash64(level, F.lit("vantage point"))
        distance = F.bit_count(F.col("print").bitwiseXOR(vantage))
        near = F.array_distinct(F.array(F.floor(distance / width), F.floor((distance + max_bits) / width)))
        return F.flatten(F.transform(path, lambda p: F.transform(near, lambda n: F.xxhash64(p, n))))

    levels = F.sequence(F.lit(1), F.col("splits"))
    paths = F.when(F.col("splits").isNull(), F.array("shard")).otherwise(F.aggregate(levels, F.array("shard"), rings))
    return rows.select(F.explode(paths).alias("shard"), "print")


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def _tree_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all near fingerprints of a large shard, by a vantage-point tree.

    Halves overlap by ``max_bits``. A half that the triangle bound can't make
    clearly smaller is compared row by row; there, a row is linked once to each
    group that it joins, so a dense group of n gives about n links, not n * n.
    """
    todo = [prints]
    while todo:
        part = todo.pop()
        if len(part) > 256:
            distance = np.bitwise_count(part ^ part[0]).astype(int)
            middle = int(np.median(distance))
            inner, outer = part[distance <= middle], part[distance > middle - max_bits]
            if max(len(inner), len(outer)) < 0.7 * len(part):
                todo += [inner, outer]
                continue
        group = np.arange(len(part))
        for i in range(1, len(part)):
            near = np.flatnonzero(_near(part[:i], part[i], max_bits))
            if len(near):
                joined, first = np.unique(group[near], return_index=True)
                group[: i + 1][np.isin(group[: i + 1], joined)] = i
                yield np.full(len(first), part[i]), part[near[first]]


def _shard_links(shard: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within whole shards, given row by row in the order of their shards."""
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    sizes = np.diff(np.r_[starts, len(shard)])
    pairs = []
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
        pairs += _tree_links(prints[start : start + size], max_bits)
    # Small shards, all at once: each row against the next, the one after it, and so on.
    rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= 32), sizes))
    step = 1
    while len(rows):
        rows = rows[rows + step < len(shard)]
        rows = rows[shard[rows] == shard[rows + step]]
        near = rows[_near(prints[rows], prints[rows + step], max_bits)]
        pairs.append((prints[near], prints[near + step]))
        step += 1
    if pairs:
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs, strict=True))
        yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def links_in_shards(sharded: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the fingerprints of each shard that differ in at most ``max_bits`` bits.

    ``sharded`` has rows (shard long, print long). Within a large shard only as
    many links are returned as connect what is near.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held = np.array([], dtype=np.int64), np.array([], dtype=np.uint64)
        for batch in batches:
            shard = np.concatenate([shard, batch["shard"].to_numpy()])
            held = np.concatenate([held, batch["print"].to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            yield from _shard_links(shard[:whole], held[:whole], max_bits) if whole else ()
            shard, held = shard[whole:], held[whole:]
        if len(shard):
            yield from _shard_links(shard, held, max_bits)

    ordered = sharded.select("shard", "print").repartition("shard").sortWithinPartitions("shard", "print")
    return ordered.mapInPandas(search, "a long, b long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) between different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has a column print (long), each value once.
    """
    return links_in_shards(_shards(prints, max_bits, shard_rows), max_bits)


def near_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each row's fingerprint and the smallest key that near fingerprints lead to.

    Returns key, fingerprint (16 lower-case hex digits) and component_id. Links
    hold between fingerprints that differ in at most ``max_bits`` bits; a group
    is all that links reach. Texts without words share the fingerprint zero.
    """
    marked = docs.select(key, fingerprint(text, shingle).alias("print")).checkpoint()
    prints = marked.groupBy("print").agg(F.min(key).alias("first")).checkpoint()
    groups = components(near_links(prints.select("print"), max_bits))
    named = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(firsts, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return marked.join(ids, "print").select(key, digits.alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(table(spark, data_dir, "documents"))


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each near-duplicate group, that with the smallest key, with all columns.

    Rows without a key all stay.
    """
    later = near_groups(docs, text, key).where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(later, key, "left_anti")
