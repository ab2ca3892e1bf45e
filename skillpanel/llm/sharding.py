"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is
no ring or table of shards to keep. The key seeds a chain of random jumps over
the shard numbers and lies in the last shard that the chain touches below the
number of shards. One more shard can therefore only take keys into itself:
going from n to n + 1 shards moves one row in n + 1, and none between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.corpus import running_total, table, whole_text

# A chain over n shards makes about ln(n) jumps; over a million shards one in
# 10^20 keys would need more than this many. Such a key stays where its last
# jump led, which keeps the rule for added shards.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (int, from 0) of a key among ``shards`` shards.

    Equal keys share a shard, so keys should be stable ids; null keys count as
    equal to each other. The jumps draw from Spark's 64-bit hash of the key and
    the jump's number.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    start = F.struct(F.lit(0.0).alias("shard"), F.lit(0.0).alias("next"))

    def jump(at: Column, number: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(number, key), 11) + 1) / F.lit(2.0**53)
        landed = F.floor(F.least((at["next"] + 1) / share, F.lit(float(shards)))).cast("double")
        moved = F.struct(at["next"].alias("shard"), landed.alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    numbers = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(numbers, start, jump, lambda at: at["shard"].cast("int"))


def write_shards(docs: DataFrame, folder: str, key: str = "doc_id", shards: int = 8) -> None:
    """Write the rows as Parquet, one ``shard=`` folder for each shard.

    Large shards are split over several files of even size.
    """
    placed = docs.withColumn("shard", jump_shard(F.col(key), shards))
    placed.hint("rebalance", "shard").write.mode("errorifexists").partitionBy("shard").parquet(folder)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard, its place there, and its shard if one were added.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law ('key': id and
    number of shards decide), shard, slot (from 0 without gaps in a shard) and
    grown_shard. A null text counts as empty. Equal ids share a shard and get
    slots of their own. An empty table gives no rows.
    """
    docs = table(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id",
        (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
        F.crc32(whole_text().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
    )
    placed = running_total(rows, ["shard"], ["doc_id"], F.lit(1).cast("long"), "slot")
    return placed.withColumn("grown_shard", jump_shard(F.col("doc_id"), shards + 1))
