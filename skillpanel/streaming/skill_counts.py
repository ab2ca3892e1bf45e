"""Skill counts per industry, occupation and year, kept current as lines stream in.

A posting's skills may land before or after its postings line, so the counts
of (posting row, skill row) pairs are maintained incrementally. Each
micro-batch:

1. stores its new cleaned posting keys and new skill rows in two state
   tables, partitioned by (t, m, batch) and overwritten per batch, so a
   replayed batch replaces exactly its own rows;
2. joins new postings to all skills so far, and earlier postings to the new
   skills -- every pair is counted once, in the batch where its later side
   arrives; the joins are on (t, m, job_id), so only the months the batch
   touches are scanned (dynamic partition pruning);
3. writes the batch's count increments, again overwriting its own partition.

The counts are the sum of all increments. The checkpoint records finished
batches; a restart replays the first unfinished batch, which rewrites the
same partitions, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillpanel.operators import cleaning
from skillpanel.sources.postings import conform_postings
from skillpanel.sources.skills import conform_skills

KEY = ["t", "m", "job_id"]
CELL = ["naics3", "soc6", "t", "s"]


def _write_batch(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("t", "m", "batch")
        .parquet(path)
    )


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def changes(postings: DataFrame, skills: DataFrame, chosen: DataFrame) -> DataFrame:
    """One stream of new cleaned posting keys ('p') and new skill rows ('s')."""
    p = cleaning.naics_hierarchy(cleaning.exclude_soc(cleaning.soc_hierarchy(conform_postings(postings, chosen))))
    p = p.select(F.lit("p").alias("kind"), *KEY, "naics3", "soc6", F.lit(None).cast("string").alias("s"))
    s = conform_skills(skills, chosen).select(
        F.lit("s").alias("kind"),
        *KEY,
        F.lit(None).cast("int").alias("naics3"),
        F.lit(None).cast("string").alias("soc6"),
        "s",
    )
    return p.unionByName(s)


def apply_batch(batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Fold one micro-batch into the stored rows and count increments."""
    spark = batch.sparkSession
    rows = batch.withColumn("batch", F.lit(int(batch_id)))
    _write_batch(rows.where(F.col("kind") == "p").select(*KEY, "naics3", "soc6", "batch"), f"{state_root}/postings")
    _write_batch(rows.where(F.col("kind") == "s").select(*KEY, "s", "batch"), f"{state_root}/skills")

    all_p = _read(spark, f"{state_root}/postings")
    all_s = _read(spark, f"{state_root}/skills")
    if all_p is None or all_s is None:
        return
    upto = F.col("batch") <= batch_id
    all_p, all_s = all_p.where(upto), all_s.where(upto)
    new_p, old_p = all_p.where(F.col("batch") == batch_id), all_p.where(F.col("batch") < batch_id)
    new_s = all_s.where(F.col("batch") == batch_id)
    pairs = new_p.drop("batch").join(all_s.drop("batch"), KEY).unionByName(
        old_p.drop("batch").join(new_s.drop("batch"), KEY)
    )
    increments = pairs.groupBy(*CELL, "m").agg(F.count(F.lit(1)).alias("n"))
    _write_batch(increments.withColumn("batch", F.lit(int(batch_id))), f"{state_root}/increments")


def start_skill_counts(
    postings: DataFrame,
    skills: DataFrame,
    chosen: DataFrame,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental skill-count stream."""
    writer = (
        changes(postings, skills, chosen)
        .writeStream.foreachBatch(lambda b, i: apply_batch(b, i, state_root))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """The skill counts as of the last finished batch."""
    inc = _read(spark, f"{state_root}/increments")
    if inc is None:
        return spark.createDataFrame([], "naics3 int, soc6 string, t int, s string, n bigint")
    return inc.groupBy(*CELL).agg(F.sum("n").cast("long").alias("n"))
