"""Wage moment states per major occupation group and year, kept by a stream.

The stream applies the ingest and advertised-wage rules to each batch of new
posting lines and folds them into (n, mean, m2) states held in the state
store. Late lines of an old month simply update that month's year. The state
is checkpointed; every batch republishes the complete (small) state table,
so a replayed batch rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillpanel.operators.moments import moment_state
from skillpanel.operators.wages import advertised_wages
from skillpanel.sources.postings import conform_postings


def wage_states(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Streaming aggregate of advertised annual wage states per (soc2, t)."""
    rows = advertised_wages(conform_postings(lines, chosen)).where(F.col("soc").isNotNull())
    rows = rows.withColumn("soc2", F.substring("soc", 1, 2))
    return rows.groupBy("soc2", "t").agg(*moment_state("wage_a"))


def start_wage_moments(
    lines: DataFrame,
    chosen: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; the current states are written to ``out_path``."""

    def publish(states: DataFrame, batch_id: int) -> None:
        states.write.mode("overwrite").parquet(out_path)

    writer = (
        wage_states(lines, chosen)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
