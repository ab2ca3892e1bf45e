"""Continuous posting ingest: the landed posting table kept current as lines land.

Each micro-batch of new lines is joined to the chosen archives (a static,
month-sized table, broadcast), conformed exactly as the batch ingest does, and
appended to Parquet partitioned by (t, m). The file sink's commit log and the
checkpoint make the output exactly-once: after a stop, a restart resumes at
the first unfinished batch, and readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skillpanel.sources.postings import conform_postings


def start_posting_ingest(
    lines: DataFrame,
    chosen: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when caught up."""
    rows = conform_postings(lines, chosen)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("t", "m")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_path)
