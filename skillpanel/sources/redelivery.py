"""What corrected postings files change against the files that jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.sources.catalog import POSTINGS_DATASET, archives_of
from skillpanel.sources.postings import POSTING_COLUMNS, conform_posting_lines


def redelivery_changes(lines: DataFrame, catalog: DataFrame, chosen: DataFrame) -> DataFrame:
    """Postings added, removed, changed and unchanged by each corrected archive.

    A corrected archive is a postings archive of a chosen month that was not
    chosen itself. A posting is unchanged if both archives have the same
    different lines for it, whatever their order and number.
    """
    original = archives_of(chosen, POSTINGS_DATASET).withColumnRenamed("archive", "original")
    others = catalog.where(F.col("dataset") == POSTINGS_DATASET).select("path", "t", "m")
    pairs = others.join(original, ["t", "m"]).where("path != original")
    before = pairs.select(F.col("original").alias("archive"), "path", "t", "m", F.lit(True).alias("old"))
    after = pairs.select(F.col("path").alias("archive"), "path", "t", "m", F.lit(False).alias("old"))
    # One row for each archive of a month: small whatever the files hold.
    told = lines.join(F.broadcast(before.union(after)), "archive")
    rows = conform_posting_lines(told, keep=("path", "old")).where("job_id IS NOT NULL")
    content = rows.groupBy("path", *POSTING_COLUMNS).agg(F.bool_or("old").alias("old"), F.bool_or(~F.col("old")).alias("new"))
    postings = content.groupBy("path", "job_id").agg(
        F.bool_or("old").alias("old"), F.bool_or("new").alias("new"), F.bool_and(F.col("old") & F.col("new")).alias("same")
    )
    counts = postings.groupBy("path").agg(
        F.count_if(~F.col("old")).alias("added"),
        F.count_if(~F.col("new")).alias("removed"),
        F.count_if(F.col("old") & F.col("new") & ~F.col("same")).alias("changed"),
        F.count_if("same").alias("unchanged"),
    )
    return pairs.join(counts, "path", "left").select(
        "path", "t", "m", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "changed", "unchanged")]
    )
