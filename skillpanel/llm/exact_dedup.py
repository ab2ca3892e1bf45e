"""Exact dedup: one row stays of texts that differ in white space at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.corpus import WHITE, table, whole_text


def _body(text: str) -> Column:
    return F.regexp_replace(whole_text(text), WHITE, "")


def _first(text: str, key: str) -> Column:
    """Orders rows: most characters first, then the smallest key; null keys last."""
    return F.struct((-F.char_length(whole_text(text))).alias("chars"), F.col(key).isNull().alias("none"), F.col(key).alias("key"))


def exact_copies(
    docs: DataFrame, text: str = "text", key: str = "doc_id", digest: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Texts are equal when the same characters remain without ASCII white space;
    null counts as empty. Rows are grouped by a 128-bit digest and by the bytes
    themselves, so two texts that share a digest are still two groups. Each
    task first reduces its own copies to one row, so however many copies a text
    has, few reach the task that finishes its group. Members then find their
    group by the digest and the text's SHA-256, without moving texts again.

    Returns key, keep_id (the row that stays: most characters, then smallest
    key), group_size, kept and text_sha256, one row for each input row. Rows
    that repeat a key and a text share their result.
    """
    groups = (
        docs.select(digest(_body(text)).alias("_digest"), _body(text).alias("_body"), _first(text, key).alias("_first"))
        .groupBy("_digest", "_body")
        .agg(F.min("_first")["key"].alias("keep_id"), F.count("*").alias("group_size"))
        .select("_digest", F.sha2("_body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = docs.select(key, digest(_body(text)).alias("_digest"), F.sha2(_body(text), 256).alias("text_sha256"))
    return members.join(groups, ["_digest", "text_sha256"]).select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows that stay, with all their columns: exactly one for each text."""
    row = F.struct(*[F.col(c) for c in docs.columns])
    return (
        docs.select(F.md5(_body(text)).alias("_digest"), _body(text).alias("_body"), F.struct(_first(text, key).alias("first"), row.alias("row")).alias("_row"))
        .groupBy("_digest", "_body")
        .agg(F.min("_row")["row"].alias("_row"))
        .select("_row.*")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal text stays; one row for each document."""
    return exact_copies(table(spark, data_dir, "documents"))
