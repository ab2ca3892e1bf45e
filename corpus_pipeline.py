"""The corpus pipeline: from raw documents to packed training sequences.

Every stage reads what the one before it kept, as a table in the shared folder,
so a lost executor or a stopped run never goes back further than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skillpanel.llm.corpus import table
from skillpanel.llm.exact_dedup import drop_exact_copies
from skillpanel.llm.mixing import take_copies
from skillpanel.llm.packing import pack_documents
from skillpanel.llm.quality import keep_good
from skillpanel.llm.simhash import drop_near_copies
from skillpanel.workspace import job_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(spark, docs, sf_dir)


def different_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_exact_copies(docs)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return take_copies(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact dedup", different_texts),
    ("near dedup", different_documents),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    folder = job_folder(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
