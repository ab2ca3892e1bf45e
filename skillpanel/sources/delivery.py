"""Access to the tables of one delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a delivery folder holds, each as Parquet named <table>.parquet.
POSTING_LINES = "job_postings"
SKILL_LINES = "posting_skills"
PREDICTIONS_A = "wage_predictions_a"
PREDICTIONS_B = "wage_predictions_b"
OES = "oes_national"
TAXONOMY = "skill_taxonomy"
ARCHIVE_LISTING = "archive_files"
ZIP_ARCHIVES = "delivery_archives"


class Delivery:
    """Reads the tables of a delivery folder by name.

    Each table is read lazily with the Parquet source, so column pruning and
    filter pushdown reach the files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def posting_lines(self) -> DataFrame:
        return self.table(POSTING_LINES)

    def skill_lines(self) -> DataFrame:
        return self.table(SKILL_LINES)

    def archive_listing(self) -> DataFrame:
        return self.table(ARCHIVE_LISTING)

    def zip_archives(self) -> DataFrame:
        return self.table(ZIP_ARCHIVES)

    def oes(self) -> DataFrame:
        return self.table(OES)

    def taxonomy(self) -> DataFrame:
        return self.table(TAXONOMY)

    def predictions_a(self) -> DataFrame:
        return self.table(PREDICTIONS_A)

    def predictions_b(self) -> DataFrame:
        return self.table(PREDICTIONS_B)
