"""The prepared survey table saved as tab-separated text for later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillpanel.operators.survey import PREPARED_SCHEMA, prepare_oes, stack_survey_years, survey_year
from skillpanel.sources.panel_files import TSV_WRITE, read_tsv


def write_prepared_oes(prepared: DataFrame, path: str) -> str:
    """Overwrite the saved survey table (a few thousand rows, one file)."""
    prepared.coalesce(1).write.mode("overwrite").options(**TSV_WRITE).csv(path)
    return path


def add_survey_year(spark: SparkSession, rows: DataFrame, year: int, folder: str) -> DataFrame:
    """Add one published survey year to the saved table of years; return the whole table.

    Every year has a folder of its own. Adding a year that is saved already
    replaces it, and no other year's files are touched. A year whose layout is
    unknown stops with an error.
    """
    prepared = prepare_oes(stack_survey_years({year: rows})).drop("year")
    prepared.coalesce(1).write.mode("overwrite").parquet(f"{folder}/year={survey_year(year)}")
    return spark.read.schema(PREPARED_SCHEMA).parquet(folder).select(*PREPARED_SCHEMA.fieldNames())


def read_prepared_oes(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved survey table with its declared schema."""
    return read_tsv(spark, path, PREPARED_SCHEMA)
