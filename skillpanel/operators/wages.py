"""Wages attached to postings: advertised pay, predictions, survey wages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.joins import broadcast_if_small


def bound_mean(lo: Column | str, hi: Column | str) -> Column:
    """Mean of the non-null bounds; null when both are null."""
    lo = F.col(lo) if isinstance(lo, str) else lo
    hi = F.col(hi) if isinstance(hi, str) else hi
    return F.coalesce((lo + hi) / 2, lo, hi)


def with_advertised_wages(postings: DataFrame) -> DataFrame:
    """Add wage_a (annual) and wage_h (hourly) from the advertised pay bounds."""
    return postings.withColumns(
        {
            "wage_a": bound_mean("min_salary", "max_salary"),
            "wage_h": bound_mean("min_hourly", "max_hourly"),
        }
    )


def require_wages(postings: DataFrame) -> DataFrame:
    """Keep postings with an id, a non-zero annual wage, and an hourly wage
    that is missing or non-zero."""
    return postings.where(
        F.col("job_id").isNotNull()
        & F.col("wage_a").isNotNull()
        & (F.col("wage_a") != 0)
        & ~F.col("wage_h").eqNullSafe(F.lit(0.0))
    )


def advertised_wages(postings: DataFrame) -> DataFrame:
    """Postings with a usable advertised annual wage, carrying wage_a and wage_h."""
    return require_wages(with_advertised_wages(postings))


def join_predictions(postings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Postings that have predictions in both files, with the predictions.

    One row per (posting row, 'a' row, 'b' row): repeated ids multiply.
    Months without predictions simply give no rows. Both joins are on
    job_id; adaptive execution splits a skewed id if one occurs.
    """
    a = predictions.where(F.col("source") == "a").select(
        "job_id", F.col("wage_pred").alias("wage_pred_a")
    )
    b = predictions.where(F.col("source") == "b").select(
        "job_id",
        F.col("wage_pred").alias("wage_pred_b"),
        F.col("wage_pred_se").alias("wage_pred_b_se"),
    )
    keyed = postings.where(F.col("job_id").isNotNull())
    return keyed.join(a, "job_id", "inner").join(b, "job_id", "inner")


def join_oes(postings: DataFrame, oes: DataFrame) -> DataFrame:
    """Attach survey wages by hyphenated occupation code and year.

    Adds a_mean, h_mean, emp_share and the share-weighted wages. The survey
    table has one row per occupation and year, a size fixed by the survey,
    so it is broadcast after a size check.
    """
    survey = oes.select(
        F.col("occ_code").alias("soc"),
        F.col("year").alias("t"),
        "a_mean",
        "h_mean",
        "emp_share",
    )
    return postings.join(broadcast_if_small(survey), ["soc", "t"], "inner").withColumns(
        {
            "wage_a_weighted": F.col("a_mean") * F.col("emp_share"),
            "wage_h_weighted": F.col("h_mean") * F.col("emp_share"),
        }
    )


def join_latest_oes(postings: DataFrame, oes: DataFrame) -> DataFrame:
    """Attach the latest survey wages known for a posting's occupation in its year.

    A survey year holds until the occupation's next one, so years without a survey
    take the last one before them, never a later one. Adds survey_year, a_mean,
    h_mean and emp_share. The survey table is broadcast after a size check.
    """
    later = Window.partitionBy("occ_code").orderBy("year").rangeBetween(1, Window.unboundedFollowing)
    survey = oes.select(
        F.col("occ_code").alias("soc"), F.col("year").alias("survey_year"), F.min("year").over(later).alias("_until"),
        "a_mean", "h_mean", "emp_share",
    )
    known = (F.col("t") >= F.col("survey_year")) & (F.col("_until").isNull() | (F.col("t") < F.col("_until")))
    return postings.join(broadcast_if_small(survey), "soc").where(known).drop("_until")
