"""Predict an annual wage for every posting, including postings without pay."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.operators import wage_model, wages
from skillpanel.plans import jobs, panel_job
from skillpanel.workspace import job_folder

# Labelled postings whose id is divisible by this are held out for evaluation
# and never used for training.
HOLD_OUT_MODULUS = 5


def held_out(job_id: F.Column) -> F.Column:
    return (job_id % HOLD_OUT_MODULUS) == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised annual wages of postings outside the hold-out."""
    labelled = wages.advertised_wages(jobs.postings_of(spark, data_dir))
    return labelled.where(~held_out(F.col("job_id"))).select("job_id", "t", "m", "wage_a")


def _features(spark: SparkSession, data_dir: str, use_skills: bool) -> DataFrame:
    skills = jobs.skills_of(spark, data_dir) if use_skills else None
    return wage_model.posting_features(jobs.postings_of(spark, data_dir), skills)


def train_and_save(spark: SparkSession, data_dir: str, use_skills: bool = True) -> str:
    """Fit the wage model on training labels and save it; returns its path."""
    features = _features(spark, data_dir, use_skills)
    model = wage_model.fit_wage_model(features, training_labels(spark, data_dir), use_skills=use_skills)
    path = job_folder(spark, "models", panel_job.delivery_key(data_dir), "wage_model")
    model.write().overwrite().save(path)
    return path


def predict_posting_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (outside the hold-out), save, reload and score every posting."""
    path = train_and_save(spark, data_dir)
    model = PipelineModel.load(path)
    return wage_model.predict_wages(model, _features(spark, data_dir, use_skills=True))


def hold_out_errors(spark: SparkSession, data_dir: str, predictions: DataFrame) -> DataFrame:
    """Median relative error on the hold-out: the model against a baseline.

    The baseline predicts the median training wage of the posting's
    occupation and year, else the median of all training wages. Returns one
    row (model_error, baseline_error, n).
    """
    labelled = wages.advertised_wages(jobs.postings_of(spark, data_dir)).select(
        "job_id", "t", "m", "soc", "wage_a"
    )
    train = labelled.where(~held_out(F.col("job_id")))
    test = labelled.where(held_out(F.col("job_id")))
    cell = train.groupBy("soc", "t").agg(F.median("wage_a").alias("_cell"))
    overall = train.select(F.median("wage_a")).scalar()
    scored = (
        test.join(predictions, ["job_id", "t", "m"], "inner")
        .join(cell, ["soc", "t"], "left")
        .withColumn("_base", F.coalesce(F.col("_cell"), overall))
    )

    def rel(c: str) -> F.Column:
        return F.abs(F.col(c) - F.col("wage_a")) / F.abs(F.col("wage_a"))

    return scored.agg(
        F.median(rel("wage_pred")).alias("model_error"),
        F.median(rel("_base")).alias("baseline_error"),
        F.count(F.lit(1)).alias("n"),
    )
