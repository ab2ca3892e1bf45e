"""Predict an occupation for every posting, including postings without a code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.operators import occupation_model
from skillpanel.plans import jobs, panel_job
from skillpanel.plans.wage_model_job import held_out
from skillpanel.sources.catalog import POSTINGS_DATASET, archives_of
from skillpanel.sources.delivery import Delivery
from skillpanel.sources.postings import conform_posting_lines
from skillpanel.workspace import job_folder


def titled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed posting rows of the chosen archives with their job titles."""
    periods = F.broadcast(archives_of(jobs.chosen_archives(spark, data_dir), POSTINGS_DATASET))
    lines = Delivery(spark, data_dir).posting_lines().join(periods, "archive")
    return conform_posting_lines(lines, keep=("title",))


def predict_posting_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn outside the hold-out, save the model, read it back and predict every posting's occupation."""
    postings, skills = titled_postings(spark, data_dir), jobs.skills_of(spark, data_dir)
    labels = postings.where("job_id IS NOT NULL AND soc IS NOT NULL").where(~held_out(F.col("job_id")))
    labels = labels.select("job_id", "t", "m", "soc")
    model = {
        "names": occupation_model.learn_names(occupation_model.title_names(postings), labels),
        "skills": occupation_model.learn_skills(skills, labels),
    }
    path = job_folder(spark, "models", panel_job.delivery_key(data_dir), "occupations")
    for name, table in model.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    names, weights = (spark.read.parquet(f"{path}/{name}") for name in model)
    return occupation_model.predict_occupations(postings, skills, names, weights)


def hold_out_accuracy(spark: SparkSession, data_dir: str, predictions: DataFrame) -> tuple[float, float]:
    """Share of held-out rows predicted right: by the rules, and by the most common occupation of the same title."""
    labelled = titled_postings(spark, data_dir).where("job_id IS NOT NULL AND soc IS NOT NULL").select("job_id", "t", "m", "title", "soc")
    train = labelled.where(~held_out(F.col("job_id")))
    most = F.min(F.struct((-F.col("n")).alias("_"), "soc")).getField("soc")
    by_title = train.where("title IS NOT NULL").groupBy("title", "soc").agg(F.count(F.lit(1)).alias("n")).groupBy("title").agg(most.alias("base"))
    common = train.groupBy("soc").agg(F.count(F.lit(1)).alias("n")).agg(most).first()[0]
    scored = labelled.where(held_out(F.col("job_id"))).join(predictions, ["job_id", "t", "m"]).join(by_title, "title", "left")
    right = [F.avg((c == F.col("soc")).cast("int")) for c in (F.col("soc_pred"), F.coalesce("base", F.lit(common)))]
    return tuple(scored.agg(*right).first())
