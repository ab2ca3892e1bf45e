"""A wage model: annual wage from posting attributes and skills.

The model is a Spark ML pipeline: the major occupation group, occupation,
industry, state and year are one-hot encoded (optionally with the posting's
skills hashed into binary indicators), and a ridge regression is fitted to
log wage. The ridge strength is set in rows, so an occupation with few
labelled postings falls back towards its major group and the overall level. The exponential of its
prediction estimates a typical (median-like) wage, and is always positive.
Training and scoring run distributed; only model coefficients reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.operators.skills import POSTING_KEY

CATEGORICAL = ("soc2", "soc", "naics3", "state", "year")
SKILL_FEATURES = 1 << 12
# Ridge strength in rows: a category's effect is its mean residual times
# n / (n + SHRINK_ROWS), so categories with few labelled postings fall back
# to coarser ones (occupation to major group to overall).
SHRINK_ROWS = 2.0
# Skill indicators are scaled down, which multiplies their ridge penalty by
# 1 / SKILL_SCALE^2: a skill moves the prediction only with much evidence.
SKILL_SCALE = 0.2


def posting_features(postings: DataFrame, skill_rows: DataFrame | None = None) -> DataFrame:
    """One feature row per posting of a month: attributes and its skill set.

    Repeated lines of a posting collapse to one row; skills are lower-cased
    and deduplicated. Postings without skills (or without ``skill_rows``) get
    an empty set.
    """
    attrs = (
        postings.where(F.col("job_id").isNotNull())
        .groupBy(*POSTING_KEY)
        .agg(
            F.min("soc").alias("soc"),
            F.min(F.col("naics3").cast("string")).alias("naics3"),
            F.min("state").alias("state"),
        )
        .withColumn("soc2", F.substring("soc", 1, 2))
        .withColumn("year", F.col("t").cast("string"))
    )
    if skill_rows is None:
        return attrs.withColumn("skills", F.array().cast("array<string>"))
    skill_sets = skill_rows.groupBy(*POSTING_KEY).agg(F.collect_set(F.lower("s")).alias("skills"))
    return attrs.join(skill_sets, list(POSTING_KEY), "left").withColumn(
        "skills", F.coalesce(F.col("skills"), F.array().cast("array<string>"))
    )


def wage_pipeline(reg_param: float, use_skills: bool = False) -> Pipeline:
    filled = [f"{c}_f" for c in CATEGORICAL]
    indexer = StringIndexer(
        inputCols=filled, outputCols=[f"{f}_i" for f in filled], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{f}_i" for f in filled], outputCols=[f"{f}_v" for f in filled], handleInvalid="keep"
    )
    skills = HashingTF(inputCol="skills", outputCol="skills_h", numFeatures=SKILL_FEATURES, binary=True)
    scale = ElementwiseProduct(
        inputCol="skills_h", outputCol="skills_v", scalingVec=Vectors.dense([SKILL_SCALE] * SKILL_FEATURES)
    )
    inputs = [*[f"{f}_v" for f in filled], *(["skills_v"] if use_skills else []), "trend"]
    assemble = VectorAssembler(inputCols=inputs, outputCol="features")
    # Without standardisation the ridge penalty is the same for every
    # indicator, so rare categories are shrunk the most.
    regression = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=50,
    )
    return Pipeline(stages=[indexer, encoder, skills, scale, assemble, regression])


def _prepare(features: DataFrame) -> DataFrame:
    filled = {f"{c}_f": F.coalesce(F.col(c), F.lit("missing")) for c in CATEGORICAL}
    return features.withColumns(filled).withColumn("trend", (F.col("t") - F.lit(2015)).cast("double"))


def fit_wage_model(
    features: DataFrame, labels: DataFrame, shrink_rows: float = SHRINK_ROWS, use_skills: bool = False
) -> PipelineModel:
    """Fit on labelled postings: ``labels`` has the posting key and wage_a.

    Every positive wage counts. The logarithm keeps absurd advertised pay from
    pulling the fit far.
    """
    train = (
        labels.where(F.col("wage_a") > 0)
        .join(features, list(POSTING_KEY), "inner")
        .withColumn("label", F.ln("wage_a"))
    )
    train = _prepare(train).persist()  # read by the count, the indexers and the regression
    try:
        return wage_pipeline(shrink_rows / max(train.count(), 1), use_skills).fit(train)
    finally:
        train.unpersist()


def predict_wages(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted annual wage per posting key."""
    scored = model.transform(_prepare(features))
    return scored.select(*POSTING_KEY, F.exp("prediction").alias("wage_pred")).select(
        "job_id", "t", "m", "wage_pred"
    )
