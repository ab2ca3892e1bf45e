"""Skills that postings ask for together, and what they imply."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.workspace import written

# A set of skills is frequent if one in so many postings asks for all of it.
ONE_IN = 500
MIN_CONFIDENCE = 0.3


def skill_bundles(skills: DataFrame, one_in: int = ONE_IN, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from frequent sets of skills to one more skill, found by FP-growth.

    A posting is all different skills that any month lists for it. Returns if_skills,
    then_skill, postings with all of them, confidence (their share of the postings
    with if_skills) and lift (confidence over the share of then_skill in all postings).
    """
    baskets = written(skills.groupBy("job_id").agg(F.collect_set("s").alias("items")))
    total = baskets.count()
    # Halfway to the least number, so that rounding can't move it.
    least = (max(-(-total // one_in), 1) - 0.5) / max(total, 1)
    rules = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(baskets).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("if_skills"),
        F.get("consequent", F.lit(0)).alias("then_skill"),
        F.round(F.col("support") * total).cast("long").alias("postings"),
        "confidence",
        "lift",
    )
