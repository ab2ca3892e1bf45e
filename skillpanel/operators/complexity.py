"""Complexity of occupations and skills, judged from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.workspace import written

ROUNDS = 5


def occupation_complexity(fact: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Scores of occupations and skills by which occupations specialise in which skills.

    An occupation specialises in a skill that it asks for at least as often as all do.
    Its first value is its number of such skills; then skills and occupations take the
    mean of each other's values in turn. Scores are standardised within each kind.

    The links between both, far fewer than postings, are written once; each step reads
    them and brings one value for each occupation or skill.
    """
    counts = fact.groupBy("soc6", "s").agg(F.count(F.lit(1)).alias("n"))
    by_soc = counts.groupBy("soc6").agg(F.sum("n").alias("of_soc"))
    by_skill = counts.groupBy("s").agg(F.sum("n").alias("of_skill"))
    total = counts.select(F.sum("n").cast("double")).scalar()
    often = F.col("n") * total >= F.col("of_soc").cast("double") * F.col("of_skill")
    links = written(counts.join(by_soc, "soc6").join(by_skill, "s").where(often).select("soc6", "s"))

    def means(of: str, values: DataFrame) -> DataFrame:
        return links.join(values, "s" if of == "soc6" else "soc6").groupBy(of).agg(F.avg("value").alias("value"))

    occupations = links.groupBy("soc6").agg(F.count(F.lit(1)).cast("double").alias("value"))
    for _ in range(rounds):
        occupations = written(means("soc6", means("s", occupations)))

    def scores(kind: str, values: DataFrame, item: str) -> DataFrame:
        spread = values.agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
        score = F.when(F.col("std") > 0, (F.col("value") - F.col("mean")) / F.col("std")).otherwise(0.0)
        # One row of mean and deviation.
        return values.crossJoin(F.broadcast(spread)).select(F.lit(kind).alias("kind"), F.col(item).alias("item"), F.round(score, 6).alias("score"))

    return scores("occupation", occupations, "soc6").union(scores("skill", means("s", occupations), "s"))
