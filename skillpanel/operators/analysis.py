"""Analyses built on the posting-skill fact and the wage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.functions import normalize_employer
from skillpanel.operators.skills import POSTING_KEY


def skill_share_by_group(fact: DataFrame, group: tuple[str, ...] = ("soc2", "t"), level: str = "scf") -> DataFrame:
    """Share of a group's postings asking for at least one skill of each family.

    postings: distinct postings of (group, family); cell_postings: distinct
    postings of the group whatever their family. Each posting's families are
    gathered first, so one pass over the fact gives both counts.
    """
    postings = fact.dropna(subset=list(group)).groupBy(*group, "job_id").agg(F.collect_set(level).alias("_levels"))
    # The null entry stands for the posting itself.
    entries = F.concat(F.array(F.lit(None).cast("string")), F.col("_levels"))
    counts = postings.select(*group, F.explode(entries).alias(level)).groupBy(*group, level).agg(F.count(F.lit(1)).alias("postings"))
    whole = F.max(F.when(F.col(level).isNull(), F.col("postings"))).over(Window.partitionBy(*group))
    counts = counts.withColumn("cell_postings", whole).where(F.col(level).isNotNull())
    return counts.withColumn("share", F.col("postings") / F.col("cell_postings"))


def skill_growth_yoy(fact: DataFrame, level: str = "s") -> DataFrame:
    """Posting-weighted demand per (t, level key) and its change from the year before.

    ``level`` is 's' (skills), 'sc' (clusters) or 'scf' (families); weights
    sum 1 / breadth of that level over fact rows with a non-null key.
    """
    breadth = f"{level}_n"
    weight = (
        fact.where(F.col(level).isNotNull())
        .groupBy("t", level)
        .agg(F.sum(F.try_divide(F.lit(1.0), F.col(breadth))).alias("weight"))
    )
    prev = weight.select((F.col("t") + 1).alias("t"), level, F.col("weight").alias("prev_weight"))
    return weight.join(prev, ["t", level], "left").withColumn(
        "growth", F.col("weight") / F.col("prev_weight") - 1
    )


def level_growth_yoy(fact: DataFrame, levels: tuple[str, ...] = ("sc", "scf")) -> DataFrame:
    """Year-over-year change of posting-weighted demand for several hierarchy levels.

    Each fact row is expanded into one entry per level (its key and breadth),
    so all levels come from a single pass over the fact and one aggregate.
    Returns (level, item, t, weight, prev_weight, growth).
    """
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(lv).alias("level"), F.col(lv).alias("item"), F.col(f"{lv}_n").alias("breadth"))
                for lv in levels
            ]
        )
    ).alias("e")
    expanded = fact.select("t", entries).select("t", "e.level", "e.item", "e.breadth")
    weight = (
        expanded.where(F.col("item").isNotNull())
        .groupBy("level", "item", "t")
        .agg(F.sum(F.try_divide(F.lit(1.0), F.col("breadth"))).alias("weight"))
    )
    prev = weight.select("level", "item", (F.col("t") + 1).alias("t"), F.col("weight").alias("prev_weight"))
    return (
        weight.join(prev, ["level", "item", "t"], "left")
        .withColumn("growth", F.col("weight") / F.col("prev_weight") - 1)
        .select("level", "item", "t", "weight", "prev_weight", "growth")
    )


def occupation_skill_tfidf(fact: DataFrame, doc: str = "soc6", term: str = "s") -> DataFrame:
    """How specific each skill is to each occupation.

    tf = mentions of the skill in the occupation / all mentions in the
    occupation; idf = ln(number of occupations / occupations mentioning the
    skill). Both totals are windows over the small table of pairs; the number of
    occupations enters as a scalar subquery.
    """
    pair = fact.groupBy(doc, term).agg(F.count(F.lit(1)).alias("n"))
    n_docs = pair.select(doc).distinct().select(F.count(F.lit(1))).scalar()
    counted = pair.withColumn("_doc_n", F.sum("n").over(Window.partitionBy(doc)))
    counted = counted.withColumn("_docs", F.count(F.lit(1)).over(Window.partitionBy(term)))
    return (
        counted.dropna(subset=[doc, term])
        .select(
            doc,
            term,
            "n",
            (F.col("n") / F.col("_doc_n")).alias("tf"),
            F.ln(n_docs.cast("double") / F.col("_docs")).alias("idf"),
        )
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )


def normalized_employer_skill_counts(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Skill mentions per normalised employer and year.

    The employer name is normalised on the posting side before the join, and
    counts combine map-side, so a large employer is spread over many tasks.
    """
    named = postings.where(F.col("firm").isNotNull()).select(
        *POSTING_KEY, normalize_employer(F.col("firm")).alias("firm_norm")
    )
    return (
        named.join(skills.select(*POSTING_KEY, "s"), list(POSTING_KEY), "inner")
        .groupBy("firm_norm", "t", "s")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def skill_wage_means(wage_postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Advertised wage of the postings asking for each skill, per year.

    Rows are posting-skill pairs; ``postings`` counts distinct postings.
    """
    fact = wage_postings.select(*POSTING_KEY, "wage_a", "wage_h").join(
        skills.select(*POSTING_KEY, "s"), list(POSTING_KEY), "inner"
    )
    return fact.groupBy("t", "s").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("job_id").alias("postings"),
        F.avg("wage_a").alias("wage_a_mean"),
        F.stddev_samp("wage_a").alias("wage_a_std"),
        F.avg("wage_h").alias("wage_h_mean"),
    )


def predicted_vs_advertised(matched: DataFrame) -> DataFrame:
    """Mean advertised and predicted annual wages per occupation and year.

    ``matched`` holds postings joined to both prediction files, with wage_a.
    """
    rows = matched.where(F.col("soc").isNotNull()).withColumn("soc6", F.translate("soc", "-", ""))
    return rows.groupBy("soc6", "t").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("wage_a").alias("wage_a_mean"),
        F.avg("wage_pred_a").alias("pred_a_mean"),
        F.avg("wage_pred_b").alias("pred_b_mean"),
    )


def oes_vs_advertised(wage_postings: DataFrame, oes: DataFrame) -> DataFrame:
    """Mean advertised annual wage per occupation and year against the survey mean."""
    advertised = (
        wage_postings.where(F.col("soc").isNotNull())
        .groupBy("soc", "t")
        .agg(F.count(F.lit(1)).alias("postings"), F.avg("wage_a").alias("wage_a_mean"))
    )
    survey = oes.groupBy(F.col("occ_code").alias("soc"), F.col("year").alias("t")).agg(
        F.avg("a_mean").alias("a_mean")
    )
    return advertised.join(survey, ["soc", "t"], "inner").withColumn(
        "ratio", F.col("wage_a_mean") / F.col("a_mean")
    )
