"""Skill-side operators: breadth per posting, the posting-skill join, taxonomy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.joins import broadcast_if_small

# A posting's skills are those of the skills file of its month.
POSTING_KEY = ("t", "m", "job_id")


def posting_skill_breadth(skills: DataFrame) -> DataFrame:
    """Add s_n, sc_n, scf_n: the distinct non-null skills, clusters and
    families of the row's posting in that month.

    The three counts share one window over (t, m, job_id), so the skills are
    shuffled once; the following join on the same key reuses that layout.
    A repeated skill counts once here though its rows stay.
    """
    w = Window.partitionBy(*POSTING_KEY)
    return skills.select(
        *skills.columns,
        *[
            F.size(F.collect_set(c).over(w)).cast("long").alias(f"{c}_n")
            for c in ("s", "sc", "scf")
        ],
    )


def join_skills(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Inner join of postings to their skill rows within the same month.

    Postings without skills and skills without a posting drop out; repeated
    rows on either side multiply.
    """
    return postings.join(skills, list(POSTING_KEY), "inner")


def join_taxonomy(skills: DataFrame, taxonomy: DataFrame, tagged_only: bool = False) -> DataFrame:
    """Attach taxonomy columns by exact skill name (case and spaces count).

    With ``tagged_only``, keep only skills with at least one social-skill tag.
    The taxonomy has one row per skill, so matches never multiply.
    """
    tax = taxonomy.withColumnRenamed("skill", "s")
    if tagged_only:
        tax = tax.where(F.col("num_social_skills") > 0)
    return skills.join(broadcast_if_small(tax), "s", "inner")


def keep_tagged_skills(skills: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Keep skill rows whose skill carries a social-skill tag (semi join)."""
    tagged = taxonomy.where(F.col("num_social_skills") > 0).select(F.col("skill").alias("s"))
    return skills.join(broadcast_if_small(tagged), "s", "left_semi")


def skill_cluster_conflicts(skills: DataFrame) -> DataFrame:
    """Skills whose rows name two or more distinct clusters.

    Returns s, n_clusters, clusters (sorted by code point) and n_rows (all
    rows of the skill, null clusters included). The per-skill cluster sets
    are built with partial aggregation, so a very common skill does not
    gather its rows in one task.
    """
    return (
        skills.groupBy("s")
        .agg(F.array_sort(F.collect_set("sc")).alias("clusters"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("n_clusters", F.size("clusters").cast("long"))
        .where(F.col("n_clusters") >= 2)
        .select("s", "n_clusters", "clusters", "n_rows")
    )


def posting_skill_lists(skills: DataFrame) -> DataFrame:
    """Each posting's skills of a month as one sorted, lower-cased list.

    Repeats stay: a skill listed twice appears twice.
    """
    return skills.groupBy(*POSTING_KEY).agg(
        F.array_sort(F.collect_list(F.lower("s"))).alias("skills")
    ).select("job_id", "t", "m", "skills")


def unmatched_postings_and_skills(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Per month, posting rows without skills and skill rows without posting.

    Every repeated row counts; a posting with a null id never matches.
    Months present in either input are listed, also when both counts are 0.
    """
    p = postings.select(*POSTING_KEY, F.lit(1).alias("p"), F.lit(0).alias("s"))
    s = skills.select(*POSTING_KEY, F.lit(0).alias("p"), F.lit(1).alias("s"))
    # One pass over each table: rows are counted by posting, then by month.
    keys = p.union(s).groupBy(*POSTING_KEY).agg(F.sum("p").alias("p"), F.sum("s").alias("s"))
    no_id = F.col("job_id").isNull()

    def alone(rows: str, others: str) -> Column:
        return F.sum(F.when(no_id | (F.col(others) == 0), F.col(rows)).otherwise(0)).cast("long")

    return keys.groupBy("t", "m").agg(
        alone("p", "s").alias("postings_without_skills"), alone("s", "p").alias("skills_without_posting")
    )


def taxonomy_coverage(skills: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per year: skill rows, rows the taxonomy knows, rows it tags as social."""
    tax = taxonomy.select(
        F.col("skill").alias("s"),
        F.lit(True).alias("_matched"),
        (F.col("num_social_skills") > 0).alias("_tagged"),
    )
    joined = skills.join(broadcast_if_small(tax), "s", "left")
    return (
        joined.groupBy("t")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.col("_matched")).alias("matched"),
            F.count(F.when(F.col("_tagged"), 1)).alias("tagged"),
        )
        .withColumn("matched_share", F.col("matched") / F.col("n_rows"))
    )
