"""Labour market studies: how skill demand differs, moves, pays and concentrates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.panels import top_n_per_group
from skillpanel.operators.skills import POSTING_KEY

LARGEST_EMPLOYERS = 5
RELATED_OCCUPATIONS = 5


def employer_skill_concentration(counts: DataFrame, largest: int = LARGEST_EMPLOYERS) -> DataFrame:
    """Share of a skill's yearly mentions held by its largest employers.

    ``counts`` has the mentions n per (firm_norm, t, s). Only the largest few
    employers of a skill leave each task, so a skill that every employer asks
    for doesn't gather in one place.
    """
    top = top_n_per_group(counts, ["t", "s"], "n", ["firm_norm"], largest)
    top = top.groupBy("t", "s").agg(F.sum("n").alias("top_mentions"))
    every = counts.groupBy("t", "s").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("employers"))
    return every.join(top, ["t", "s"]).select(
        "t", "s", "mentions", "employers", "top_mentions", (F.col("top_mentions") / F.col("mentions")).alias("share")
    )


def skill_type_demand(fact: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Postings and posting-weighted demand per cell and skill type.

    Skills that the taxonomy doesn't name, by exact text, are 'unmatched'.
    """
    types = taxonomy.select(F.col("skill").alias("s"), "skill_type")
    typed = fact.select("naics3", "soc6", "t", "job_id", "s", "s_n").join(types, "s", "left")
    typed = typed.withColumn("skill_type", F.coalesce("skill_type", F.lit("unmatched")))
    demand = typed.groupBy("naics3", "soc6", "t", "skill_type").agg(
        F.count_distinct("job_id").alias("postings"), F.sum(1 / F.col("s_n")).alias("weight")
    )
    cell = Window.partitionBy("naics3", "soc6", "t")  # a few types in each
    return demand.withColumn("share", F.col("weight") / F.sum("weight").over(cell))


def occupation_skill_change(fact: DataFrame) -> DataFrame:
    """How far an occupation's skill mix moved since the last year it was asked for.

    Every share counts once for its own year and once, as the former share, for
    the occupation's next year, so no year is joined to another.
    """
    weights = fact.groupBy("soc6", "t", "s").agg(F.sum(1 / F.col("s_n")).alias("weight"))
    years = Window.partitionBy("soc6").orderBy("t")  # one row for each year
    totals = weights.groupBy("soc6", "t").agg(F.sum("weight").alias("total"))
    totals = totals.select("soc6", "t", "total", F.lag("t").over(years).alias("before"), F.lead("t").over(years).alias("next"))
    share = F.col("weight") / F.col("total")
    none = F.lit(None).cast("double")
    uses = F.array(
        F.struct(F.col("t").alias("t"), F.col("before").alias("prev_t"), share.alias("now"), none.alias("former")),
        F.struct(F.col("next").alias("t"), F.col("t").alias("prev_t"), none.alias("now"), share.alias("former")),
    )
    used = weights.join(totals, ["soc6", "t"]).select("soc6", "s", F.explode(uses).alias("use")).select("soc6", "s", "use.*")
    both = (
        used.where("t IS NOT NULL AND prev_t IS NOT NULL")
        .groupBy("soc6", "t", "prev_t", "s")
        .agg(F.max("now").alias("now"), F.max("former").alias("former"))
    )
    moved = F.abs(F.coalesce("now", F.lit(0.0)) - F.coalesce("former", F.lit(0.0)))
    return both.groupBy("soc6", "t", "prev_t").agg(
        F.round(F.sum(moved) / 2, 9).alias("change"),
        F.count_if(F.col("former").isNull()).alias("skills_gained"),
        F.count_if(F.col("now").isNull()).alias("skills_lost"),
    )


def skill_wage_premium(wage_postings: DataFrame, skills: DataFrame) -> DataFrame:
    """How much more postings pay that ask for a skill, within occupation and year.

    Postings without the skill are never listed: their number and mean log wage
    follow from the totals of their occupation and year.
    """
    paid = wage_postings.where("soc IS NOT NULL AND wage_a > 0").select(*POSTING_KEY, "soc", F.ln("wage_a").alias("pay"))
    totals = paid.groupBy("soc", "t").agg(F.count(F.lit(1)).alias("all_n"), F.sum("pay").alias("all_pay"))
    asked = paid.join(skills.select(*POSTING_KEY, "s").distinct(), list(POSTING_KEY))
    cells = asked.groupBy("soc", "t", "s").agg(F.count(F.lit(1)).alias("n"), F.sum("pay").alias("pay"))
    cells = cells.join(totals, ["soc", "t"]).where("all_n > n")
    gap = F.col("pay") / F.col("n") - (F.col("all_pay") - F.col("pay")) / (F.col("all_n") - F.col("n"))
    return cells.groupBy("s").agg(
        F.round(F.sum(gap * F.col("n")) / F.sum("n"), 9).alias("premium"),
        F.sum("n").alias("postings"),
        F.count(F.lit(1)).alias("cells"),
    )


def employment_weighted_skill_demand(fact: DataFrame, oes: DataFrame) -> DataFrame:
    """Share of jobs asking for each skill, with occupations weighted by employment.

    Only occupations and years with a share of employment in the survey count.
    """
    employed = oes.groupBy(F.col("occ_code").alias("soc"), F.col("year").alias("t")).agg(F.sum("emp_share").alias("emp"))
    kept = fact.select("soc", "t", "s", "job_id").join(employed.where("emp > 0"), ["soc", "t"])
    jobs = F.count_distinct("job_id")
    occupations = kept.groupBy("t", "soc", "emp").agg(jobs.alias("all_jobs"))
    asked = kept.groupBy("t", "soc", "s").agg(jobs.alias("jobs")).join(occupations, ["t", "soc"])
    demand = asked.groupBy("t", "s").agg(F.sum(F.col("emp") * F.col("jobs") / F.col("all_jobs")).alias("asked"))
    raw = kept.groupBy("t", "s").agg(jobs.alias("jobs"))
    years = occupations.groupBy("t").agg(F.sum("emp").alias("emp")).join(kept.groupBy("t").agg(jobs.alias("year_jobs")), "t")
    return demand.join(raw, ["t", "s"]).join(years, "t").select(
        "t", "s", F.least(F.col("asked") / F.col("emp"), F.lit(1.0)).alias("demand"), (F.col("jobs") / F.col("year_jobs")).alias("raw_share")
    )


def related_occupations(tfidf: DataFrame, most: int = RELATED_OCCUPATIONS) -> DataFrame:
    """The occupations whose skill demand is most like each occupation's (cosine).

    A skill joins the occupations that ask for it to each other. The official
    list of occupations bounds these pairs, however many postings there are.
    """
    terms = tfidf.where("tfidf > 0").select("soc6", "s", "tfidf")
    norms = terms.groupBy("soc6").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    unit = terms.join(norms, "soc6").select("soc6", "s", (F.col("tfidf") / F.col("norm")).alias("part"))
    other = unit.select(F.col("soc6").alias("related_soc6"), "s", F.col("part").alias("other"))
    pairs = unit.join(other, "s").where("soc6 < related_soc6").groupBy("soc6", "related_soc6")
    pairs = pairs.agg(F.round(F.sum(F.col("part") * F.col("other")), 9).alias("similarity")).where("similarity > 0")
    ends = F.array(
        F.struct(F.col("soc6").alias("soc6"), F.col("related_soc6").alias("related_soc6")),
        F.struct(F.col("related_soc6").alias("soc6"), F.col("soc6").alias("related_soc6")),
    )
    both = pairs.select("similarity", F.explode(ends).alias("pair")).select("pair.*", "similarity")
    return top_n_per_group(both, ["soc6"], "similarity", ["related_soc6"], most).select("soc6", "rank", "related_soc6", "similarity")
