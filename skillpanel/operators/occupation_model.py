"""Occupation codes learned from job titles and skills.

A posting's title, and each word of it, has been used for some occupations: these are
the candidates, likelier the more often. The posting's skills then decide between
them, each by how much more often the occupation asks for it than all do (naive Bayes).
The model is two tables of counts; learning and predicting are joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.operators.joins import broadcast_if_small
from skillpanel.operators.panels import top_n_per_group
from skillpanel.operators.skills import POSTING_KEY

KEY = list(POSTING_KEY)
# Occupations that a title or word can point to: its most frequent ones.
CANDIDATES = 10
# What a word of the title counts, against the whole title.
WORD_WEIGHT = 1e-3
# Average postings that each occupation's skills are mixed with.
DOUBT = 50.0
# Postings whose candidates are weighed in one task.
POSTINGS_PER_TASK = 50_000
# Skills whose weights for all occupations go to every task; more are joined by shuffle.
MAX_SKILLS = 50_000


def title_names(postings: DataFrame) -> DataFrame:
    """Rows (posting key, name): each title as 'title …' and its words as 'word …', once.

    A posting's titles are gathered first, so its names stay in the task that has them.
    """
    titles = postings.where("job_id IS NOT NULL AND title IS NOT NULL").groupBy(*KEY).agg(F.collect_set("title").alias("titles"))
    words = F.transform(F.flatten(F.transform("titles", lambda t: F.split(F.lower(t), r"\s+"))), lambda w: F.concat(F.lit("word "), w))
    whole = F.transform("titles", lambda t: F.concat(F.lit("title "), t))
    return titles.select(*KEY, F.explode(F.array_distinct(F.concat(words, whole))).alias("name"))


def asked_skills(skills: DataFrame) -> DataFrame:
    """Rows (posting key, s): each skill of a posting once."""
    return skills.groupBy(*KEY).agg(F.collect_set("s").alias("skills")).select(*KEY, F.explode("skills").alias("s"))


def learn_names(names: DataFrame, labels: DataFrame) -> DataFrame:
    """(name, soc, share): the occupations that most often go by a name.

    ``labels`` has a row (posting key, soc) for each labelled line. The null name
    stands for all postings.
    """
    every = labels.select(F.lit(None).cast("string").alias("name"), "soc")
    counts = names.join(labels, KEY).select("name", "soc").union(every).groupBy("name", "soc").agg(F.count(F.lit(1)).alias("n"))
    top = top_n_per_group(counts, ["name"], "n", ["soc"], CANDIDATES)
    totals = counts.groupBy("name").agg(F.sum("n").alias("all")).withColumnRenamed("name", "_name")
    return top.join(totals, F.col("name").eqNullSafe(F.col("_name"))).select("name", "soc", (F.col("n") / F.col("all")).alias("share"))


def learn_skills(skills: DataFrame, labels: DataFrame) -> DataFrame:
    """(soc, s, weight): how much a skill speaks for an occupation, as a logarithm.

    The null skill has the weight of a skill that the occupation was never seen with.
    """
    asked = asked_skills(skills).join(labels, KEY)
    postings = labels.groupBy("soc").agg(F.count(F.lit(1)).alias("of_soc"))
    total = labels.select(F.count(F.lit(1))).scalar()
    usual = asked.groupBy("s").agg((F.count(F.lit(1)) / total).alias("usual"))
    counts = asked.groupBy("soc", "s").agg(F.count(F.lit(1)).alias("n")).join(usual, "s").join(postings, "soc")
    weight = F.ln((F.col("n") / F.col("usual") + DOUBT) / (F.col("of_soc") + DOUBT))
    unseen = postings.select("soc", F.lit(None).cast("string").alias("s"), F.ln(DOUBT / (F.col("of_soc") + DOUBT)).alias("weight"))
    return counts.select("soc", "s", weight.alias("weight")).union(unseen)


def weights_by_skill(weights: DataFrame, codes: DataFrame) -> DataFrame:
    """(s, by_code): a skill's weights for all occupations, at their places in ``codes``; null where it has none.

    There are far fewer skills than pairs of skill and occupation, so this table can
    go to every task where one row for each pair would be too large.
    """
    known = F.map_from_entries(F.collect_list(F.struct("place", "weight")))
    size = codes.select((F.max("place") + 1).alias("size"))
    table = weights.where("s IS NOT NULL").join(F.broadcast(codes), "soc").groupBy("s").agg(known.alias("known")).crossJoin(F.broadcast(size))
    return table.select("s", F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.try_element_at("known", i)).alias("by_code"))


def predict_occupations(postings: DataFrame, skills: DataFrame, names: DataFrame, weights: DataFrame) -> DataFrame:
    """The likeliest occupation of every posting: rows (posting key, soc_pred).

    Ties go to the smaller code. A posting whose title says nothing gets the most
    common occupation.

    Postings and skills are dealt out by posting once. A posting has dozens of
    candidates, each weighed by every skill: these rows never leave their task.
    """
    every = postings.where("job_id IS NOT NULL").select(*KEY, "title")
    tasks = max(1, -(-every.count() // POSTINGS_PER_TASK))
    every, skills = every.repartition(tasks, *KEY), skills.select(*KEY, "s").repartition(tasks, *KEY)
    # One row for each occupation; places follow the order of the codes.
    unseen = weights.where("s IS NULL").select("soc", F.col("weight").alias("unseen"))
    codes = unseen.agg(F.sort_array(F.collect_list("soc")).alias("all")).select(F.posexplode("all").alias("place", "soc"))

    of_word = F.when(F.col("name").startswith("word "), WORD_WEIGHT).otherwise(1.0)
    placed = names.where("name IS NOT NULL").join(F.broadcast(codes.join(unseen, "soc")), "soc")
    placed = placed.select("name", "place", "unseen", (F.col("share") * of_word).alias("share"))
    known = title_names(every).join(broadcast_if_small(placed), "name")
    candidates = known.groupBy(*KEY, "place", "unseen").agg(F.ln(F.sum("share")).alias("score"))
    asked = candidates.join(asked_skills(skills), KEY, "left").join(broadcast_if_small(weights_by_skill(weights, codes), MAX_SKILLS), "s", "left")
    weight = F.when(F.col("s").isNull(), 0.0).otherwise(F.coalesce(F.get("by_code", "place"), "unseen"))
    scored = asked.groupBy(*KEY, "place", "score").agg(F.sum(weight).alias("by_skills"))
    best = F.min(F.struct((-F.col("score") - F.col("by_skills")).alias("_"), "place")).getField("place")
    best = scored.groupBy(*KEY).agg(best.alias("place")).join(F.broadcast(codes), "place").select(*KEY, F.col("soc").alias("soc_pred"))
    common = names.where("name IS NULL").select(F.max_by("soc", "share")).scalar()
    return every.select(*KEY).distinct().join(best, KEY, "left").select(*KEY, F.coalesce("soc_pred", common).alias("soc_pred"))
