"""Employer names with typing errors, taken together with the names they were meant to be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.functions import normalize_employer
from skillpanel.operators.joins import last_of_chains
from skillpanel.workspace import written

MIN_LENGTH = 8
# A name has at least this many times the postings of its misspellings.
TIMES = 10


def _shortened(names: DataFrame, keep: list[str]) -> DataFrame:
    """Rows (rest, keep): a hash of each name, and of what is left of it without each of its characters."""
    places = F.sequence(F.lit(0), F.char_length("firm_norm"))
    rest = F.expr("xxhash64(concat(left(firm_norm, at), substr(firm_norm, at + 2)))")
    # At the last place no character is left out.
    return names.select(*keep, "firm_norm", F.explode(places).alias("at")).select(rest.alias("rest"), *keep).distinct()


def employer_name_typos(postings: DataFrame, min_length: int = MIN_LENGTH, times: int = TIMES) -> DataFrame:
    """Each employer name without legal forms, the name it was meant to be, and its postings.

    One typing error is a character added, left out or replaced, or two neighbours
    swapped. Two such names have a text in common once a character is left out of each or
    of one of them, so they meet by a hash of that; each pair is then compared itself.
    Of several candidates the most frequent counts, then the smallest. A misspelling of a
    misspelling belongs to the last name of the chain.
    """
    named = postings.where("firm IS NOT NULL").select(normalize_employer(F.col("firm")).alias("firm_norm"))
    names = written(named.groupBy("firm_norm").agg(F.count(F.lit(1)).alias("postings")))
    typed = _shortened(names.where(F.char_length("firm_norm") >= min_length), ["firm_norm", "postings"])
    meant = _shortened(names.where((F.col("postings") >= times) & (F.char_length("firm_norm") >= min_length - 1)), ["firm_norm", "postings"])
    meant = meant.toDF("rest", "meant", "meant_postings")
    pairs = typed.join(meant, "rest").where(F.col("meant_postings") >= times * F.col("postings")).drop("rest").distinct()
    # With neighbours swapped, the first and last differing characters are next to each other and crosswise equal.
    at = F.expr("filter(sequence(1, char_length(firm_norm)), i -> substr(firm_norm, i, 1) != substr(meant, i, 1))")
    swapped = F.expr(
        "size(at) = 2 AND get(at, 1) = get(at, 0) + 1 AND substr(firm_norm, get(at, 0), 1) = substr(meant, get(at, 1), 1) "
        "AND substr(firm_norm, get(at, 1), 1) = substr(meant, get(at, 0), 1) AND char_length(firm_norm) = char_length(meant)"
    )
    near = pairs.withColumn("at", at).where((F.levenshtein("firm_norm", "meant", 1) == 1) | swapped)
    best = near.groupBy("firm_norm").agg(F.min(F.struct(-F.col("meant_postings"), "meant")).getField("meant").alias("meant"))
    ends = last_of_chains(best, "firm_norm", "meant")
    return names.join(ends, "firm_norm", "left").select("firm_norm", F.coalesce("meant", "firm_norm").alias("firm_group"), "postings")
