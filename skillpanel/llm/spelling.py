"""Spelling variants: words one letter apart, and the usual form of each.

The search lays out every rotation of a word that is closed by a terminator. Two
words that differ in one replaced letter have rotations that agree in all but their
last letter; a word with a letter too many has one that goes on from a whole rotation
of the other by that letter. So rotations are dealt out and sorted by what they hold
without the edited letter, and the words that meet there are neighbours. Such a
group has at most one word for each letter of the alphabet, and one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.joins import last_of_chains

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A word's usual form is at least this many times as frequent.
TIMES = 2
TERMINATOR = "\0"
# Longer words have so many and so long rotations that hashes stand for them.
SPELLED_OUT = 64

# What a rotation says of its word: all letters are there, or one is left out. A
# letter left out of a row of equal ones leaves the same word each time; only the
# first of them counts as a word with a letter less.
WHOLE, FIRST, REPEATED = 0, 1, 2


def words_of(docs: DataFrame, text: str = "text", key: str = "doc_id", letters: str = LETTERS) -> DataFrame:
    """Every run of letters in every text, with A-Z in lower case: rows (key, word)."""
    plain = F.translate(text, ascii_uppercase, ascii_lowercase)
    return docs.select(key, F.explode(F.regexp_extract_all(plain, F.lit(letters), F.lit(0))).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """Rows (rest, kind, word, n): each rotation of a word, whole and without its last letter."""
    size = F.char_length("word")
    each = words.select("word", "n", size.alias("size"), F.explode(F.sequence(F.lit(0), 2 * size)).alias("i"))
    each = each.select("word", "n", (F.col("i") > F.col("size")).alias("less"), F.expr("if(i > size, i - size - 1, i)").alias("at"))
    rest = F.expr("concat(substr(word, at + if(less, 2, 1)), '\\0', left(word, at))")
    repeated = F.expr("at > 0 AND substr(word, at, 1) = substr(word, at + 1, 1)")
    kind = F.when(~F.col("less"), WHOLE).when(repeated, REPEATED).otherwise(FIRST)
    return each.select(rest.alias("rest"), kind.alias("kind"), "word", "n")


def _hashed_rotations(words: DataFrame) -> DataFrame:
    """As _rotations, but with hashes in place of rotations and words, in a time that grows with a word's length."""

    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                codes = np.frombuffer(row.word.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
                n = len(codes)
                powers = np.cumprod(np.full(n, 0x9E3779B97F4A7C15, dtype=np.uint64))
                before = np.r_[np.uint64(0), np.cumsum(codes * powers)]
                after = np.r_[np.cumsum((codes * powers[::-1])[::-1])[::-1], np.uint64(0)]
                repeated = np.r_[False, codes[1:] == codes[:-1]]
                at = np.r_[np.arange(n + 1), np.arange(n)]
                parts = [at, before[at], np.r_[after, after[1:]]]
                rest = pd.Series(["-".join(map(str, p)) for p in zip(*(p.tolist() for p in parts), strict=True)])
                kind = np.r_[np.full(n + 1, WHOLE), np.where(repeated, REPEATED, FIRST)]
                yield pd.DataFrame({"rest": rest, "kind": kind, "word": row.id, "n": row.n})

    return words.select(F.sha2("word", 256).alias("id"), "word", "n").mapInPandas(rotate, "rest string, kind int, word string, n long")


def _meeting(rotations: DataFrame) -> DataFrame:
    """Neighbours (word, near, near_n), each once, by scanning the groups of sorted rotations."""
    same = Window.partitionBy("rest")
    shared = rotations.withColumn("words", F.count("*").over(same)).where("words > 1")
    groups = shared.groupBy("rest").agg(F.collect_list(F.struct("kind", "word", "n")).alias("members"))
    pairs = groups.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
    apart = (F.col("a.word") != F.col("b.word")) & (F.abs(F.col("a.kind") - F.col("b.kind")) != REPEATED)
    return pairs.where(apart).select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def neighbours(words: DataFrame) -> DataFrame:
    """All words one inserted, deleted or replaced code point apart: rows (word, near, near_n), both ways.

    ``words`` has each word once, with its count n. Words hold no U+0000.
    """
    size = F.char_length("word")
    short = _meeting(_rotations(words.where(size <= SPELLED_OUT)))
    # Two words of just SPELLED_OUT letters meet among the short ones already.
    long = words.where(size >= SPELLED_OUT)
    names = long.select(F.sha2("word", 256).alias("id"), "word")
    met = _meeting(_hashed_rotations(long)).toDF("id", "near_id", "near_n")
    met = met.join(names, "id").join(names.toDF("near_id", "near"), "near_id").select("word", "near", "near_n")
    longer = F.greatest(F.char_length("word"), F.char_length("near")) > SPELLED_OUT
    return short.union(met.where(longer & (F.levenshtein("word", "near", 1) == 1)))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """The usual form of every word in ``words``, a table with a row for each occurrence.

    Returns each different word of at least ``min_length`` code points and
    ``min_count`` occurrences: word; form, the most frequent word next to it (ties:
    the smallest) if it is at least ``times`` as frequent, else null; root, where
    forms lead in the end (the word itself without one); n; n_near, the number of
    words next to it; form_n. Null words don't count.
    """
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), "near"))
    near = neighbours(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = counts.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    usual = -F.col("best.fewer") >= times * F.col("n")
    found = near.select(
        "word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.fewer")).alias("form_n")
    ).checkpoint()
    roots = last_of_chains(found.where("form IS NOT NULL"), "word", "form").toDF("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
