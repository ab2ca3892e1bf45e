"""License scan: find license notices in text by exact set-similarity search.

A notice is known by the set of its words. A block of text holds the notice
when it has at least a threshold share of these words; blocks are up to twice as
long as the notice, so that words may be inserted. Words are ordered by how
many documents have them, rarest first; a text that holds the notice must then
have one of the notice's first few words (prefix filter), enough words of the
notices at all (length filter), and enough left in both orders after the first
common one (positional filter). In texts that pass, every block is compared that
holds one of these first few words and starts with a word of the notice.

The notices are a small table that the caller passes; they travel as literals,
so the search runs inside the scan and moves no text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.corpus import table, whole_text

# ASCII letters in lower case and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose words must stand next to each other, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Usual wordings of short license notices, with the license's label.
NOTICES = [
    ("apache", "licensed under the apache license version"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl", "this work is licensed under the gnu general public license version"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by", "licensed under a creative commons attribution international license"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike international license"),
    ("cc0", "cc0 1 0 universal"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("lgpl", "gnu lesser general public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "all rights reserved"),
]


def words_of(text: str = "text") -> Column:
    """A text's words in lower case."""
    return F.regexp_extract_all(F.lower(whole_text(text)), F.lit(WORD), F.lit(0))


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def word_order(docs: DataFrame, words: str, notices: list[tuple[str, str]]) -> list[str]:
    """The words of the notices by the number of documents that have them, rarest first.

    All documents are counted; the result has as many words as the notices.
    """
    known = sorted({w for _, notice in notices for w in notice.split()})
    held = docs.select(F.explode(F.array_intersect(_texts(known), F.col(words))).alias("word"))
    count = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(known, key=lambda w: (count.get(w, 0), w))


def _best_block(words: Column, held: Column, order: list[str], label: str, notice: str, threshold: float) -> Column:
    """The notice as an array of one (label, start, share), or of none if no block of the text holds it.

    ``held`` is the words of all notices that the text has, rarest first.
    """
    tokens = sorted(set(notice.split()), key=order.index)
    length, need = 2 * len(notice.split()), max(1, math.ceil(threshold * len(tokens) - 1e-9))
    every, prefix = _texts(tokens), _texts(tokens[: len(tokens) - need + 1])
    # The first common word, by its place in either order.
    first = F.get(F.array_intersect(prefix, held), F.lit(0))
    left = F.least(F.lit(len(tokens)) - F.array_position(every, first), F.size(held) - F.array_position(held, first))
    fits = (F.size(held) >= need) & (left + 1 >= need)

    rare = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains(prefix, F.get(words, i)))
    reach = F.transform(rare, lambda i: F.sequence(F.greatest(i - length + 1, F.lit(0)), i))
    starts = F.filter(F.array_distinct(F.flatten(reach)), lambda i: F.array_contains(every, F.get(words, i)))
    blocks = F.transform(
        starts, lambda i: F.struct(F.size(F.array_intersect(every, F.slice(words, i + 1, length))).alias("common"), (-i).alias("before"))
    )
    best = F.filter(F.array_compact(F.array(F.when(fits, F.array_max(blocks)))), lambda m: m["common"] >= need)
    return F.transform(best, lambda m: F.struct(
        F.lit(label).alias("label"), (-m["before"]).cast("long").alias("start"), (m["common"] / len(tokens)).alias("share")
    ))


def block_matches(
    docs: DataFrame, words: str, order: list[str], notices: list[tuple[str, str]], threshold: float, name: str
) -> DataFrame:
    """Add the notices that the rows' text holds: an array of (label, start, share).

    A block is a run of twice the notice's length. ``start`` is the first word of
    the block that holds most of the notice's words (the first of several), and
    ``share`` the part of them in it; a text has each notice once at most.
    """
    held = docs.withColumn("_held", F.array_intersect(_texts(order), F.col(words)))
    found = [_best_block(F.col(words), F.col("_held"), order, label, notice, threshold) for label, notice in notices]
    return held.withColumn(name, F.flatten(F.array(*found))).drop("_held")


def phrase_places(words: str, phrase: str) -> Column:
    """The places (from 0) where a phrase's words stand next to each other."""
    parts = phrase.split()
    last = F.size(words) - len(parts)

    def here(i: Column) -> Column:
        same = F.lit(True)
        for k, part in enumerate(parts):
            same = same & (F.get(F.col(words), i + k) == part)
        return same

    places = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), here)
    return F.when(F.array_contains(F.col(words), parts[-1]), places).otherwise(F.array().cast("array<int>"))


def scan_licenses(
    docs: DataFrame, text: str = "text", notices: list[tuple[str, str]] | None = None, threshold: float = 0.9
) -> DataFrame:
    """Add to each row its words, the places of each phrase, and the notices found.

    Null texts have no words. Columns added: words, places (one array for each
    phrase of ``PHRASES``) and notices (label, start, share).
    """
    notices = NOTICES if notices is None else notices
    worded = docs.withColumn("words", words_of(text))
    order = word_order(worded, "words", notices)
    worded = worded.withColumn("places", F.array(*[phrase_places("words", p) for p in PHRASES]))
    return block_matches(worded, "words", order, notices, threshold, "notices")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document.

    Returns doc_id, n_words, n_base (all places of the phrases), first_word and
    last_word (the first and last such place, else null), base_labels, labels
    (with those of the notices) and score: the largest share of a notice or
    phrase that the text holds, 0 without any.
    """
    found = scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), "places", "notices")
    places = F.flatten("places")
    base = F.array_compact(
        F.array(*[F.when(F.size(F.col("places")[i]) > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())])
    )
    labels = F.array_union(base, F.col("notices.label"))
    share = F.coalesce(F.array_max("notices.share"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(share).alias("score"),
    )
