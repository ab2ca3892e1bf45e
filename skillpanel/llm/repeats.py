"""Repeated passages, found with a sparse suffix array over all texts.

1. A text keeps only the suffixes that start at its minimisers: in every run of
   ``MIN_WORDS`` words, the ``ANCHOR`` words in a row with the smallest hash. The
   choice depends on these words alone, so two texts that share a passage
   of that length keep suffixes that start at the same place in it.
2. Suffixes whose first words occur in one text only are dropped. Where many texts have
   the same words around such a place, one stands for all: copies are compared once.
3. The others are sorted over the whole cluster, so that suffixes that begin
   alike are neighbours. These are compared to the right along the suffix, and
   to the left of where it starts. Enough words in common make a repeated passage.
4. What was found goes back to all texts with these words. Every shared run of ``MIN_WORDS`` words is named after the smallest id of all
   texts that have it. Runs of a text that follow each other and have the same
   name make a passage, so texts that share it can be told from those that don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpanel.llm.corpus import table, whole_text

MIN_WORDS = 50
ANCHOR = 8
# Texts are hashed together up to about this many bytes.
RUN_BYTES = 4_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    """base to the power 0 to n - 1, modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of each run values[start:end], the same wherever the run stands."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(base, len(values)), dtype=np.uint64)])
    back = _powers(pow(base, -1, 1 << 64), len(values) + 1)
    mixed = (total[ends] - total[starts]) * back[starts] * _ODD
    return (mixed ^ (mixed >> np.uint64(29))) * _ODD


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over every ``width`` values in a row."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = pick(out[:-step], out[step:]), have + step
    return out


def _words(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The words of texts: (hash, number of the text, place in it)."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    word = ~_WHITE[data]
    starts, ends = np.flatnonzero(word[1:] & ~word[:-1]) + 1, np.flatnonzero(word[:-1] & ~word[1:]) + 1
    hashes = _run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, 0xD6E8FEB86659FD93)
    text = np.searchsorted(np.cumsum([1, *[len(t) + 1 for t in texts]]), starts, side="right") - 1
    return hashes, text, np.arange(len(starts)) - np.searchsorted(text, text)


def anchors(texts: list[bytes], min_words: int = MIN_WORDS, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """The minimisers of texts: (number of the text, word position, hash, hash of the words around it).

    The last one covers ``min_words`` words to each side.

    Where up to ``anchor`` words stand again and again, the first and the last place
    count, and between them one in each run of ``min_words`` words.
    """
    words, text, place = _words(texts)
    width = min_words - anchor + 1
    if len(words) < min_words:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(words) - anchor + 1)
    grams = _run_hashes(words, at, at + anchor, 0xA0761D6478BD642F)
    smallest = _sliding(grams, width, np.minimum)
    # Windows that reach into the next text choose nothing.
    inside = text[: len(smallest)] == text[min_words - 1 : min_words - 1 + len(smallest)]
    smallest = np.where(inside, smallest, 0)
    edge = np.zeros(width - 1, np.uint64)
    most = _sliding(np.concatenate([edge, smallest, edge]), width, np.maximum)
    chosen = np.flatnonzero(most == grams)
    # The same words again within their own length: what stands between is the same few words over and over.
    again = (np.diff(chosen) <= anchor) & (np.diff(text[chosen]) == 0) & (grams[chosen[1:]] == grams[chosen[:-1]])
    stretch = place[chosen] // (width - anchor + 1)
    chosen = chosen[~(np.r_[False, again] & np.r_[again, False] & (np.diff(stretch, prepend=-1) == 0))]
    begin = np.maximum(chosen - min_words, chosen - place[chosen])
    end = np.minimum(chosen + min_words, np.searchsorted(text, text[chosen], side="right"))
    left = _run_hashes(words, begin, chosen, 0x9FB21C651E98DF25)
    around = left * _ODD + _run_hashes(words, chosen, end, 0xC2B2AE3D27D4EB4F)
    return text[chosen], place[chosen], grams[chosen], around


def _anchor_rows(key: str, min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() for t in batch["_text"]]
            run = np.cumsum([len(t) for t in texts]) // RUN_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(run)) + 1):
                text, position, anchor, around = anchors([texts[i] for i in part], min_words)
                yield pd.DataFrame({
                    key: batch[key].to_numpy()[part][text], "position": position,
                    "anchor": anchor.view(np.int64), "around": around.view(np.int64),
                })

    return rows


def _suffixes(key: str, min_words: int):
    """For each kept position: the words from there on, and those before it, nearest first."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, text, kept in zip(batch[key], batch["_text"], batch["kept"], strict=True):
                words = text.encode().split()
                for one in kept:
                    p = one["position"]
                    right, left = b" ".join(words[p : p + min_words]), b" ".join(words[max(0, p - min_words) : p][::-1])
                    out.append((one["anchor"], one["around"], k, one["high"], right, left))
            yield pd.DataFrame(out, columns=["anchor", "around", "low", "high", "right", "left"])

    return rows


def _prefix_hashes(texts: list[bytes], powers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the hashes of its first 0, 1, 2 ... words, and its number of words."""
    words, text, place = _words(texts)
    table = np.zeros((len(texts), len(powers) + 1), np.uint64)
    table[text, place + 1] = words * powers[place]
    return np.cumsum(table, axis=1, dtype=np.uint64), np.bincount(text, minlength=len(texts))


def _repeats(right: np.ndarray, runs: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Which runs (by suffix and reach to the left) are the suffix's first one to ANCHOR words over and over?"""
    back = np.concatenate([np.ones(1, np.uint64), down])[:ANCHOR]
    first = np.diff(right[:, : ANCHOR + 1], axis=1) * back
    place, reach = np.arange(len(up))[:, None], np.arange(runs.shape[1])
    out = np.zeros(runs.shape, dtype=bool)
    for period in range(1, ANCHOR + 1):
        wanted = np.zeros(runs.shape, np.uint64)
        for i in range(period):
            wanted += first[:, i : i + 1] * np.where((place - reach) % period == i, up[:, None], np.uint64(0)).sum(axis=0, dtype=np.uint64)
        out |= runs == wanted
    return out


def _compare(min_words: int):
    """Compare neighbours among sorted suffixes: which runs of ``min_words`` words do two texts share?

    A run reaches some words to the left of its suffix's start and the rest to
    the right. Gives the places ``start`` to ``last`` where a suffix's shared runs
    start, with the smallest id that has them (``first``). Places count from the
    farthest to the left that a run may start. Where suffixes that begin alike may go on
    in another batch, also gives each of their runs (hash in ``run``), with the
    smallest id here and whether another text shares it.
    """
    left_most = min_words - ANCHOR
    up = _powers(0x9FB21C651E98DF25, min_words)
    down = _powers(pow(0x9FB21C651E98DF25, -1, 1 << 64), min_words + 1)[1:]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            names, codes = np.unique(np.concatenate([batch["low"], batch["high"]]), return_inverse=True)
            low, high = codes[: len(batch)], codes[len(batch) :]
            right, n_right = _prefix_hashes(list(batch["right"]), up)
            left, n_left = _prefix_hashes(list(batch["left"]), down)
            reach = np.arange(left_most + 1)
            begins = right[:, min_words - reach]
            runs = (left[:, reach] + begins) * up[reach]
            row, back = np.nonzero((n_left[:, None] >= reach) & (n_right[:, None] >= min_words - reach))
            # Of a few words said again and again not every place is kept, so their runs may meet anywhere.
            over_and_over = _repeats(right, runs, up, down)
            found = pd.DataFrame({
                "row": row, "run": runs[row, back].view(np.int64), "start": left_most - back, "low": low[row], "high": high[row],
                "goes_on": ((begins == begins[0]) | (begins == begins[-1]) | over_and_over)[row, back],
            })
            by_run = found.groupby("run")
            found["low"], found["high"] = by_run["low"].transform("min"), by_run["high"].transform("max")
            # A suffix's runs stand in falling order of their start.
            spans = found[found["low"] != found["high"]]
            step = spans[["row", "start", "low"]].diff()
            follows = (step["row"] == 0) & (step["start"] == -1) & (step["low"] == 0)
            spans = spans.groupby((~follows).cumsum().to_numpy()).agg(
                row=("row", "first"), start=("start", "last"), last=("start", "first"), low=("low", "first")
            )
            cut = found[found["goes_on"]]
            for part, last, of in ((spans, spans["last"], {}), (cut, cut["start"], {"run": cut["run"], "high": names[cut["high"]]})):
                places = {"anchor": batch["anchor"].to_numpy()[part["row"]], "around": batch["around"].to_numpy()[part["row"]]}
                yield pd.DataFrame(places | {"start": part["start"], "last": last, "first": names[part["low"]], "run": None, "high": None} | of)

    return rows


def _joined(keys: list[str]):
    """Join the runs of each text that follow each other and have the same smallest id."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for *k, start, last, first in zip(*[batch[c] for c in (*keys, "start", "last", "first")], strict=True):
                names, name = np.unique(first, return_inverse=True)
                # A run may be found from several suffixes, not all of which every text keeps: the smallest id counts.
                length = last - start + 1
                at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
                smallest = np.full(last.max() + 2, len(names))
                np.minimum.at(smallest, at, np.repeat(name, length))
                edges = np.flatnonzero(np.diff(smallest, prepend=len(names)))
                for begin, end in zip(edges[:-1], edges[1:], strict=True):
                    if smallest[begin] < len(names):
                        out.append((*k, begin, end - 1, names[smallest[begin]]))
            yield pd.DataFrame(out, columns=[*keys, "start", "last", "first"])

    return rows


def _join_runs(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans (keys, start, last, first) with those joined that follow each other."""
    lists = spans.groupBy(*keys).agg(*[F.collect_list(c).alias(c) for c in ("start", "last", "first")])
    return lists.mapInPandas(_joined(keys), spans.select(*keys, "start", "last", "first").schema)


def repeated_passages(
    docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS
) -> DataFrame:
    """Passages of at least ``min_words`` words that another row's text has too.

    Words are split at ASCII white space and compared exactly. Returns key,
    start_word, end_word (from 0, the end not included), n_words and class_id, one
    row for each passage. class_id is the smallest key of all rows that have the
    passage's runs of ``min_words`` words, the row's own key if it is the smallest.
    Where the smallest key changes within a text, a new passage starts; the two
    overlap if a run reaches over the change. Keys are ids, each given once; rows
    without key and texts without such a passage give no row.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), whole_text(text).alias("_text"))
    kind = texts.schema["id"].dataType.simpleString()
    kept = texts.mapInPandas(_anchor_rows("id", min_words), f"id {kind}, position int, anchor long, around long").checkpoint()
    place = ["anchor", "around"]
    # One text stands for all with the same words around an anchor.
    alike = kept.groupBy(*place).agg(F.min(F.struct("id", "position")).alias("one"), F.max("id").alias("high"))
    shared = alike.groupBy("anchor").agg(F.min("one.id").alias("a"), F.max("high").alias("b")).where("a != b").select("anchor")
    chosen = alike.join(shared, "anchor").groupBy("one.id").agg(F.collect_list(F.struct("one.position", *place, "high")).alias("kept"))
    suffixes = texts.join(chosen, "id").mapInPandas(
        _suffixes("id", min_words), f"anchor long, around long, low {kind}, high {kind}, right binary, left binary"
    )
    order = ["right", "left", "low"]
    ordered = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"anchor long, around long, start int, last int, first {kind}, run long, high {kind}"
    compared = ordered.mapInPandas(_compare(min_words), schema).checkpoint()
    # Runs whose neighbours were cut apart meet again by their hash. Each run is a short row, and stays one.
    same = Window.partitionBy("run")
    met = compared.where("run IS NOT NULL").withColumns({"first": F.min("first").over(same), "high": F.max("high").over(same)})
    spans = [x.select(*place, "start", "last", "first") for x in (compared.where("run IS NULL"), met.where("first != high"))]
    found = _join_runs(spans[0].union(spans[1]), place)
    # Back to every text that has these words.
    begin = F.col("position") - (min_words - ANCHOR)
    each = kept.join(found, place).select("id", (begin + F.col("start")).alias("start"), (begin + F.col("last")).alias("last"), "first")
    end = F.col("last") + min_words
    return _join_runs(each, ["id"]).select(
        F.col("id").alias(key), F.col("start").alias("start_word"), end.alias("end_word"),
        (end - F.col("start")).alias("n_words"), F.col("first").alias("class_id"),
    )


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that occur in several documents."""
    return repeated_passages(table(spark, data_dir, "documents"))
