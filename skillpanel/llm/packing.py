"""Best-fit packing of tokenised documents into sequences of a fixed length.

Pieces above a third of a sequence are matched first: at most two of them fit
one sequence, so each, from the longest down, takes the longest partner that
still fits. Shorter pieces then go, from the longest down, into the tightest
gap that takes them.

Pieces of the same length are interchangeable. The plan is therefore made for
lengths and counts, at most one entry for each length, and its size depends on
the sequence length and not on the corpus. Every piece then finds its place by
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skillpanel.llm.corpus import running_total, table, whole_text

CAPACITY = 4096
END_ID = 1
# A Python worker keeps the ids of this many different words at most, then starts anew.
KNOWN_WORDS = 500_000

# Marks that are tokens of their own behind a letter or digit, whatever comes before.
MARKS = ".,;:!?%#&*$+-=/_~^@()[]{}\""
# Python splits at these characters; for tokenizers they are no white space.
_NO_SPACE = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
# Byte-level vocabularies write bytes without a visible character of their own as U+0100 and up.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SIGNS = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}


class _WordIds(dict):
    """The ids of words as little-endian 32-bit numbers, each worked out when first met.

    Cutting a word into tokens costs far more than looking it up, so a word is
    known in lower case and without the marks behind it, and put together from there.
    """

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_file(file)
        self.stems: dict[str, bytes] = {}

    def text_ids(self, text: str) -> bytes:
        words = _SPACE.split(text) if _NO_SPACE.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        # Some letters end in an accent of its own once normalised, which joins the marks.
        last = stem[-1:] if stem.isascii() else unicodedata.normalize("NFC", stem.lower())[-1:]
        if last.isalnum() and len(stem) < len(word):
            ids = self._stem(stem) + self._stem(word[len(stem) :])
        else:
            ids = self._stem(word)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _stem(self, stem: str) -> bytes:
        known = self.stems.get(stem)
        if known is None:
            plain = stem
            if stem.isalpha() and max(stem) < "\u0250":  # Latin letters: nothing to part first
                plain = unicodedata.normalize("NFC", stem).lower()
            if plain != stem and plain.isalpha():
                return self._stem(plain)
            if len(self.stems) >= KNOWN_WORDS:
                self.stems.clear()
            if plain.isalpha() and max(plain) < "\u0250":
                ids = [token.id for token in self.tokenizer.model.tokenize(plain.encode().decode("latin-1").translate(_BYTE_SIGNS))]
            else:
                ids = self.tokenizer.encode_batch_fast([stem], add_special_tokens=False)[0].ids
            known = self.stems[stem] = struct.pack(f"<{len(ids)}I", *ids)
        return known


@cache
def _known_words(file: str) -> _WordIds:
    """The words that this Python worker knows already from its earlier tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return _WordIds(file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, text: str = "text") -> DataFrame:
    """Tokenise whole texts and cut those of more than ``capacity`` tokens.

    ``tokenizer_file`` is a byte-level tokenizers file, readable on every executor, that
    lower-cases text and whose tokens never reach across white space or from a
    letter into a mark. Every text ends in ``END_ID``; null counts as empty. Adds
    piece (from 0), start (ids before it), length and ids (32-bit little-endian)
    to the other columns, which replace columns of the same names.
    """
    rest = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _known_words(tokenizer_file)
        end, size = np.array([END_ID], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                ids = [known.text_ids(t) + end for t in part["_text"]]
                row = np.repeat(np.arange(len(ids)), [-(-len(i) // size) for i in ids])
                pieces = [i[k : k + size] for i in ids for k in range(0, len(i), size)]
                number = np.arange(len(row)) - np.searchsorted(row, row)
                out = part.drop(columns="_text").iloc[row].reset_index(drop=True)
                yield out.assign(piece=number, start=number * capacity, length=[len(p) // 4 for p in pieces], ids=pieces)

    schema = docs.select(*rest).schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return docs.select(*rest, whole_text(text).alias("_text")).mapInPandas(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where pieces of each length go.

    ``counts`` has the number of pieces of each length. A row of the plan puts
    the pieces ``first`` to ``first + count - 1`` of ``length`` at ``offset`` into
    as many sequences in a row, from ``sequence`` on.
    """
    left, next_piece, plan = dict(counts), defaultdict(int), []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
    gaps: list[int] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, next_piece[length], count, sequence, offset))
        next_piece[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not runs[gap]:
                insort(gaps, gap)
            runs[gap].append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity and left[n] > 0)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - length + 1)
        while fits and left[large[fits - 1]] < 1 + (large[fits - 1] == length):
            fits -= 1
        partner = large[fits - 1] if fits else 0
        count = left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length]
        put(length, count, sequences, 0)
        if partner:
            put(partner, count, sequences, length)
        leave(capacity - length - partner, sequences, count)
        sequences += count

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, left[length])
                count = left[length] // each
                for k in range(each):
                    put(length, count, sequences, k * length)
                leave(capacity - each * length, sequences, count)
                sequences += count
                continue
            gap = gaps[at]
            sequence, size = runs[gap].pop()
            if not runs[gap]:
                gaps.pop(at)
            count = min(size, left[length])
            put(length, count, sequence, capacity - gap)
            leave(gap - length, sequence, count)
            leave(gap, sequence + count, size - count)
    return pd.DataFrame(plan, columns=["length", "first", "count", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a length from 1 to ``capacity``.

    ``order`` names columns that tell the rows apart. Sequences are filled from
    offset 0 on without gaps.
    """
    numbered = running_total(pieces, ["length"], order, F.lit(1).cast("long"), "_number", slices=64).checkpoint()
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "first"])
    # Length and number in one sorted key: a length has fewer than 2^48 pieces.
    starts = plan["length"].to_numpy() * 2**48 + plan["first"].to_numpy()
    first, sequence, offset = (plan[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() * 2**48 + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and give every piece its place in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. The
    ids themselves stay out of the shuffle; ``token_pieces`` gives them again.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file or tokenizer_path(), capacity)
    crc: Column = F.crc32("ids").alias("ids_crc32")
    pieces = pieces.select("doc_id", "piece", "start", "length", crc).checkpoint()
    return pack(pieces, ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
