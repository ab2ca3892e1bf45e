"""Quality classifier by compression.

Two zstandard dictionaries are trained, on text labelled good and on text
labelled bad. Text like the good examples packs smaller with the good
dictionary. The difference of the two compressed sizes, divided by the larger
one, is the only input of a logistic curve that turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.corpus import table

# The model is fitted on this many labelled texts at most, the first in the
# order of a hash of their ids, each of at most SAMPLE_BYTES bytes.
SAMPLE_ROWS = 6000
SAMPLE_BYTES = 50_000
DICTIONARY_BYTES = 65_536
# Long texts are compressed piece by piece, so that the dictionary counts alike
# in all of a text and not just at its start.
PIECE_BYTES = 1024


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and a logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: use them as they are
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False)


def size_differences(texts: Iterator[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """How much smaller each text packs with the good dictionary (-1 to 1; empty: 0)."""
    as_good, as_bad = _compressor(good), _compressor(bad)

    def difference(text: str | None) -> float:
        a = b = 0
        for piece in _pieces(text):
            a += len(as_good.compress(piece))
            b += len(as_bad.compress(piece))
        return (b - a) / max(a, b, 1)

    return np.array([difference(t) for t in texts], dtype=float)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, by Newton's method.

    A slight pull towards a flat curve keeps it finite where x splits y cleanly.
    """
    scale = x.std() or 1.0
    rows = np.column_stack([x / scale, np.ones_like(x)])
    pull = np.diag([1e-2, 1e-2])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        step = np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + pull, rows.T @ (y - p) - pull @ at)
        at = at + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0] / scale), float(at[1])


def fit_quality(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on rows with a text and a label (1 good, 0 bad; others are left out).

    Reads a bounded sample (``SAMPLE_ROWS``, ``SAMPLE_BYTES``). Two in three
    texts of the sample train the dictionaries; the rest fit the curve, as a
    dictionary knows its own texts too well. Without examples of both labels the
    score is the same for every text.
    """
    usable = labelled.where(F.col(label).isin(0, 1) & (F.octet_length(text) <= SAMPLE_BYTES))
    sample = usable.select(key, text, label).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS).toPandas()
    y = sample[label].to_numpy(dtype=float)
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    held = np.zeros(len(y), dtype=bool)
    for value in (0, 1):
        held[np.flatnonzero(y == value)[2::3]] = True
    texts = sample[text].to_numpy()
    good, bad = (_dictionary(list(texts[(y == value) & ~held])) for value in (1, 0))
    return QualityModel(good, bad, *_logistic(size_differences(texts[held], good, bad), y[held]))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability (0 to 1) that a text is good. Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = size_differences(texts, model.good, model.bad)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30))))

    return score(F.col(text))


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the rows whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _fit_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    known = labels.where(~held_out()).select("doc_id", "quality").where(F.col("quality").isNotNull())
    # Twice the sample, as very long texts are left out of it: small enough to send everywhere.
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * SAMPLE_ROWS)
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5 on).
    Labels of held-out rows are never learnt from.
    """
    docs = table(spark, data_dir, "documents")
    model = _fit_on(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose score is at least 0.5, with all their columns."""
    model = _fit_on(docs, table(spark, data_dir, "labels"))
    return docs.where(quality_score(model) >= 0.5)
