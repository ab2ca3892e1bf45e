"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch retains every shingle hash below a fixed fraction of the hash range.
Sketches of texts of very different lengths remain comparable, as both hold
the same part of their shingles, and the sketch of joined texts is the union of
theirs. So that short texts are not left without any hash, a sketch also
retains its smallest ``LEAST`` hashes; a text with fewer shingles is held whole.
So that a short text is found in a long one, a sketch also retains the smallest
hash of every ``NEAR`` shingles in a row: whatever stands around a passage of that
length, its smallest hash is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpanel.llm.corpus import WHITE, whole_text

SHINGLE = 5
FRACTION = 1 / 8
LEAST = 16
NEAR = 8
# Hashes are taken as whole numbers from 0 to 2^52, which doubles hold exactly.
RANGE_BITS = 52


def sketch(text: Column, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """The retained hashes of a text, distinct and in rising order (array of long).

    Words are split at ASCII white space and compared in lower case. A text of
    fewer words than a shingle counts as one shingle, one without words has none.
    """
    words = F.filter(F.split(F.lower(text), WHITE + "+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(of: Column) -> Column:
        place = F.sequence(F.lit(0), F.greatest(F.size(of) - shingle, F.lit(0)))
        parts = F.transform(place, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(of, i + k) for k in range(shingle)]), 64 - RANGE_BITS))
        return F.when(F.size(of) > 0, parts).otherwise(F.array().cast("array<bigint>"))

    return _retain(_let(hashes, shingles), fraction)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once for each row."""
    return F.transform(F.array(value), use)[0]


def _nearby(hashes: Column, have: int = 1) -> Column:
    """The smallest of each hash and the ``NEAR`` - 1 after it, doubling the run that is looked at."""
    if have == NEAR:
        return hashes
    step = min(have, NEAR - have)
    return _nearby(_let(hashes, lambda of: F.transform(of, lambda h, i: F.least(h, F.get(of, i + step)))), have + step)


def _retain(hashes: Column, fraction: float) -> Column:
    limit = int(fraction * 2**RANGE_BITS)

    def retain(all_of: Column) -> Column:
        nearby = F.slice(_nearby(all_of), 1, F.greatest(F.size(all_of) - NEAR + 1, F.lit(1)))
        below = F.array_distinct(F.filter(all_of, lambda h: h < limit))
        smallest = F.slice(F.sort_array(F.array_distinct(all_of)), 1, LEAST)
        held = _let(below, lambda b: F.when(F.size(b) >= LEAST, b).otherwise(smallest))
        return F.when(F.size(all_of) > 0, F.sort_array(F.array_union(held, nearby))).otherwise(all_of)

    return _let(hashes, retain)


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts taken together."""
    return F.sort_array(F.array_union(a, b))


def likeness(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the smaller text's shingles that the other one has (0 to 1).

    Both sketches are compared below the limit up to which both are complete. A
    text without a hash there is judged by its smallest one, which the other
    sketch retains if it holds that text. This is sure from ``NEAR`` shingles (12
    words) on; a shorter text may be missed in a long one.
    Two texts without words are alike, one without words is like no other.
    """
    limit = int(fraction * 2**RANGE_BITS)

    def complete_to(s: Column) -> Column:
        return F.when(F.size(s) < LEAST, F.lit(2**RANGE_BITS)).otherwise(F.greatest(F.lit(limit), F.get(s, F.lit(LEAST - 1)) + 1))

    def below(s: Column, top: Column) -> Column:
        return F.when(F.array_max(s) < top, s).otherwise(F.filter(s, lambda h: h < top))

    def share(s: Column) -> Column:
        a, b = s["a"], s["b"]

        def common(x: Column) -> Column:
            fewer = F.least(F.size(x["a"]), F.size(x["b"]))
            smallest = F.when(F.size(x["a"]) == 0, F.array_contains(b, F.get(a, F.lit(0)))).otherwise(F.array_contains(a, F.get(b, F.lit(0))))
            return F.when(fewer > 0, F.size(F.array_intersect(x["a"], x["b"])) / fewer).otherwise(smallest.cast("double"))

        def compared(top: Column) -> Column:
            return _let(F.struct(below(a, top).alias("a"), below(b, top).alias("b")), common)

        none = F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
        return none.otherwise(_let(F.least(complete_to(a), complete_to(b)), compared))

    return _let(F.struct(a.alias("a"), b.alias("b")), share)


def as_text(hashes: Column) -> Column:
    """A sketch as text: 13 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), RANGE_BITS // 4, "0")), "")


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """Add each row's sketch. Null counts as empty; equal texts get equal sketches."""
    return docs.withColumn(name, sketch(whole_text(text)))
