"""Document fingerprints: sketches of word shingles scaled by a threshold.

A sketch keeps the hash of every shingle of five words that lies below a fixed
share of the hash range, so its size follows the text's, and at least the
``LEAST_HASHES`` smallest ones, so that short texts are kept whole.  Sketches of
parts merge into the sketch of the whole, and the share of hashes in common
estimates likeness and containment even between texts of very unequal length.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SHARE_BITS = 2
LOWEST = -(1 << 63)
HASHES_BELOW = LOWEST + (1 << (64 - SHARE_BITS))
LEAST_HASHES = 64


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scaled(hashes: Column, below: int) -> Column:
    low = F.array_distinct(F.filter(hashes, lambda h: h < below))
    return _once(low, lambda kept: F.when(F.size(kept) >= LEAST_HASHES, F.sort_array(kept)).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST_HASHES)))


def sketch(text: Column, below: int = HASHES_BELOW) -> Column:
    """Sorted retained hashes of a text; fewer than five words are one shingle, no words none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    hashed = F.transform(words, lambda word: F.xxhash64(word))

    def shingles(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - SHINGLE_WORDS),
                           lambda i: F.xxhash64(*[F.get(h, i + place) for place in range(SHINGLE_WORDS)]))
        short = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(h) >= SHINGLE_WORDS, runs).otherwise(short)

    return _once(_once(hashed, shingles), lambda found: _scaled(found, below))


def merge(first: Column, second: Column, below: int = HASHES_BELOW) -> Column:
    """The sketch of two shingle sets together."""
    return _once(F.array_union(first, second), lambda both: _scaled(both, below))


def _reach(hashes: Column, below: int) -> Column:
    """The greatest hash up to which a sketch is known to be complete."""
    return F.when(F.size(hashes) < LEAST_HASHES, F.lit(2**63 - 1)).otherwise(
        F.greatest(F.element_at(hashes, -1), F.lit(below - 1)))


def _shared(first: Column, second: Column, below: int, use) -> Column:
    """``use(in first, in second, in both)``: hashes counted as far as both sketches are complete."""
    def count(reach: Column) -> Column:
        def upto(hashes: Column) -> Column:
            return F.size(F.filter(hashes, lambda h: h <= reach))

        return _once(F.struct(upto(first).alias("a"), upto(second).alias("b"),
                              upto(F.array_intersect(first, second)).alias("c")), lambda n: use(n["a"], n["b"], n["c"]))

    return _once(F.least(_reach(first, below), _reach(second, below)), count)


def likeness(first: Column, second: Column, below: int = HASHES_BELOW) -> Column:
    """Estimated share of the shingles of either text that are in both; two empty texts are alike."""
    return _shared(first, second, below, lambda a, b, both: F.when(a + b == 0, 1.0).otherwise(both / (a + b - both)))


def containment(inner: Column, outer: Column, below: int = HASHES_BELOW) -> Column:
    """Estimated share of the inner text's shingles that the outer one has.

    An empty text is contained; a short one without a hash as far as the outer
    sketch is complete counts as not contained.
    """
    return _shared(inner, outer, below, lambda a, b, both: F.when(F.size(inner) == 0, 1.0).when(
        a == 0, 0.0).otherwise(both / a))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal digits, joined by hyphens."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "-")
