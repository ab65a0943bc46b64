"""Hashes of words and word shingles, computed for many texts at once with numpy.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``,
which UTF-8 never uses inside a longer character.  Every word gets a 64-bit
hash: a polynomial over randomised byte values, taken as a difference of prefix
sums, then mixed.  Equal words get equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 18

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACE_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, BLOCK_BYTES + 1)
        inverse = pow(_BASE, -1, 2**64)
        tables = []
        for base in (_BASE, inverse):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers, _inverses = tables
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: list[str | None], lower: bool = False) -> Iterator[tuple[int, list[bytes]]]:
    """(first position, UTF-8 texts) in blocks of about ``BLOCK_BYTES``; null counts as empty."""
    block: list[bytes] = []
    first = size = 0
    for position, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > BLOCK_BYTES:
            yield first, block
            block, first, size = [], position, 0
        block.append(data.lower() if lower else data)
        size += len(data) + 1
    if block:
        yield first, block


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): text i has the word hashes ``hashes[offsets[i]:offsets[i + 1]]``."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = power_tables(len(data) + 1)
    sums = np.cumsum(_BYTE_VALUES[data] * powers[: len(data)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts])
    text_starts = np.cumsum([1] + [len(text) + 1 for text in texts])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, by the run's first word; empty if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(count, size, dtype=np.uint64)
    for place in range(size):
        total += words[place : place + count] * _PLACE_FACTORS[place]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than ``size`` form one shingle, no words none."""
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    return np.unique(shingle_hashes(words, min(size, len(words))))
