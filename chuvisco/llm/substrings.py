"""Removal of long word sequences that a corpus holds more than once.

A window is a run of 35 words.  Every word in a window whose sequence also
starts somewhere else is removed.  Repeats are found by matching statistics
against suffix automata, built over shards of the corpus that a text can match:

* In each window one group of five words, that with the least hash, is its
  anchor.  Equal windows have equal anchors, and neighbouring windows mostly
  share one.  The words under all neighbouring windows with one anchor are a
  segment.
* Anchors that occur once cannot belong to a repeat.  A bitmap of fixed size
  tells the tasks which anchors are left, and which of them have more than one
  distinct segment.  Where it is too full it lets more through, never less.
* Equal segments are counted, not collected.  The distinct segments of an anchor
  form a reference shard with a suffix automaton, through which they stream; a
  window is repeated if the automaton holds it more than once.
* The segments of an anchor with very many of them are dealt to several shards,
  each segment to one.  Such a shard merges its equal windows and passes on one
  row for each, and these are counted over all shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chuvisco.llm.words import mix, power_tables, shingle_hashes, text_blocks, word_hashes
from chuvisco.session import work_root

WINDOW_WORDS = 35
ANCHOR_WORDS = 5
BITMAP_BITS = 26
SEGMENTS_PER_SHARD = 4_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")

RUN_SCHEMA = "anchor long, segment long, windows int"
PLACE_SCHEMA = "doc_id long, text_key long, first long, anchor long, segment long, windows int"
WORD_SCHEMA = "anchor long, segment long, windows int, words binary"
MATCH_SCHEMA = "anchor long, segment long, windows int, repeated long, window long, times long"


@dataclass(frozen=True)
class Segments:
    """Segments of several texts: the text's position, first word and number of windows, anchor and content hash."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    segment: np.ndarray

    def where(self, held: np.ndarray) -> Segments:
        return Segments(*(getattr(self, field.name)[held] for field in fields(self)))


def _least_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each value and those after it, ``reach`` values in all."""
    width = 1
    while 2 * width <= reach:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (reach - width)], values[reach - width :])


def segments(words: np.ndarray, offsets: np.ndarray) -> Segments:
    """Segments of texts whose word hashes lie one after another; ``offsets`` has where each text starts."""
    if len(words) < WINDOW_WORDS:
        return Segments(*[np.empty(0, dtype=np.int64)] * 5)
    grams = shingle_hashes(words, ANCHOR_WORDS)
    # The low bits hold a gram's place, so that the least value also tells which of equal grams comes first.
    places = np.uint64((1 << len(grams).bit_length()) - 1)
    least = _least_ahead(grams & ~places | np.arange(len(grams), dtype=np.uint64), WINDOW_WORDS - ANCHOR_WORDS + 1)
    at = (least & places).astype(np.int64)
    starts = np.arange(len(at))
    text = np.searchsorted(offsets, starts, side="right") - 1
    valid = starts + WINDOW_WORDS <= offsets[text + 1]
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(at)))
    held = valid[first]
    first, count = first[held], count[held]
    powers, inverses = power_tables(len(words) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[: len(words)])])
    content = mix((sums[first + count + WINDOW_WORDS - 1] - sums[first]) * inverses[first] + count.astype(np.uint64))
    return Segments(text[first], first - offsets[text[first]], count, grams[at[first]].view(np.int64),
                    content.view(np.int64))


def _text_segments(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, Segments]]:
    """(position of the first text, word hashes, offsets, segments) of one block of texts after another."""
    for start, block in text_blocks(texts):
        words, offsets = word_hashes(block)
        yield start, words, offsets, segments(words, offsets)


class SuffixAutomaton:
    """All substrings of some sequences, each with the number of places that it ends at."""

    def __init__(self, sequences: list[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths, self.ends = [-1], [0], [0]
        for number, sequence in enumerate(sequences):
            last = 0
            for symbol in (*sequence, -1 - number):  # a mark of its own ends each sequence
                last = self._extend(last, symbol)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__, reverse=True):
            self.ends[self.links[state]] += self.ends[state]

    def _add(self, length: int, steps: dict[int, int], link: int, ends: int) -> int:
        self.lengths.append(length)
        self.steps.append(steps)
        self.links.append(link)
        self.ends.append(ends)
        return len(self.links) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """The target if it extends the state by one symbol, else a copy that does."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._add(self.lengths[state] + 1, self.steps[target].copy(), self.links[target], 0)
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        known = self.steps[last].get(symbol)
        if known is not None:  # an earlier sequence went this way
            state = self._split(last, symbol, known)
            self.ends[state] += 1
            return state
        new = self._add(self.lengths[last] + 1, {}, 0, 1)
        while last >= 0 and symbol not in self.steps[last]:
            self.steps[last][symbol] = new
            last = self.links[last]
        if last >= 0:
            self.links[new] = self._split(last, symbol, self.steps[last][symbol])
        return new

    def places(self, sequence: list[int], length: int) -> list[int]:
        """For each run of ``length`` symbols, the number of places that the automaton's sequences hold it at."""
        state = matched = 0
        found = []
        for symbol in sequence:
            while state and symbol not in self.steps[state]:
                state = self.links[state]
                matched = self.lengths[state]
            if symbol in self.steps[state]:
                state, matched = self.steps[state][symbol], matched + 1
            while state and self.lengths[self.links[state]] >= length:
                state = self.links[state]
                matched = self.lengths[state]
            found.append(self.ends[state] if matched >= length else 0)
        return found[length - 1 :]


def _bitmap(anchors: DataFrame) -> bytes:
    """Bits of a fixed number of slots, set for the anchors' slots; at most 2**20 rows are fetched."""
    slot = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - BITMAP_BITS}) & 63 as int))")
    words = anchors.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = words.toPandas()
    bits = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    bits[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return bits.tobytes()


def _marked(bitmap: bytes, anchors: np.ndarray) -> np.ndarray:
    """Which anchors have their slot set; the bits stay packed, as each Python worker holds a bitmap of its own."""
    slots = anchors.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
    held = np.frombuffer(bitmap, dtype=np.uint8)[slots >> np.uint64(3)]
    return (held >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _repeated_by_automaton(rows: pd.DataFrame) -> pd.DataFrame:
    """The segments that have windows which the shard holds more than once, with these windows as bits."""
    sequences = [np.frombuffer(words, dtype=np.int64).tolist() for words in rows["words"]]
    automaton = SuffixAutomaton(sequences)
    masks = [sum(1 << i for i, n in enumerate(automaton.places(sequence, WINDOW_WORDS)) if n > 1)
             for sequence in sequences]
    found = rows[["anchor", "segment", "windows"]].assign(
        repeated=np.array(masks, dtype=np.int64), window=rows["segment"], times=2)
    return found[found["repeated"] > 0]


def _merged_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each distinct window, with its first place, and the segments whose windows the shard repeats."""
    hashes = [shingle_hashes(np.frombuffer(words, dtype=np.uint64), WINDOW_WORDS) for words in rows["words"]]
    row = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
    bit = np.int64(1) << np.concatenate([np.arange(len(h)) for h in hashes])
    windows, first, which, times = np.unique(
        np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
    masks = np.zeros(len(rows), dtype=np.int64)
    again = times[which] > 1
    np.bitwise_or.at(masks, row[again], bit[again])
    key = rows[["anchor", "segment", "windows"]]
    settled = key.assign(repeated=masks, window=rows["segment"], times=2)
    merged = key.iloc[row[first]].assign(repeated=bit[first], window=windows.view(np.int64), times=times)
    return pd.concat([settled[masks > 0], merged])


def _repeated_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of the shard's segments as bits (``MATCH_SCHEMA``).

    They are repeated if the ``times`` of all rows with their ``window`` add up to
    more than one.  What the shard settles by itself has its segment there.
    """
    split = rows["split"].to_numpy(dtype=bool)
    parts = [work(part) for work, part in ((_repeated_by_automaton, rows[~split]), (_merged_windows, rows[split]))
             if len(part)]
    return pd.concat(parts)


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, first, repeated): bits of the repeated windows, counted from the word ``first``."""
    work_root(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, _, found in _text_segments(batch["text"].tolist()):
                yield pd.DataFrame({"anchor": found.anchor, "segment": found.segment, "windows": found.windows})

    anchors = source.select("text").mapInPandas(list_runs, RUN_SCHEMA).groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("segment") != F.max("segment")).alias("mixed")).where("n > 1").checkpoint()
    repeated, mixed = _bitmap(anchors), _bitmap(anchors.where("mixed"))

    def list_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, _, _, found in _text_segments(batch["text"].tolist()):
                found = found.where(_marked(repeated, found.anchor))
                rows = batch.iloc[start + found.text]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].array, "text_key": rows["text_key"].array, "first": found.first,
                    "anchor": found.anchor, "segment": found.segment, "windows": found.windows})

    def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, words, offsets, found in _text_segments(batch["text"].tolist()):
                found = found.where(_marked(mixed, found.anchor))
                found = found.where(np.unique(found.segment, return_index=True)[1])
                starts = offsets[found.text] + found.first
                ends = starts + found.windows + WINDOW_WORDS - 1
                yield pd.DataFrame({
                    "anchor": found.anchor, "segment": found.segment, "windows": found.windows,
                    "words": [words[i:j].tobytes() for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]})

    key = ["anchor", "segment", "windows"]
    places = source.mapInPandas(list_places, PLACE_SCHEMA)
    whole = places.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(
        *key, F.expr("shiftleft(1L, windows) - 1").alias("repeated"))
    distinct = source.select("text").mapInPandas(list_words, WORD_SCHEMA).groupBy(key).agg(F.min("words").alias("words"))
    held = anchors.where("mixed").agg(F.sum("n")).head()[0] or 0
    matched = _matched(distinct, anchors.where("mixed"), 1 + held // SEGMENTS_PER_SHARD)
    # Stored first, so that the join can split the places of a passage that very many documents share.
    found = whole.unionByName(matched).groupBy(key).agg(F.bit_or("repeated").alias("repeated")).checkpoint()
    return places.join(found, key).select("doc_id", "text_key", "first", "repeated")


def _matched(distinct: DataFrame, anchors: DataFrame, shards: int) -> DataFrame:
    """Repeated windows among distinct segments; an anchor with very many of them has several shards of its own."""
    crowded = anchors.where(F.col("n") > SEGMENTS_PER_SHARD).select(
        "anchor", F.ceil(F.col("n") / SEGMENTS_PER_SHARD).alias("parts"))
    shard = F.when(F.col("parts").isNotNull(), F.xxhash64("anchor", F.pmod(F.xxhash64("segment"), "parts"))).otherwise(
        F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    dealt = distinct.join(crowded, "anchor", "left").select(
        "anchor", "segment", "windows", "words", shard.alias("shard"), F.col("parts").isNotNull().alias("split"))
    found = dealt.groupBy("shard").applyInPandas(_repeated_in_shard, MATCH_SCHEMA)
    total = F.sum("times").over(Window.partitionBy("anchor", "window"))
    return found.withColumn("total", total).where("total > 1").select("anchor", "segment", "windows", "repeated")


def _covered(n_words: int, spans: np.ndarray) -> np.ndarray:
    """Which words lie in a repeated window."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    for span in spans:
        first, bits = span["first"], span["repeated"]
        while bits:  # one run of repeated windows after another
            skipped = (bits & -bits).bit_length() - 1
            run = ((bits >> skipped) + 1 & -((bits >> skipped) + 1)).bit_length() - 1
            change[first + skipped] += 1
            change[first + skipped + run - 1 + WINDOW_WORDS] -= 1
            first, bits = first + skipped + run, bits >> (skipped + run)
    return np.cumsum(change[:-1]) > 0


def _with_spans(documents: DataFrame) -> DataFrame:
    """(document, cleaned): each row as a struct, and n_words, n_removed and the kept words of its text."""
    spans = repeated_windows(documents).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "repeated")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            kept = words = WORD.findall(text or "")
            if found is not None:
                kept = list(compress(words, ~_covered(len(words), found)))
            rows.append((len(words), len(words) - len(kept), " ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    source = documents.select(F.struct(*documents.columns).alias("document"), F.col("doc_id").cast("long"),
                              F.xxhash64("text").alias("text_key"))
    same = source["doc_id"].eqNullSafe(spans["doc_id"]) & (source["text_key"] == spans["text_key"])
    return source.join(spans, same, "left").select("document", clean("document.text", "spans").alias("cleaned"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the words kept, joined by one space, of every document.

    Null, empty and short texts lose nothing.  Rows that repeat an id and its
    text are places of their own, so both lose what they share; so do rows
    without id.
    """
    return _with_spans(documents).select("document.doc_id", "cleaned.*")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated windows taken out of ``text``; texts without any stay as they are."""
    text = F.when(F.col("cleaned.n_removed") > 0, F.col("cleaned.kept")).otherwise(F.col("document.text"))
    return _with_spans(documents).select(*[
        (text if name == "text" else F.col("document")[name]).alias(name) for name in documents.columns])
