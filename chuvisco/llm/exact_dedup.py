"""Exact duplicates of whole texts, found through a sharded cuckoo-filter index.

The index is a table with one row per shard.  A shard holds a cuckoo filter of
short fingerprints and, beside it, the stored content that the fingerprints
stand for: the digest of every live text, the smallest document id seen with it
and the number of documents.  A digest that misses the filter is new for sure;
a hit is verified against the stored digests.  When a filter overflows it is
rebuilt with twice the room from the stored digests, so nothing is lost.

Only 32-byte digests are shuffled.  Each task first merges the copies that it
has read, so that a text copied into a third of the corpus reaches its shard as
a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.session import work_root

SLOTS = 4
MAX_KICKS = 200
LOAD = 0.9
DOCUMENTS_PER_SHARD = 20_000
MERGE_AT_ONCE = 100_000

INDEX_SCHEMA = "shard int, rooms int, fingerprints binary, digests array<binary>, keep_ids array<long>, sizes array<long>"
BATCH_SCHEMA = "shard int, digest binary, keep_id long, size long"


class CuckooFilter:
    """Fingerprints of 16 bits in rooms of four slots; each has two possible rooms."""

    def __init__(self, rooms: int = 16, fingerprints: bytes | None = None):
        self.rooms = rooms
        slots = memoryview(fingerprints).cast("H").tolist() if fingerprints else [0] * (rooms * SLOTS)
        self.table = [[x for x in slots[i : i + SLOTS] if x] for i in range(0, rooms * SLOTS, SLOTS)]

    def places(self, digest: bytes) -> tuple[int, int]:
        """(fingerprint, first room) of a digest."""
        return int.from_bytes(digest[8:10], "little") or 1, int.from_bytes(digest[10:16], "little") % self.rooms

    def other(self, fingerprint: int, room: int) -> int:
        """The fingerprint's other room; applying this twice leads back."""
        return room ^ (fingerprint * 0x5BD1E995 % self.rooms)

    def contains(self, digest: bytes) -> bool:
        fingerprint, room = self.places(digest)
        return fingerprint in self.table[room] or fingerprint in self.table[self.other(fingerprint, room)]

    def insert(self, digest: bytes) -> bool:
        """False if there is no room, which leaves the filter to be rebuilt."""
        fingerprint, room = self.places(digest)
        for _ in range(MAX_KICKS):
            for place in (room, self.other(fingerprint, room)):
                if len(self.table[place]) < SLOTS:
                    self.table[place].append(fingerprint)
                    return True
            room = self.other(fingerprint, room)
            self.table[room].append(fingerprint)
            fingerprint = self.table[room].pop(0)
            room = self.other(fingerprint, room)
        return False

    def delete(self, digest: bytes) -> None:
        """Take out a digest that was inserted; only call this for a stored digest."""
        fingerprint, room = self.places(digest)
        place = self.table[room] if fingerprint in self.table[room] else self.table[self.other(fingerprint, room)]
        place.remove(fingerprint)

    def to_bytes(self) -> bytes:
        slots = [x for room in self.table for x in (*room, *[0] * (SLOTS - len(room)))]
        return b"".join(x.to_bytes(2, "little") for x in slots)


class Shard:
    """One shard of the index: the filter and the stored content behind it."""

    def __init__(self, row: pd.Series | None = None):
        if row is None:
            self.filter, self.stored = CuckooFilter(), {}
            return
        self.filter = CuckooFilter(int(row.rooms), row.fingerprints)
        self.stored = {d: [int(k), int(n)] for d, k, n in zip(row.digests, row.keep_ids, row.sizes, strict=True)}

    def _grow(self) -> None:
        rooms = self.filter.rooms
        while True:
            rooms *= 2
            self.filter = CuckooFilter(rooms)
            if len(self.stored) <= LOAD * rooms * SLOTS and all(map(self.filter.insert, self.stored)):
                return

    def insert(self, digest: bytes, keep_id: int, size: int) -> None:
        known = self.stored.get(digest) if self.filter.contains(digest) else None
        if known:
            known[0], known[1] = min(known[0], keep_id), known[1] + size
            return
        self.stored[digest] = [keep_id, size]
        if len(self.stored) > LOAD * self.filter.rooms * SLOTS or not self.filter.insert(digest):
            self._grow()

    def delete(self, digest: bytes) -> None:
        if self.filter.contains(digest) and self.stored.pop(digest, None):
            self.filter.delete(digest)

    def to_frame(self, number: int) -> pd.DataFrame:
        kept = list(self.stored.values())
        return pd.DataFrame({
            "shard": [number], "rooms": [self.filter.rooms], "fingerprints": [self.filter.to_bytes()],
            "digests": [list(self.stored)], "keep_ids": [[k for k, _ in kept]], "sizes": [[n for _, n in kept]]})


def _merge_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest that a task has read, sent on whenever many have gathered."""
    waiting: list[pd.DataFrame] = []
    for last, batch in _with_last(batches):
        waiting.append(batch)
        if last or sum(map(len, waiting)) >= MERGE_AT_ONCE:
            merged = pd.concat(waiting).groupby(["shard", "digest"], as_index=False).agg(
                keep_id=("keep_id", "min"), size=("size", "sum"))
            waiting = [merged]
            if last or len(merged) >= MERGE_AT_ONCE // 2:
                yield merged
                waiting = []


def _with_last(items: Iterator) -> Iterator[tuple[bool, object]]:
    held = next(items, None)
    while held is not None:
        following = next(items, None)
        yield following is None, held
        held = following


@dataclass(frozen=True)
class CuckooIndex:
    """Index of live texts over a fixed number of shards.

    ``table`` has one row per shard (``INDEX_SCHEMA``) and can be stored as
    Parquet between batches; None stands for an empty index.
    """

    shards: int
    table: DataFrame | None = None

    def _batch(self, digests: DataFrame) -> DataFrame:
        shard = F.conv(F.substring("text_sha256", 1, 8), 16, 10).cast("long") % self.shards
        rows = digests.select(shard.cast("int").alias("shard"), F.unhex("text_sha256").alias("digest"),
                              F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("size"))
        return rows.mapInPandas(_merge_copies, BATCH_SCHEMA)

    def _apply(self, batch: DataFrame, change) -> CuckooIndex:
        def new_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            return one_shard(key, rows.iloc[:0], rows)

        def one_shard(key: tuple, old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            shard = Shard(old.iloc[0] if len(old) else None)
            change(shard, rows)
            return shard.to_frame(int(key[0]))

        by_shard = batch.groupBy("shard")
        if self.table is None:
            return CuckooIndex(self.shards, by_shard.applyInPandas(new_shard, INDEX_SCHEMA))
        changed = self.table.groupBy("shard").cogroup(by_shard).applyInPandas(one_shard, INDEX_SCHEMA)
        return CuckooIndex(self.shards, changed)

    def insert(self, digests: DataFrame) -> CuckooIndex:
        """Add documents given as (doc_id, text_sha256)."""
        def add(shard: Shard, rows: pd.DataFrame) -> None:
            for row in rows.itertuples(index=False):
                shard.insert(row.digest, row.keep_id, row.size)

        return self._apply(self._batch(digests), add)

    def delete(self, digests: DataFrame) -> CuckooIndex:
        """Take out the texts with these digests, whatever the number of their documents."""
        def remove(shard: Shard, rows: pd.DataFrame) -> None:
            for digest in rows["digest"]:
                shard.delete(digest)

        return self._apply(self._batch(digests), remove)

    def entries(self) -> DataFrame:
        """(text_sha256, keep_id, group_size) of every live text.

        Spark unpacks the shards itself: a second Python step in the tasks that build
        them would double the number of Python workers, which stay for later steps.
        """
        texts = self.table.select(F.inline(F.arrays_zip("digests", "keep_ids", "sizes")))
        return texts.select(F.lower(F.hex("digests")).alias("text_sha256"), F.col("keep_ids").alias("keep_id"),
                            F.col("sizes").alias("group_size"))


def text_digest() -> Column:
    """SHA-256 of ``text`` with white-space runs taken as one space and null as empty."""
    return F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def text_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, text_sha256) of every document."""
    return documents.select("doc_id", text_digest().alias("text_sha256"))


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """For every document, the one that stays of its group of equal texts.

    Returns doc_id, keep_id (smallest id of the group), group_size, kept and
    text_sha256.  Null text equals empty text.  Rows that repeat an id are
    counted one by one and share one answer; a null id never stays if another
    document has the same text, and counts in group_size.
    """
    work_root(documents.sparkSession)
    digests = text_digests(documents).checkpoint()
    index = CuckooIndex(max(1, -(-digests.count() // DOCUMENTS_PER_SHARD))).insert(
        digests.withColumn("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1))))
    copied = index.entries().where("group_size > 1")
    known = F.coalesce("keep_id", "doc_id")
    return digests.join(copied, "text_sha256", "left").select(
        "doc_id", F.nullif(known, F.lit(2**63 - 1)).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("doc_id") == known, F.lit(False)).alias("kept"), "text_sha256")


def keep_chosen(documents: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """One row for each key in ``chosen`` (key), columns unchanged."""
    keyed = documents.select(F.struct(*documents.columns).alias("document"), key.alias("key"))
    # The join has brought equal keys together, so repeated rows are reduced without another shuffle.
    return keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, columns unchanged.

    It has the group's smallest id, or none if no row of the group has one.
    Different texts that share an id are judged each by itself.
    """
    def key(digest: Column) -> Column:
        return F.concat_ws(" ", digest, "doc_id")

    stays = F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id"))
    chosen = duplicate_groups(documents).where(stays).select(key(F.col("text_sha256")).alias("key"))
    return keep_chosen(documents, key(text_digest()), chosen)
