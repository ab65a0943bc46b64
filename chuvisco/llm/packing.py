"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and one shorter first
piece.  The pieces are dealt over shards and each shard fills its sequences by
the sum-of-squares rule: a piece goes where the squared numbers of open
sequences, counted by the room left in them, sum to the least.  Pieces come
longest first.  The last and smallest fifth goes to the fullest sequence that
takes it instead, which closes what the rule keeps open for later arrivals.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chuvisco.session import work_root

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PIECES_PER_SHARD = 8_000
FINISHING_SHARE = 0.2
TOKENS_AT_ONCE = 1 << 20
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE_SCHEMA = "sequence_id long, offset long"


def load_encoding(vocabulary: bytes, added: dict[str, int]):
    """Byte-level BPE from the lines of a rank file, and ``added`` tokens that stand for themselves in a text."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def cut(length: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``longest``."""
    first = length % longest or longest
    return [(0, first), *((start, longest) for start in range(first, length, longest))]


def tokenised_pieces(documents: DataFrame, tokenizer_dir: str, longest: int, with_ids: bool) -> DataFrame:
    """The pieces of every document's ids and its end id, with the ids themselves on request."""
    with open(os.path.join(tokenizer_dir, VOCABULARY_FILE), "rb") as file:
        vocabulary = file.read()
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary, added)
        columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), END_OF_DOCUMENT], dtype="<u4")
                for number, (start, length) in enumerate(cut(len(ids), longest)):
                    part = ids[start : start + length].tobytes()
                    rows.append((doc_id, number, start, length, zlib.crc32(part), *[part] * with_ids))
                held += len(ids)
                if held >= TOKENS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        tokenise, PIECE_SCHEMA + ", ids binary" * with_ids)


def fill(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, which must come in descending order."""
    open_by_room: list[list[int]] = [[] for _ in range(longest + 1)]
    counts = np.zeros(longest + 1, dtype=np.int64)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    started = 0
    finishing = int(len(lengths) * (1 - FINISHING_SHARE))
    for i, length in enumerate(lengths.tolist()):
        rooms = counts[length:longest]
        room = longest
        if rooms.any():
            if i >= finishing:
                room = length + int((rooms > 0).argmax())
            else:
                # A sequence moves from one count to a lower one: the change of the sum, halved.
                change = np.where(rooms > 0, counts[: longest - length] - rooms, len(lengths))
                best = int(change.argmin())
                if change[best] <= counts[longest - length]:
                    room = length + best
        if room == longest:
            sequence[i] = started
            started += 1
        else:
            sequence[i], offset[i] = open_by_room[room].pop(), longest - room
            counts[room] -= 1
        if room > length:
            open_by_room[room - length].append(int(sequence[i]))
            counts[room - length] += 1
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer_dir: str, longest: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, and
    with ``with_ids`` the ids as little-endian unsigned 32-bit integers.  Null
    and empty texts are documents of one end id.  Every row is packed, repeated
    ones included.
    """
    work_root(documents.sparkSession)
    pieces = tokenised_pieces(documents, tokenizer_dir, longest, with_ids).checkpoint()
    shards = max(1, round(pieces.count() / PIECES_PER_SHARD))
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=False)
        sequence, offset = fill(rows["length"].to_numpy(), longest)
        return rows.assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset).drop(columns="shard")

    schema = f"{PIECE_SCHEMA}{', ids binary' * with_ids}, {PLACE_SCHEMA}"
    return pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(place, schema)
