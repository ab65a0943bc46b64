"""SentencePiece ids of whole texts, segmenting each distinct marked word once.

The library writes a space as a marker and puts one in front of the text.  In a
BPE vocabulary whose pieces never hold a marker after another character, no
merge crosses the start of a marked word, so a text's ids are the ids of its
marked words, one after another.  Each task keeps a table of the marked words it
has met, segments a word when it first appears and joins ids back by position.
The table is emptied when it is full, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MARKED_WORD = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")
TABLE_WORDS = 500_000
TEXTS_AT_ONCE = 200
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceEncoder:
    """Encodes and decodes whole texts with a SentencePiece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the model has pieces that cross white-space markers")
        self.table: dict[str, bytes] = {}
        self.lone_marker = self.processor.piece_to_id(MARK)
        self.begin = np.array([self.processor.bos_id()], dtype="<u4").tobytes()
        self.end = np.array([self.processor.eos_id()], dtype="<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids with begin and end ids, four bytes each; null text counts as empty."""
        marked = [MARKED_WORD.findall(" " + text) if text else [] for text in texts]
        if len(self.table) > TABLE_WORDS:
            self.table.clear()
        missing = list(set().union(*marked).difference(self.table))
        # The library adds one marker in front of what it encodes, but none to an empty text.
        for word, ids in zip(missing, self.processor.encode([word[1:] for word in missing]), strict=True):
            self.table[word] = np.array(ids if len(word) > 1 else [self.lone_marker], dtype="<u4").tobytes()
        return [self.begin + b"".join(map(self.table.__getitem__, words)) + self.end for words in marked]

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, dtype="<u4").tolist())


def piece_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Number and digest of every text's ids, and digest of the text decoded from them.

    Null text counts as empty and gives the begin and end ids alone.  Every row
    gets its own answer, repeated ids included.  The model file is read where
    the query is built and sent to the tasks with their code.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for batch in batches:
            rows = []
            texts = batch["text"].tolist()
            for ids in (ids for i in range(0, len(texts), TEXTS_AT_ONCE) for ids in encoder.encode(
                    texts[i : i + TEXTS_AT_ONCE])):
                decoded = encoder.decode(ids).encode("utf-8")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(
                doc_id=batch["doc_id"].array)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, DIGEST_SCHEMA)
