"""Language of whole texts by string kernels.

The kernel of two texts is a blended spectrum: the n-grams of one to three
characters present in both, divided by the geometric mean of the numbers
present in each.  Presence is kept over a fixed number of hashed n-grams.  A
bounded sample of labelled texts trains the classifier: some of them become
Nystrom landmarks, whose kernel values are the features of a one-versus-rest
kernel ridge regression.  A text's scores are its presence row times the
landmarks' presence times the regression weights; the last two are multiplied
once, so that a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
GRAM_BITS = 14
LANDMARKS = 400
SAMPLE_PER_LANGUAGE = 500
RIDGE = 1e-3
TEXTS_AT_ONCE = 256
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"


def gram_presence(texts: list[str]) -> np.ndarray:
    """Rows of 0 and 1: which hashed n-grams occur in each lower-cased text."""
    presence = np.zeros((len(texts), 1 << GRAM_BITS), dtype=np.float32)
    codes = np.frombuffer("".join(texts).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32) \
        if sum(map(len, texts)) == len("".join(texts).lower()) else None
    if codes is None:
        for row, text in zip(presence, texts, strict=True):
            row[:] = _presence_of_one(text.lower())
        return presence
    ends = np.cumsum([len(text) for text in texts])
    rows = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    flat = presence.ravel()
    for order in ORDERS:
        grams = _gram_ids(codes, order)
        first, last = rows[: len(grams)], rows[order - 1 :]
        same = first == last
        flat[(first[same] << GRAM_BITS) + grams[same]] = 1
    return presence


def _presence_of_one(text: str) -> np.ndarray:
    row = np.zeros(1 << GRAM_BITS, dtype=np.float32)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for order in ORDERS:
        row[_gram_ids(codes, order)] = 1
    return row


def _gram_ids(codes: np.ndarray, order: int) -> np.ndarray:
    count = max(0, len(codes) - order + 1)
    total = np.full(count, order, dtype=np.uint32)
    for place in range(order):
        total = (total + codes[place : place + count]) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
    return total >> np.uint32(32 - GRAM_BITS)


@dataclass(frozen=True)
class KernelClassifier:
    """Languages and, for each, one weight per hashed n-gram."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> KernelClassifier:
        names = tuple(sorted(set(languages)))
        if not names:
            return cls((), np.zeros((1 << GRAM_BITS, 0), dtype=np.float32), np.zeros(0))
        presence = gram_presence(texts)
        presence /= np.sqrt(presence.sum(axis=1, keepdims=True)).clip(1)
        landmarks = presence[np.linspace(0, len(texts) - 1, min(LANDMARKS, len(texts))).astype(int)]
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        held = values > 1e-6 * values.max()
        whiten = vectors[:, held] / np.sqrt(values[held])
        features = (presence @ landmarks.T) @ whiten
        target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
        share = (target > 0).mean(axis=0)
        target = np.where(target > 0, 0.5 / share, -0.5 / (1 - share).clip(1e-9))  # every language weighs the same
        bias = target.mean(axis=0)
        ridge = features.T @ features + RIDGE * len(texts) * np.eye(features.shape[1])
        solved = np.linalg.solve(ridge, features.T @ (target - bias))
        return cls(names, (landmarks.T @ (whiten @ solved)).astype(np.float32), bias)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """(language, score from 0 to 1) of every text; ``und`` and 0 without text or letters."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        if not known or not self.languages:
            return names, scores
        presence = gram_presence([texts[i] for i in known])
        size = np.sqrt(presence.sum(axis=1, keepdims=True)).clip(1)
        margins = (presence @ self.weights) / size + self.bias
        likely = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
        likely /= likely.sum(axis=1, keepdims=True)
        for i, best, row in zip(known, margins.argmax(axis=1), likely, strict=True):
            names[i], scores[i] = self.languages[best], float(row[best])
        return names, scores


def training_sample(labelled: DataFrame, per_language: int) -> pd.DataFrame:
    """At most ``per_language`` rows of each language that have a text, chosen by a hash of the id."""
    usable = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select(
        "lang", F.xxhash64("doc_id").alias("rank"), "text")
    sizes = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    chosen = F.lit(False)
    for language, size in sizes.items():
        share = min(1.0, 1.3 * per_language / size + 20 / size)
        chosen |= (F.col("lang") == language) & (F.pmod("rank", F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    return usable.where(chosen).toPandas().sort_values(["rank", "text"]).groupby("lang").head(per_language)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> KernelClassifier:
    """Fit on a bounded sample of the rows that have a text and a lang."""
    sample = training_sample(labelled, per_language)
    return KernelClassifier.fit(sample["text"].tolist(), sample["lang"].tolist())


def _slices(texts: list[str | None]) -> Iterator[slice]:
    first = size = 0
    for i, text in enumerate(texts):
        if i - first == TEXTS_AT_ONCE or (i > first and size + len(text or "") > CHARS_AT_ONCE):
            yield slice(first, i)
            first, size = i, 0
        size += len(text or "")
    yield slice(first, len(texts))


def predict_languages(documents: DataFrame, classifier: KernelClassifier) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; only ``text`` is looked at."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            parts = [classifier.predict(texts[part]) for part in _slices(texts)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for names, _ in parts for x in names],
                                "score": [x for _, scores in parts for x in scores]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "doc_id long, lang_pred string, score double")


def held_out_languages(documents: DataFrame) -> DataFrame:
    """Predictions for all documents, trained without the quarter marked ``held_out``.

    The quarter is where crc32 of the id, written as text, leaves 2 when divided
    by 4.  A null id is never held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    predicted = predict_languages(documents, train(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
