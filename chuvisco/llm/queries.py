"""The operators of this package applied to whole tables of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chuvisco.llm import exact_dedup, html_text, language_id, near_dedup, packing, pieces, quality_lm, shards, substrings
from chuvisco.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_dir() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return near_dedup.near_duplicates(read_table(spark, sf_dir, "documents"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    return pieces.piece_digests(read_table(spark, sf_dir, "documents"), os.path.join(tokenizer_dir(), PIECE_MODEL))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(read_table(spark, sf_dir, "pages"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.held_out_languages(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return quality_lm.rate_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words every document loses to windows that the corpus repeats, and a digest of the rest."""
    cleaned = substrings.remove_repeats(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, in sixteen shards of nearly equal bytes."""
    return shards.divide(read_table(spark, sf_dir, "documents"), 16)
