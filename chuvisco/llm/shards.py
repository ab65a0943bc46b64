"""Dividing a corpus into shards of nearly equal bytes whose documents are alike.

The documents' metadata (source, language, length) spans a space that a k-d tree
divides: each part is split at the byte-weighted median of its widest dimension,
until a part is one shard.  Medians come from histograms of summed bytes, refined
once, so that only counts are shuffled, never rows.

Equal texts share their coordinates and so their shard, unless the copies of one
text hold more than a sixteenth of a shard: those are dealt like different texts.
A null text has no bytes and size 1.  Repeated rows are placed one by one; null
metadata is a value like any other.  An empty table gives no rows.

Everything is built of DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.operators.ordering import number_rows
from chuvisco.session import new_run_folder

CROWDED_SHARE = 16
BINS = 4096
# A coordinate is a number below 2**12, followed by 40 bits that spread its ties.
_VALUE_BITS, _TIE_BITS = 12, 40


def _category(column: Column) -> Column:
    """Values in a fixed, arbitrary order, each at a place of its own."""
    return F.pmod(F.xxhash64(column), F.lit(1 << _VALUE_BITS))


def _magnitude(column: Column) -> Column:
    """The logarithm of a length of up to 2**31."""
    return F.least(F.floor(F.log2(column + 1) * 132), F.lit((1 << _VALUE_BITS) - 1))


def _described(documents: DataFrame) -> DataFrame:
    """Small rows in place of the documents: size, digests and the values of each dimension."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("digest"),
        F.array(_category(F.col("source")), _category(F.col("lang")), _magnitude(F.octet_length(text))).alias("values"))


def _with_coordinates(rows: DataFrame, crowded_bytes: float) -> DataFrame:
    """``rows`` with the point that they have in the tree, the same for all copies of a text."""
    texts = rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.min("values").alias("shared"))
    # Fewer texts than the shards times CROWDED_SHARE can have so many bytes.
    crowded = F.broadcast(texts.where(F.col("bytes") > crowded_bytes).select("digest"))
    apart = rows.join(crowded, "digest", "left_semi").withColumn("tie", F.xxhash64("digest", "doc_id"))
    together = rows.join(crowded, "digest", "left_anti").join(texts.select("digest", "shared"), "digest").select(
        "doc_id", "size", "text_crc32", "digest", F.col("shared").alias("values"), F.xxhash64("digest").alias("tie"))
    point = F.transform("values", lambda value: F.shiftleft(value, _TIE_BITS) + F.pmod("tie", F.lit(1 << _TIE_BITS)))
    return apart.unionByName(together).select("doc_id", "size", "text_crc32", point.alias("point"))


def _halves(rows: DataFrame) -> DataFrame:
    """For each part of several shards: its widest dimension and the value that halves its bytes."""
    part = ["first_shard", "shards"]
    axes = F.posexplode("point").alias("axis", "at")
    extents = rows.where("shards > 1").select(*part, "size", axes).groupBy(*part, "axis").agg(
        F.min("at").alias("low"), F.max("at").alias("high"), F.sum("size").alias("bytes"))
    cuts = extents.groupBy(*part).agg(
        F.max_by(F.struct("axis", "low", "high", "bytes"), F.struct(F.col("high") - F.col("low"), "axis")).alias("w")
    ).select(*part, "w.axis", "w.low", (F.col("w.high") + 1).alias("high"),
             (F.col("w.bytes") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("wanted"))
    for _ in range(2):
        cuts = _refined(rows, cuts)
    nearer_below = F.col("wanted") * 2 < F.col("bytes")
    return cuts.select(*part, "axis", F.when(nearer_below, F.col("low")).otherwise(F.col("high")).alias("cut"))


def _refined(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``cuts`` narrowed to the bin in which the bytes from ``low`` on reach what is wanted."""
    part = ["first_shard", "shards"]
    width = F.ceil((F.col("high") - F.col("low")) / BINS)
    at = F.element_at("point", F.col("axis") + 1)
    # One row per part, and fewer parts than shards.
    binned = rows.join(F.broadcast(cuts), part).where((at >= F.col("low")) & (at < F.col("high"))).groupBy(
        *part, "axis", "low", "wanted", width.alias("width"), F.floor((at - F.col("low")) / width).alias("bin")).agg(
        F.sum("size").alias("bytes"))
    bins = binned.groupBy(*part, "axis", "low", "wanted", "width").agg(
        F.array_sort(F.collect_list(F.struct("bin", "bytes"))).alias("bins"))
    start = F.struct(F.lit(0).cast("long").alias("bin"), F.lit(0).cast("long").alias("below"),
                     F.lit(0).cast("long").alias("upto"))
    found = F.aggregate("bins", start, lambda seen, b: F.when(seen.upto >= F.col("wanted"), seen).otherwise(F.struct(
        b.bin.cast("long").alias("bin"), seen.upto.alias("below"), (seen.upto + b.bytes).alias("upto"))))
    low = F.col("low") + F.col("found.bin") * F.col("width")
    return bins.withColumn("found", found).select(
        *part, "axis", low.alias("low"), (low + F.col("width")).alias("high"),
        (F.col("wanted") - F.col("found.below")).alias("wanted"),
        (F.col("found.upto") - F.col("found.below")).alias("bytes"))


def divide(documents: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Every document's size, shard and slot within it, for ``shards`` shards or ones of ``target_bytes``."""
    spark = documents.sparkSession
    described = new_run_folder(spark, "described")
    _described(documents).write.parquet(described)
    rows = spark.read.parquet(described)
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    placed = _with_coordinates(rows, total / shards / CROWDED_SHARE).select(
        "*", F.lit(0).alias("first_shard"), F.lit(shards).alias("shards"))
    for _ in range(math.ceil(math.log2(shards))):
        folder = new_run_folder(spark, "parts")
        placed.write.parquet(folder)
        placed = spark.read.parquet(folder)
        lower = F.element_at("point", F.col("axis") + 1) < F.col("cut")
        half = F.floor(F.col("shards") / 2).cast("int")
        placed = placed.join(F.broadcast(_halves(placed)), ["first_shard", "shards"], "left").select(
            "doc_id", "size", "text_crc32", "point",
            F.when(~lower, F.col("first_shard") + half).otherwise(F.col("first_shard")).alias("first_shard"),
            F.when(lower, half).when(~lower, F.col("shards") - half).otherwise(F.col("shards")).alias("shards"))
    numbered = number_rows(placed.select("doc_id", "size", "text_crc32", F.col("first_shard").alias("shard")),
                           [F.col("shard"), F.col("doc_id"), F.col("text_crc32")])
    starts = numbered.groupBy("shard").agg(F.min("number").alias("start"))
    return numbered.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("number") - F.col("start")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
