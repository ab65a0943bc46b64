"""Numbering the rows of a whole table in order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chuvisco.session import new_run_folder

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition above this many bits


def number_rows(rows: DataFrame, order: list[Column], number: str = "number") -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 that follows ``order``.

    Rows are sorted in ranges and stored once under the session's work folder, each
    with its place within its range; the counted rows of earlier ranges are then
    added.  Ties of ``order`` are numbered in any order.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark, "numbered")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(number, F.monotonically_increasing_id()).write.parquet(folder))
    stored = spark.read.parquet(folder)
    part = F.shiftright(F.col(number), _PARTITION_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so the window and the broadcast are bounded by the number of partitions.
    offsets = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"))
    place = F.col(number).bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    return stored.join(F.broadcast(offsets), part == F.col("_part")).select(
        *[c for c in rows.columns if c != number], (F.col("_earlier") + place).alias(number))
