"""What bronze remembers: latest copies, repeated loads, late rows and gaps.

Bronze is append-only, so an hour of a grid point can be held many times.  The
latest-load view deals the rows by hour and then collapses the copies of each.
Finding the greatest copy needs sorted rows; dealt first, a task sorts one small
share of the hours instead of all that its part of the files holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.operators.clean import drop_null_time, time_part_columns
from chuvisco.schemas import BRONZE_COLUMNS, VARIABLES

HOUR_KEY = ["latitude", "longitude", "time"]


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def latest_copies(bronze: DataFrame) -> DataFrame:
    """One row per (latitude, longitude, time): the copy with the latest load.

    Ties on ``_loaded_at`` go to the copy whose other columns, in table order
    with nulls lowest, are greatest, so verbatim repeats collapse to one row.
    """
    rest = [c for c in BRONZE_COLUMNS if c not in HOUR_KEY and c != "_loaded_at"]
    ranked = F.struct(F.col("_loaded_at"), *[F.col(c) for c in rest])
    best = (drop_null_time(bronze).repartition(*HOUR_KEY).groupBy(*HOUR_KEY)
            .agg(F.max(ranked).alias("_best")))
    return best.select(*[F.col(c) if c in HOUR_KEY else F.col(f"_best.{c}").alias(c)
                         for c in BRONZE_COLUMNS])


def late_row_report(bronze: DataFrame) -> DataFrame:
    """Per grid point and local date: first and last load, loads, rows, lag in days."""
    rows = drop_null_time(bronze).select(
        "latitude", "longitude", "_loaded_at",
        F.col("time").cast("timestamp_ntz").cast("date").alias("data_medicao"))
    report = rows.groupBy("latitude", "longitude", "data_medicao").agg(
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
        F.count_distinct("_loaded_at").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
    )
    return report.withColumn(
        "lag_days", F.datediff(utc_date(F.col("last_loaded_at")), F.col("data_medicao")).cast("int"))


def duplicate_load_report(bronze: DataFrame) -> DataFrame:
    """Grid-point hours held more than once, with copies, loads and disagreement.

    Copies disagree on a measure when its smallest and largest values differ or
    when some copies are null and others are not.
    """
    differs = [
        (F.min(v) != F.max(v)) | ((F.count(v) > 0) & (F.count(v) < F.count(F.lit(1))))
        for v in VARIABLES
    ]
    any_differs = differs[0]
    for d in differs[1:]:
        any_differs = any_differs | d
    # Dealt by hour first, as the distinct count would otherwise shuffle all aggregates twice.
    grouped = drop_null_time(bronze).repartition(*HOUR_KEY).groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_loaded_at").alias("loads"),
        F.coalesce(any_differs, F.lit(False)).alias("values_differ"),
    )
    return grouped.where(F.col("copies") >= 2)


def coverage_gaps(bronze: DataFrame) -> DataFrame:
    """Local dates between a point's first and last date that miss some hours."""
    parts = drop_null_time(bronze).select("latitude", "longitude", *time_part_columns())
    hours = (parts.select("latitude", "longitude", "data_medicao", "hora").distinct()
             .groupBy("latitude", "longitude", "data_medicao")
             .agg(F.count(F.lit(1)).cast("int").alias("hours_present")))
    spans = hours.groupBy("latitude", "longitude").agg(
        F.min("data_medicao").alias("first"), F.max("data_medicao").alias("last"))
    calendar = spans.select(
        "latitude", "longitude",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("data_medicao"))
    joined = calendar.join(hours, ["latitude", "longitude", "data_medicao"], "left")
    present = F.coalesce(F.col("hours_present"), F.lit(0)).cast("int")
    return joined.select(
        "latitude", "longitude", "data_medicao",
        present.alias("hours_present"), (F.lit(24) - present).cast("int").alias("missing_hours"),
    ).where(F.col("hours_present") < 24)
