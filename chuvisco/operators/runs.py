"""Runs of consecutive periods: rain episodes, dry spells and drought runs.

Each is a gaps-and-islands query: number the qualifying periods of a key in
order and subtract that number from the period's position on the calendar;
periods of one run share the difference.  Windows run over deduplicated hours or
gold rows, so one key holds at most one row per period of its time span however
many times its data was loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chuvisco.functions.decimals import typed
from chuvisco.operators.clean import time_part_columns
from chuvisco.operators.history import latest_copies
from chuvisco.schemas import SITE_KEY, STATUS_CRITICAL


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _islands(rows: DataFrame, key: list[str], position: Column) -> DataFrame:
    """``rows`` with ``_run``: equal for consecutive positions of one key."""
    order = Window.partitionBy(*key).orderBy(position)
    return rows.withColumn("_run", position - F.row_number().over(order))


def rain_episodes(bronze: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet hours per grid point, from the latest copies."""
    latest = latest_copies(bronze)
    hours = latest.select(
        "latitude", "longitude", *time_part_columns(),
        typed(F.col("precipitation"), 8, 2).alias("rain"),
    ).where(F.col("rain") > 0)
    position = F.datediff(F.col("data_medicao"), _epoch()).cast("long") * 24 + F.col("hora")
    runs = _islands(hours, ["latitude", "longitude"], position)
    return runs.groupBy("latitude", "longitude", "_run").agg(
        F.min("medido_em").alias("episode_start"),
        F.max("medido_em").alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        typed(F.sum("rain"), 12, 2).alias("rain_mm"),
    ).drop("_run")


def dry_spells(daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive dates with exactly 0.00 mm per site key."""
    dry = daily.where(F.col("chuva_total_mm") == 0).select(*SITE_KEY, "data_medicao")
    runs = _islands(dry, SITE_KEY, F.datediff(F.col("data_medicao"), _epoch()))
    return runs.groupBy(*SITE_KEY, "_run").agg(
        F.min("data_medicao").alias("spell_start"),
        F.max("data_medicao").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("_run")


def drought_runs(monthly: DataFrame) -> DataFrame:
    """Maximal runs of consecutive critical months per site key."""
    critical = monthly.where(F.col("status_hidrico") == STATUS_CRITICAL).select(
        *SITE_KEY, "mes", "chuva_total_mm")
    position = F.year("mes") * 12 + F.month("mes")
    runs = _islands(critical, SITE_KEY, position)
    return runs.groupBy(*SITE_KEY, "_run").agg(
        F.min("mes").alias("run_start"),
        F.max("mes").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("months"),
        typed(F.round(F.sum("chuva_total_mm"), 1), 14, 1).alias("rain_mm"),
    ).drop("_run")
