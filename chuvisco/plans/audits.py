"""Audit reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chuvisco.operators import audits, filling, rain_map as maps, reconciliation, soil
from chuvisco.plans import layers
from chuvisco.session import new_run_folder, work_root
from chuvisco.sources import tables

GAP_RUN_DATE = "2025-01-01"


def all_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze together with the hours loaded again after grid points moved."""
    return tables.hourly_raw(spark, source_dir).unionByName(tables.hourly_regrid(spark, source_dir))


def point_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sources whose payloads have moved between points, which splits a site into several keys."""
    return audits.point_drift(all_bronze(spark, source_dir))


def nearest_site_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest catalog site of every grid point that no site's box contains."""
    work_root(spark)
    return audits.nearest_sites(all_bronze(spark, source_dir), tables.sites(spark, source_dir))


def gap_backfill(spark: SparkSession, source_dir: str, run_date: str = GAP_RUN_DATE) -> DataFrame:
    """Chunks of dates that sites lack hours of in the two years before ``run_date``.

    The chunks are also stored as requests for the backfill job.
    """
    today = F.lit(run_date).cast("date")
    yesterday = F.date_sub(today, 1)
    missing = audits.missing_hours(tables.hourly_raw(spark, source_dir), tables.sites(spark, source_dir),
                                   F.add_months(yesterday, -24), yesterday)
    folder = new_run_folder(spark, "gap_backfill")
    audits.gap_chunks(missing).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    audits.gap_requests(chunks, today).write.parquet(f"{folder}/requests")
    return chunks.drop("nome")


def drought_status_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months whose drought status is wrong because hours count repeatedly or under several site keys."""
    return audits.status_corrections(tables.hourly_raw(spark, source_dir), layers.monthly(spark, source_dir))


def answer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours of every loaded answer that bronze holds alike, holds otherwise, or has lost.

    The lost hours are also stored with their measures, so that they can be appended.
    """
    folder = new_run_folder(spark, "answer_reconciliation")
    reconciliation.answered_hours(tables.api_responses(spark, source_dir), all_bronze(spark, source_dir)).write.parquet(
        f"{folder}/hours")
    hours = spark.read.parquet(f"{folder}/hours")
    reconciliation.lost_hours(hours).write.parquet(f"{folder}/lost")
    return reconciliation.reconciled_answers(hours)


def soil_water_reserve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's soil water and the deficit left for crops, which the plain balance overstates."""
    return soil.soil_water_reserve(layers.monthly_rain(spark, source_dir))


def site_hours_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """An unbroken hourly series per site; hours that it lacks come from the nearest site that has them."""
    sites = tables.sites(spark, source_dir)
    return filling.fill_hours(filling.own_hours(all_bronze(spark, source_dir), sites), sites)


def rain_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rain on a regular quarter-degree grid, from the grid points around each cell."""
    return maps.spread(maps.point_rates(tables.hourly_raw(spark, source_dir)))
