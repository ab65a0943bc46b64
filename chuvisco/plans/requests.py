"""Manifest jobs over ``run_requests`` and ``sites``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chuvisco.operators import manifest
from chuvisco.sources import tables


def request_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.request_ranges(tables.run_requests(spark, source_dir))


def month_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.month_chunks(tables.run_requests(spark, source_dir))


def site_select(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.site_select(tables.run_requests(spark, source_dir), tables.sites(spark, source_dir))


def site_unknown(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.site_unknown(tables.run_requests(spark, source_dir), tables.sites(spark, source_dir))


def request_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifest.request_grid(tables.run_requests(spark, source_dir), tables.sites(spark, source_dir))


def request_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    sites = tables.sites(spark, source_dir)
    grid = manifest.request_grid(tables.run_requests(spark, source_dir), sites)
    return manifest.request_urls(grid, sites)
