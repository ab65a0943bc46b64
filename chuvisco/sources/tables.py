"""Reading the source tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("sites", "run_requests", "api_responses", "hourly_raw", "hourly_regrid")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sites")


def hourly_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "hourly_raw")


def hourly_regrid(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "hourly_regrid")


def run_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "run_requests")


def api_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_responses")
