"""Payload jobs over the recorded ``api_responses`` (and ``sites``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chuvisco.session import work_root
from chuvisco.sources import payloads, tables

# Load instant and mode used when stamping a run's rows.
LOAD_TIME = "2025-03-01T12:00:00Z"
LOAD_MODE = "daily"


def fetch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.fetch_outcomes(tables.api_responses(spark, source_dir))


def raw_json_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    documents, _ = payloads.raw_json_scan(tables.api_responses(spark, source_dir))
    return documents


def hourly_unnest(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.hourly_unnest(tables.api_responses(spark, source_dir))


def payload_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.payload_metadata(tables.api_responses(spark, source_dir))


def lineage_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.lineage_stamp(tables.api_responses(spark, source_dir), tables.sites(spark, source_dir),
                                  LOAD_TIME, LOAD_MODE)


def union_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.union_sites(tables.api_responses(spark, source_dir), tables.sites(spark, source_dir))


def payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.payload_schema_drift(tables.api_responses(spark, source_dir))


def json_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    work_root(spark)
    return payloads.json_flatten(tables.api_responses(spark, source_dir))


def retry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from chuvisco.operators.ingest import retry_report as report
    return report(tables.api_responses(spark, source_dir))
