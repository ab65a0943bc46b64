"""Jobs run end to end over the source tables, each in a fresh folder of the work root.

These show the pipeline's jobs working on recorded inputs: they build a new
lakehouse under the session's shared work folder, run the job, and return what
the job wrote, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chuvisco.operators import clean, quality
from chuvisco.plans import jobs
from chuvisco.session import new_run_folder
from chuvisco.sinks.lakehouse import Lakehouse, RawLanding, write_jdbc, write_table
from chuvisco.sources import payloads, tables


def fresh_lakehouse(spark: SparkSession, label: str) -> tuple[Lakehouse, str]:
    root = new_run_folder(spark, label)
    return Lakehouse(spark, root, namespace=f"{label}_{uuid.uuid4().hex[:8]}_"), root


def daily_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the daily ingest appends to a new bronze table."""
    lake, root = fresh_lakehouse(spark, "daily_ingest")
    jobs.daily_ingest(lake, RawLanding(spark, f"{root}/raw"), tables.api_responses(spark, source_dir),
                      tables.sites(spark, source_dir))
    return lake.run_rows(jobs.DAILY_RUN)


def backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows one uninterrupted backfill appends to a new bronze table."""
    lake, _ = fresh_lakehouse(spark, "backfill")
    jobs.backfill(lake, tables.run_requests(spark, source_dir), tables.sites(spark, source_dir),
                  tables.api_responses(spark, source_dir))
    return lake.run_rows(jobs.backfill_run("history"))


def backfill_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a backfill appends when it is stopped twice and started again."""
    lake, _ = fresh_lakehouse(spark, "backfill_restart")
    args = (lake, tables.run_requests(spark, source_dir), tables.sites(spark, source_dir),
            tables.api_responses(spark, source_dir))
    jobs.backfill(*args, batch_rows=100, max_batches=1)
    jobs.backfill(*args, batch_rows=100, max_batches=1)
    jobs.backfill(*args, batch_rows=100)
    return lake.run_rows(jobs.backfill_run("history"))


def raw_json_land(spark: SparkSession, source_dir: str) -> DataFrame:
    """(site_id, response_id) of each site's current raw file after landing every response."""
    root = new_run_folder(spark, "raw_json_land")
    landing = RawLanding(spark, f"{root}/raw")
    parsed = payloads.classify(tables.api_responses(spark, source_dir))
    landable = parsed.where((F.col("status") == 200) & (F.size(F.col("top")) > 0))
    best = landable.groupBy("site_id").agg(F.max_by(
        F.struct("response_id", "received_at", "body"), F.struct("received_at", "response_id")).alias("b"))
    landing.land(best.select("site_id", "b.response_id", "b.received_at", "b.body"))
    return landing.current().select("site_id", "response_id")


def table_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """hourly_raw written twice in replace mode; a third write in fail mode must raise."""
    root = new_run_folder(spark, "table_replace")
    name = f"replace_{uuid.uuid4().hex[:8]}"
    rows = tables.hourly_raw(spark, source_dir)
    write_table(spark, rows, name, f"{root}/{name}", "overwrite")
    write_table(spark, rows, name, f"{root}/{name}", "overwrite")
    try:
        write_table(spark, rows, name, f"{root}/{name}", "errorifexists")
    except Exception:
        pass
    else:
        raise RuntimeError("fail mode wrote over an existing table")
    return spark.table(name)


def jdbc_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """hourly_raw written to a schema-qualified table of an embedded database, read back."""
    url = f"jdbc:derby:memory:chuvisco_{uuid.uuid4().hex[:8]};create=true"
    rows = tables.hourly_raw(spark, source_dir)
    write_jdbc(rows, url, "BRONZE.HOURLY_RAW", "overwrite")
    return spark.read.jdbc(url, "BRONZE.HOURLY_RAW").toDF(*rows.columns)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate report of a run over hourly_raw: silver checked, gold rebuilt and checked."""
    lake, _ = fresh_lakehouse(spark, "quality_gate")
    silver = clean.silver_hourly(tables.hourly_raw(spark, source_dir), tables.sites(spark, source_dir))
    return jobs.gate_and_publish(lake, silver).report


def silver_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver published as a view over the bronze files, after its not-null checks ran."""
    lake, _ = fresh_lakehouse(spark, "silver_hourly")
    sites_view = lake.register_source("sites", f"{source_dir.rstrip('/')}/sites.parquet")
    bronze = f"parquet.`{source_dir.rstrip('/')}/hourly_raw.parquet`"
    view = spark.table(lake.publish_view("stg_hourly", clean.silver_view_sql(bronze, sites_view)))
    failures = quality.total_failures(quality.null_counts(view, quality.SILVER_RULES))
    if failures:
        raise quality.QualityGateError(f"silver has {failures} not-null violations")
    return view


def _gold(spark: SparkSession, source_dir: str, label: str, monthly: bool) -> Lakehouse:
    lake, _ = fresh_lakehouse(spark, label)
    silver = clean.silver_hourly(tables.hourly_raw(spark, source_dir), tables.sites(spark, source_dir))
    jobs.gate_and_publish(lake, silver, monthly)
    return lake


def gold_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold daily rebuilt in full in a new gold table, checked, and read back."""
    return _gold(spark, source_dir, "gold_daily", monthly=False).gold("daily")


def gold_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold monthly rebuilt in full from the stored daily table, checked, and read back."""
    return _gold(spark, source_dir, "gold_monthly", monthly=True).gold("monthly")


def fetch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every recorded response; failed ones are also written for refetching."""
    root = new_run_folder(spark, "fetch_outcomes")
    classified = payloads.classify(tables.api_responses(spark, source_dir))
    failed = classified.where(F.col("outcome") == payloads.OUTCOME_FAILED)
    failed.select("response_id", "site_id", "start_date", "end_date", "attempt", "status", "error",
                  "received_at").write.parquet(f"{root}/failed")
    return classified.select("response_id", "outcome", "rows")


def raw_json_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level fields of every valid status-200 body; invalid ones go to a quarantine table."""
    root = new_run_folder(spark, "raw_json_scan")
    documents, quarantine = payloads.raw_json_scan(tables.api_responses(spark, source_dir))
    quarantine.write.parquet(f"{root}/quarantine")
    return documents
