"""The pipeline's jobs over a lakehouse: ingest, backfill, the daily run, refreshes.

Each job takes DataFrames and a :class:`~chuvisco.sinks.lakehouse.Lakehouse`,
writes through it and reports what it did.  Jobs are safe to run again: answers
are appended once, and gold tables are replaced only when complete.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chuvisco.operators import clean, history, ingest, manifest, quality, rollups, trends
from chuvisco.schemas import BRONZE_SCHEMA, DAILY_SCHEMA
from chuvisco.session import new_run_folder
from chuvisco.sinks.lakehouse import Lakehouse, RawLanding, create_table, exchange_partitions, replace_partitions
from chuvisco.sources import http
from chuvisco.sources.payloads import body_bytes, classify, dealt_for_parsing


@dataclass
class LoadAudit:
    rows_added: int
    rows_total: int


AUDIT_SCHEMA = T.StructType([T.StructField("rows_added", T.LongType()),
                             T.StructField("rows_total", T.LongType())])


def audit_frame(spark: SparkSession, audit: LoadAudit) -> DataFrame:
    return spark.createDataFrame([(audit.rows_added, audit.rows_total)], AUDIT_SCHEMA)


DAILY_RUN = "daily"


def daily_ingest(lake: Lakehouse, landing: RawLanding, responses: DataFrame, sites: DataFrame) -> LoadAudit:
    """Land each site's latest body, append the day's rows to bronze, audit the append.

    Answers that an earlier daily ingest has appended, or recorded as failed, are
    left out, so runs over a growing table of responses append each one once.  What
    backfills have loaded plays no part.
    """
    answers = ingest.daily_answers(responses).persist()
    try:
        landing.land(ingest.latest_per_site(answers))
        new = ingest.as_fetches(answers).join(lake.settled(DAILY_RUN).select("response_id"), "response_id", "left_anti")
        added = lake.append(ingest.appended_rows(new, sites), DAILY_RUN)
        lake.record_failures(ingest.failures(new), DAILY_RUN)
    finally:
        answers.unpersist()
    return LoadAudit(added, lake.bronze_rows())


@dataclass
class FetchReport:
    """What a run of requests has done: batches loaded now and still open, rows, names not in the catalog."""

    loaded_batches: int
    open_batches: int
    rows_added: int
    rows_total: int
    unknown: DataFrame = field(repr=False)


# A pass over this many seconds long is followed by one of as many batches, not by a longer one.
LONG_PASS_S = 300
PASS_GROWTH = 8


def growing_passes(batches: int) -> Iterator[range]:
    """Consecutive ranges that cover ``batches``: one batch first, then eight times as many with each pass.

    A pass that takes long ends the growth, so a stopped job loses minutes of work, while
    many small batches do not each pay for the jobs of a pass.
    """
    first, size = 0, 1
    while first < batches:
        began = time.monotonic()
        yield range(first, min(first + size, batches))
        first += size
        if time.monotonic() - began < LONG_PASS_S:
            size *= PASS_GROWTH


def run_requests(lake: Lakehouse, requests: DataFrame, sites: DataFrame, answer: Callable[[DataFrame], DataFrame],
                 run: str, batch_rows: int = 20_000, max_batches: int | None = None, at_once: bool = False
                 ) -> FetchReport:
    """Fetch everything that ``requests`` ask for, keep the answers, and append the loaded hours.

    ``answer`` takes fetches and returns them with ``status``, ``body``, ``error`` and
    ``received_at``.  Every answer is stored before it is loaded, and each step leaves
    out what the run has stored or loaded before, so a run that was stopped goes on
    where it ended.  Answers are stored and loaded in passes over more and more batches,
    or stored in one pass when they are ``at_once`` at hand.  ``max_batches`` bounds how
    many batches are loaded.
    """
    key = ingest.FETCH_KEY
    folder = new_run_folder(lake.spark, "fetches")
    # Dealt out, as a few requests can ask for millions of fetches, and every pass reads these files.
    ingest.request_fetches(requests, sites).join(lake.answers(run).select(*key), key, "left_anti").repartition(
        *key).write.parquet(folder)
    fetches = lake.spark.read.parquet(folder)
    parts = math.ceil(fetches.count() / batch_rows)
    part = F.pmod(F.xxhash64(*key), F.lit(max(parts, 1)))
    prefix = uuid.uuid4().hex[:8]
    for numbers in [range(parts)] if at_once and parts else growing_passes(parts):
        chosen = fetches.where(part.between(numbers[0], numbers[-1]))
        lake.store_answers(answer(chosen).withColumn("batch", F.format_string(f"{prefix}-%06d", part)), run)

    def waiting() -> DataFrame:
        return lake.answers(run).join(lake.settled(run), key, "left_anti")

    sizes = dict(waiting().groupBy("batch").agg(body_bytes()).collect())
    batches = sorted(sizes)
    loaded = len(batches[:max_batches])
    added = 0
    for numbers in growing_passes(loaded):
        chosen = F.col("batch").between(batches[numbers[0]], batches[numbers[-1]])
        size = sum(sizes[batches[number]] for number in numbers)
        added += lake.append(ingest.appended_rows(
            classify(dealt_for_parsing(waiting().where(chosen), size, *key)), sites, F.col("mode") == "backfill"), run)
        # Answers that gave rows wait no longer, so only the failed ones are parsed again.
        lake.record_failures(ingest.failures(classify(waiting().where(chosen))), run)
    return FetchReport(loaded, len(batches) - loaded, added, lake.bronze_rows(), manifest.site_unknown(requests, sites))


def fetch_to_bronze(lake: Lakehouse, requests: DataFrame, sites: DataFrame, run: str,
                    fetch: Callable[[DataFrame], DataFrame] = http.fetch, **limits) -> FetchReport:
    """Carry out run requests against the archive service; ``fetch`` calls it with the URLs."""
    def answer(fetches: DataFrame) -> DataFrame:
        answered = fetch(manifest.request_urls(fetches, sites))
        return answered.withColumnRenamed("fetched_at", "received_at")

    return run_requests(lake, requests, sites, answer, run, **limits)


def backfill_run(run_key: str) -> str:
    """Name under which a backfill's rows, answers and failures are kept."""
    return f"backfill-{run_key}"


def backfill(lake: Lakehouse, requests: DataFrame, sites: DataFrame, responses: DataFrame,
             run_key: str = "history", **limits) -> FetchReport:
    """Carry out the backfill requests from recorded responses."""
    return run_requests(lake, requests.where(F.col("mode") == "backfill"), sites,
                        lambda fetches: ingest.recorded_answers(fetches, responses), backfill_run(run_key),
                        at_once=True, **limits)


@dataclass
class GateResult:
    report: DataFrame
    passed: bool


def gate_and_publish(lake: Lakehouse, silver: DataFrame, monthly: bool = True) -> GateResult:
    """Check silver, then publish and check gold daily and, unless told not to, gold monthly.

    Bronze rules are not evaluated.  Silver's nulls are counted while its rows are
    aggregated; a failed silver rule raises before any gold table is published, so
    the previous ones stay as they were.  Gold rules run after publishing and
    only report.
    """
    spark = silver.sparkSession
    outcomes = [quality.GateOutcome("bronze", False, None, "not run")]
    watched, nulls = quality.watch_nulls(silver, quality.SILVER_RULES)

    def approve() -> None:
        failures = sum(nulls.get.values())
        if failures:
            outcomes.extend([quality.GateOutcome("silver", True, failures, "failed"),
                             quality.GateOutcome("gold", False, None, "not run")])
            raise quality.QualityGateError(
                f"silver has {failures} not-null violations; gold was not rebuilt", outcomes)
        outcomes.append(quality.GateOutcome("silver", True, 0, "passed"))

    lake.publish("daily", rollups.gold_daily(watched), approve)
    gold_checks = quality.null_counts(lake.gold("daily"), quality.GOLD_DAILY_RULES)
    if monthly:
        lake.publish("monthly", trends.with_trends(rollups.monthly_aggregates(lake.gold("daily"))))
        gold_checks = gold_checks.unionByName(quality.null_counts(lake.gold("monthly"), quality.GOLD_MONTHLY_RULES))
    gold_failures = quality.total_failures(gold_checks)
    outcomes.append(quality.GateOutcome("gold", True, gold_failures,
                                        "passed" if gold_failures == 0 else "failed"))
    return GateResult(quality.gate_report(spark, outcomes), gold_failures == 0)


def publish_silver(lake: Lakehouse, sites_path: str) -> DataFrame:
    """Create or replace the silver view over bronze and return it."""
    sites_view = lake.register_source("sites", sites_path)
    return lake.spark.table(lake.publish_view("stg_hourly", clean.silver_view_sql(lake.bronze_table, sites_view)))


def daily_run(lake: Lakehouse, landing: RawLanding, responses: DataFrame, sites: DataFrame,
              sites_path: str) -> tuple[LoadAudit, GateResult]:
    """The scheduled run: ingest, silver view, silver gate, gold rebuild and checks."""
    audit = daily_ingest(lake, landing, responses, sites)
    silver = publish_silver(lake, sites_path)
    return audit, gate_and_publish(lake, silver)


# -- merges and incremental refreshes ---------------------------------------------------

def _month(column: str):
    return F.date_format(F.col(column), "yyyy-MM")


MONTH_PART = "part"


def _with_month(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(MONTH_PART, _month(column))


def create_hourly_latest(spark: SparkSession, table: str, path: str) -> None:
    """The deduplicated hourly table, one partition per month."""
    create_table(spark, table, path, BRONZE_SCHEMA, [MONTH_PART])


def upsert_latest(table: str, batch: DataFrame) -> None:
    """Merge ``batch`` into the deduplicated hourly table, latest load winning per key.

    Only the months the batch touches are read and rewritten.  On equal
    ``_loaded_at`` the batch row wins, so merging the same batch twice is a no-op.
    The batch's latest copies are stored first: Spark then knows how few they are and
    sends them to the table's rows, which stay where they lie.
    """
    spark = batch.sparkSession
    folder = new_run_folder(spark, "upsert")
    history.latest_copies(batch).withColumn(MONTH_PART, F.substring("time", 1, 7)).write.parquet(folder)
    incoming = spark.read.parquet(folder)
    touched = [r[0] for r in incoming.select(MONTH_PART).distinct().collect()]
    stored = spark.table(table).where(F.col(MONTH_PART).isin(touched))
    if stored.isEmpty():
        exchange_partitions(incoming, table)
        return
    t, b = stored.alias("t"), incoming.alias("b")
    same_hour = F.lit(True)
    for k in history.HOUR_KEY:
        same_hour &= F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}"))
    batch_wins = F.coalesce(F.col("b._loaded_at") >= F.col("t._loaded_at"), F.lit(False))
    outdated = b.join(t, same_hour & ~batch_wins).select("b.*").alias("t")
    replace_partitions(t.join(b, same_hour & batch_wins, "left_anti").unionByName(
        b.join(outdated, same_hour, "left_anti")), table)


class IncrementalGold:
    """Both gold tables kept current batch by batch, a month being the unit that is rewritten.

    The partial aggregates (sums, counts, extremes) of every batch are kept for
    each site-day, under the batch's own name.  Days are merged from all batches,
    months from days, and trends from months, so a batch that comes again replaces
    its own partials and changes nothing, and the order of batches does not matter.
    A refresh that was stopped is finished by running it again.
    """

    def __init__(self, spark: SparkSession, schema: str, root: str):
        self.spark = spark
        self.partials, self.daily, self.months, self.monthly = (
            f"{schema}.{name}" for name in ("daily_partials", "daily", "months", "monthly"))
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        self.path = f"{root.rstrip('/')}/{{}}"
        create_table(spark, self.daily, self.path.format("daily"), DAILY_SCHEMA, [MONTH_PART])

    def refresh_daily(self, silver_batch: DataFrame, batch_id: str) -> list[str]:
        """Fold a batch of silver rows into gold daily; returns the months rewritten."""
        partials = _with_month(rollups.daily_partials(silver_batch), "data_medicao")
        columns = T.StructType([f for f in partials.schema.fields if f.name != MONTH_PART])
        create_table(self.spark, self.partials, self.path.format("daily_partials"), columns, [MONTH_PART, "batch"])
        replace_partitions(partials.withColumn("batch", F.lit(batch_id)), self.partials)
        stored = self.spark.table(self.partials)
        touched = [r[0] for r in stored.where(F.col("batch") == batch_id).select(MONTH_PART).distinct().collect()]
        days = rollups.merge_daily_partials(stored.where(F.col(MONTH_PART).isin(touched)))
        replace_partitions(_with_month(rollups.daily_from_partials(days), "data_medicao"), self.daily)
        return touched

    def refresh(self, silver_batch: DataFrame, batch_id: str) -> list[str]:
        """Fold a batch of silver rows into both gold tables; returns the months rewritten in gold monthly.

        A month is rewritten if the batch has rows in it, or if the trend windows of
        one of its rows reach back to such a month.
        """
        touched = self.refresh_daily(silver_batch, batch_id)
        days = self.spark.table(self.daily).where(F.col(MONTH_PART).isin(touched))
        months = _with_month(rollups.monthly_aggregates(days), "mes")
        create_table(self.spark, self.months, self.path.format("months"),
                     T.StructType([f for f in months.schema.fields if f.name != MONTH_PART]), [MONTH_PART])
        replace_partitions(months, self.months)
        batch = self.spark.table(self.partials).where(F.col("batch") == batch_id).select(
            F.col("nome_localidade").alias("_label"), F.trunc("data_medicao", "month").alias("_month")).distinct()
        stored = self.spark.table(self.months).drop(MONTH_PART)
        marked = stored.join(batch, F.col("nome_localidade").eqNullSafe(F.col("_label")) & (F.col("mes") == F.col("_month")),
                             "left").select(*stored.columns, F.col("_label").isNotNull().alias(trends.CHANGED))
        fresh = _with_month(trends.with_trends(marked), "mes")
        reached = [r[0] for r in fresh.where(trends.CHANGED).select(MONTH_PART).distinct().collect()]
        create_table(self.spark, self.monthly, self.path.format("monthly"), T.StructType(
            [f for f in fresh.schema.fields if f.name not in (MONTH_PART, trends.CHANGED)]), [MONTH_PART])
        replace_partitions(fresh.where(F.col(MONTH_PART).isin(reached)), self.monthly)
        return reached
