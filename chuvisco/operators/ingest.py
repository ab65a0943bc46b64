"""Which recorded answers a run loads, and the bronze rows they give.

A request is answered by the attempt with the highest attempt number (ties: the
latest arrival).  Only that attempt counts: an earlier success does not rescue
a later failure.  The choice is made on small key columns; bodies are joined
back by ``response_id`` only for the chosen attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.operators import manifest
from chuvisco.schemas import FETCH_LINEAGE
from chuvisco.sources.payloads import OUTCOME_LOADED, bronze_rows, classify

REQUEST_KEY = ["site_id", "start_date", "end_date"]
FETCH_KEY = ["request_id", "site_id", "chunk_start"]


def counted_attempts(responses: DataFrame) -> DataFrame:
    """The counted attempt of every (site_id, start_date, end_date) request."""
    order = F.struct("attempt", "received_at", "response_id")
    chosen = responses.groupBy(*REQUEST_KEY).agg(F.max_by("response_id", order).alias("response_id"))
    return responses.join(chosen.select("response_id"), "response_id", "left_semi")


def daily_answers(responses: DataFrame) -> DataFrame:
    """Counted attempts of two-day requests (end date one day after start), classified."""
    two_day = responses.where(F.col("end_date") == F.date_add(F.col("start_date"), 1))
    return classify(counted_attempts(two_day))


def appended_rows(answers: DataFrame, sites: DataFrame, backfill: Column | bool = False) -> DataFrame:
    """Bronze rows of the loaded answers with their origin; ``_loaded_at`` is the arrival time."""
    loaded = answers.where(F.col("outcome") == OUTCOME_LOADED)
    return bronze_rows(loaded, sites, F.col("received_at"), backfill=backfill, keep=FETCH_LINEAGE.fieldNames())


def as_fetches(answers: DataFrame) -> DataFrame:
    """Daily answers with the columns of a fetch; no request row is known for them."""
    return answers.withColumnsRenamed({"start_date": "chunk_start", "end_date": "chunk_end"}).withColumn(
        "request_id", F.lit(None).cast("long"))


def failures(answers: DataFrame) -> DataFrame:
    """Fetches whose answer gives no rows, and why: no response, empty or failed."""
    reason = F.when(F.col("status").isNull() & F.col("body").isNull(), F.lit("no response")).otherwise(F.col("outcome"))
    return answers.where(F.col("outcome") != OUTCOME_LOADED).select(
        *FETCH_LINEAGE.fieldNames(), "chunk_end", reason.alias("reason"))


def latest_per_site(answers: DataFrame) -> DataFrame:
    """Each site's latest loaded answer, the body its raw file should hold."""
    landable = answers.where(F.col("outcome") == OUTCOME_LOADED)
    best = landable.groupBy("site_id").agg(F.max_by(
        F.struct("response_id", "received_at", "body"), F.struct("received_at", "response_id")).alias("b"))
    return best.select("site_id", "b.response_id", "b.received_at", "b.body")


def request_fetches(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Every (request, site, chunk) fetch of the requests, with the request's mode."""
    return manifest.request_grid(requests, sites).join(requests.select("request_id", "mode"), "request_id")


def recorded_answers(fetches: DataFrame, responses: DataFrame) -> DataFrame:
    """Each fetch with its counted recorded answer, if any.

    The merge hint keeps Spark from broadcasting all bodies because their file is small.
    """
    counted = counted_attempts(responses).select(
        "response_id", "site_id", F.col("start_date").alias("chunk_start"),
        F.col("end_date").alias("chunk_end"), "status", "body", "error", "received_at")
    return fetches.join(counted.hint("merge"), ["site_id", "chunk_start", "chunk_end"], "left")


def retry_report(responses: DataFrame) -> DataFrame:
    """Per site: requests, attempts, retried requests, timeouts and HTTP errors."""
    per_request = responses.groupBy("site_id", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("http_errors"),
        F.min("received_at").alias("first"), F.max("received_at").alias("last"),
    )
    return per_request.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried_requests"),
        F.sum("timeouts").cast("long").alias("timeouts"),
        F.sum("http_errors").cast("long").alias("http_errors"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )


RETRY_REPORT_SQL = """
WITH r AS (
  SELECT site_id, start_date, end_date, count(*) AS attempts,
    count(*) FILTER (WHERE status IS NULL) AS timeouts,
    count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
    min(received_at) AS first, max(received_at) AS last
  FROM api_responses GROUP BY ALL)
SELECT site_id, count(*) AS requests, CAST(sum(attempts) AS BIGINT) AS attempts,
  count(*) FILTER (WHERE attempts > 1) AS retried_requests, CAST(sum(timeouts) AS BIGINT) AS timeouts,
  CAST(sum(http_errors) AS BIGINT) AS http_errors, min(first) AS first_received_at, max(last) AS last_received_at
FROM r GROUP BY site_id
"""
