"""Jobs whose steps must not grow faster than their tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chuvisco.operators import history, manifest
from chuvisco.plans import jobs, runs
from chuvisco.schemas import BRONZE_SCHEMA
from chuvisco.session import new_run_folder
from chuvisco.sources import payloads
from chuvisco.streaming.ingest import STREAM_RUN, start_bronze_ingest

# A made-up catalog and backfill request: two sites, 25 chunks of the two years before the run.
SITES = [(1, "a", "A", -2.0, -48.0, 5.0, "America/Belem"), (2, "b", "B", -3.0, -48.0, 5.0, "America/Belem")]
REQUEST = [(1, "backfill", dt.date(2024, 1, 1), None, None, None)]


def inputs(spark):
    sites = spark.createDataFrame(
        SITES, "site_id long, nome string, label string, latitude double, longitude double, elevation double, timezone string")
    requests = spark.createDataFrame(
        REQUEST, "request_id long, mode string, run_date date, start_date date, end_date date, site_names string")
    responses = spark.createDataFrame([], "response_id long, site_id long, start_date date, end_date date, attempt int, "
                                          "status int, body string, error string, received_at timestamp")
    return requests, sites, responses


def answered(spark, responses):
    """Responses made up for the test: one hour in each of twelve answers for the first site."""
    body = '{"latitude": -2.0, "hourly": {"time": ["2023-01-01T00:00"], "precipitation": [1.5]}}'
    return spark.createDataFrame([(i, 1, dt.date(2023, 1, i + 1), dt.date(2023, 1, i + 1), 1, 200, body, None,
                                   dt.datetime(2024, 1, 1, i)) for i in range(12)], responses.schema)


def files(rows) -> int:
    return rows.select(F.input_file_name()).distinct().count()


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def hours(spark, loads):
    blank = dict.fromkeys(BRONZE_SCHEMA.fieldNames())
    return spark.createDataFrame([tuple({
        **blank, "latitude": -2.0, "longitude": -48.0, "time": f"2024-01-01T{hour:02}:00", "precipitation": rain,
        "_loaded_at": dt.datetime(2024, 2, load), "_source": "wx_a"}.values()) for hour, rain, load in loads], BRONZE_SCHEMA)


def test_many_batches_are_loaded_in_few_passes(spark, monkeypatch):
    lake, _ = runs.fresh_lakehouse(spark, "passes")
    appended = []
    append = lake.append
    monkeypatch.setattr(lake, "append", lambda rows, run: appended.append(run) or append(rows, run))
    report = jobs.backfill(lake, *inputs(spark), batch_rows=1)
    assert report.loaded_batches > 20 and report.open_batches == 0 and len(appended) <= 3
    assert lake.failures(jobs.backfill_run("history")).count() == 50


def test_many_batches_are_fetched_in_few_passes(spark):
    requests, sites, _ = inputs(spark)
    lake, _ = runs.fresh_lakehouse(spark, "fetches")
    asked = []

    def fetch(urls):
        asked.append(urls)
        return urls.withColumns({"status": F.lit(503), "body": F.lit(None).cast("string"), "error": F.lit("busy"),
                                 "fetched_at": F.lit("2024-01-01").cast("timestamp")})

    report = jobs.fetch_to_bronze(lake, requests, sites, "live", fetch, batch_rows=1)
    assert report.loaded_batches > 20 and len(asked) <= 3 and lake.answers("live").count() == 50


def test_a_slow_pass_is_not_followed_by_a_longer_one(monkeypatch):
    monkeypatch.setattr(jobs, "LONG_PASS_S", 0)
    assert [len(p) for p in jobs.growing_passes(4)] == [1, 1, 1, 1]


def test_a_backfill_parses_well_compressed_bodies_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(payloads, "TASK_BYTES", 100)
    requests, sites, responses = inputs(spark)
    lake, _ = runs.fresh_lakehouse(spark, "dealt")
    asked = manifest.request_grid(requests, sites).where("site_id = 1").select("chunk_start", "chunk_end").collect()
    sample = answered(spark, responses).collect()
    recorded = spark.createDataFrame([(*row[:2], *chunk, *row[4:]) for row, chunk in zip(sample, asked, strict=False)],
                                     responses.schema)
    assert jobs.backfill(lake, requests, sites, recorded).rows_added == 12
    assert files(lake.run_rows(jobs.backfill_run("history"))) > 2


def test_a_stream_parses_well_compressed_bodies_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(payloads, "TASK_BYTES", 100)
    _, sites, responses = inputs(spark)
    lake, root = runs.fresh_lakehouse(spark, "streamed")
    sites.write.parquet(f"{root}/sites")
    answered(spark, responses).coalesce(1).write.parquet(f"{root}/inbox")
    stream = spark.readStream.schema(responses.schema).parquet(f"{root}/inbox")
    start_bronze_ingest(stream, spark.read.parquet(f"{root}/sites"), lake, f"{root}/checkpoint").awaitTermination()
    assert lake.run_rows(STREAM_RUN).count() == 12 and files(lake.run_rows(STREAM_RUN)) > 2


def test_appending_does_not_sort(spark, monkeypatch):
    lake, _ = runs.fresh_lakehouse(spark, "unsorted")
    run_sql, plans = SparkSession.sql, []

    def spy(session, statement, *args, **frames):
        if statement.startswith("INSERT"):
            plans.append(run_sql(session, f"EXPLAIN {statement}", *args, **frames).first()[0])
        return run_sql(session, statement, *args, **frames)

    monkeypatch.setattr(SparkSession, "sql", spy)
    assert lake.append(hours(spark, [(0, 1.0, 1), (1, 2.0, 1)]), "it's a run") == 2
    assert lake.run_rows("it's a run").count() == 2
    assert plans and not any("Sort" in text for text in plans)


def test_copies_are_sorted_only_after_they_are_dealt(spark):
    folder = new_run_folder(spark, "copies")
    hours(spark, [(0, 1.0, 1), (0, 2.0, 2)]).write.parquet(folder)
    before_dealing = plan(history.latest_copies(spark.read.parquet(folder))).rpartition("Exchange")[2]
    assert "Scan parquet" in before_dealing and "Sort" not in before_dealing


def test_merging_a_small_batch_leaves_the_table_where_it_lies(spark, monkeypatch):
    table = f"upsert_{new_run_folder(spark, 'x')[-12:]}"
    jobs.create_hourly_latest(spark, table, new_run_folder(spark, "hourly_latest"))
    jobs.upsert_latest(table, hours(spark, [(0, 1.0, 2), (1, 1.0, 2), (2, 1.0, 2)]))
    replace, plans = jobs.replace_partitions, []
    monkeypatch.setattr(jobs, "replace_partitions", lambda rows, name: plans.append(plan(rows)) or replace(rows, name))
    jobs.upsert_latest(table, hours(spark, [(0, 5.0, 1), (1, 5.0, 2), (3, 5.0, 1)]))
    rain = {row["time"][11:13]: row["precipitation"] for row in spark.table(table).collect()}
    assert rain == {"00": 1.0, "01": 5.0, "02": 1.0, "03": 5.0} and spark.table(table).count() == 4
    kept = plans[0].partition("Union")[2].partition("Exchange hashpartitioning")[0]
    assert "BroadcastHashJoin" in kept and "SortMergeJoin" not in kept
