"""Jobs end to end on recorded inputs: what they append, land, publish and refuse."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import urllib.error
import urllib.request
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import payload_reference as ref
from chuvisco.operators import clean, ingest, quality, rollups
from chuvisco.plans import jobs, layers, runs
from chuvisco.schemas import MONTHLY_COLUMNS
from chuvisco.session import new_run_folder
from chuvisco.sinks.lakehouse import Lakehouse, RawLanding
from chuvisco.sources import http, payloads, tables
from compare import multiset_diff, spark_rows


def _counted(recorded, keep):
    best = {}
    for r in recorded:
        if not keep(r):
            continue
        key = (r.site_id, r.start_date, r.end_date)
        rank = (r.attempt, r.received_at, r.response_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_daily_ingest_appends_counted_loaded_answers(spark, sf_dir):
    recorded = tables.api_responses(spark, sf_dir).collect()
    nome = {r.site_id: r.nome for r in tables.sites(spark, sf_dir).collect()}
    counted = _counted(recorded, lambda r: r.end_date == r.start_date + dt.timedelta(days=1))
    want = Counter()
    for r in counted.values():
        for row in ref.rows(r.status, r.body):
            want[(row[1], row[2], f"wx_{nome[r.site_id]}", r.received_at)] += 1
    got = runs.daily_ingest(spark, sf_dir)
    assert len(got.columns) == 17
    assert Counter((r.time, r.temperature_2m, r._source, r._loaded_at) for r in got.collect()) == want


def test_daily_ingest_twice_appends_once(spark, sf_dir):
    lake, root = runs.fresh_lakehouse(spark, "twice")
    args = (lake, RawLanding(spark, f"{root}/raw"), tables.api_responses(spark, sf_dir), tables.sites(spark, sf_dir))
    first = jobs.daily_ingest(*args)
    failed = lake.failures(jobs.DAILY_RUN).count()
    second = jobs.daily_ingest(*args)
    assert second.rows_added == 0 and second.rows_total == first.rows_total == first.rows_added
    failures = lake.failures(jobs.DAILY_RUN)
    assert failures.count() == failures.select("site_id", "chunk_start", "chunk_end").distinct().count() == failed > 0
    assert failures.where("response_id is null").count() == 0


def test_daily_ingest_over_growing_responses_appends_each_answer_once(spark, sf_dir):
    lake, root = runs.fresh_lakehouse(spark, "growing")
    responses, sites = tables.api_responses(spark, sf_dir), tables.sites(spark, sf_dir)
    landing = RawLanding(spark, f"{root}/raw")
    jobs.daily_ingest(lake, landing, responses.where("site_id % 2 = 0"), sites)
    jobs.daily_ingest(lake, landing, responses, sites)
    assert Counter(spark_rows(lake.run_rows(jobs.DAILY_RUN))) == Counter(spark_rows(runs.daily_ingest(spark, sf_dir)))


def test_daily_ingest_after_a_backfill_of_the_same_days_loses_nothing(spark, sf_dir):
    lake, root = runs.fresh_lakehouse(spark, "after_backfill")
    responses, sites = tables.api_responses(spark, sf_dir), tables.sites(spark, sf_dir)
    loaded = payloads.loaded_responses(ingest.counted_attempts(responses)).where("date_diff(end_date, start_date) = 1")
    days = loaded.select("start_date", "end_date").first()
    request = spark.createDataFrame([(1, "backfill", dt.date(2025, 1, 1), days.start_date, days.end_date, None)],
                                    "request_id long, mode string, run_date date, start_date date, end_date date, "
                                    "site_names string")
    assert jobs.backfill(lake, request, sites, responses).rows_added > 0
    jobs.daily_ingest(lake, RawLanding(spark, f"{root}/raw"), responses, sites)
    assert Counter(spark_rows(lake.run_rows(jobs.DAILY_RUN))) == Counter(spark_rows(runs.daily_ingest(spark, sf_dir)))


def test_backfill_restarts_with_other_batches_and_more_requests(spark, sf_dir):
    lake, _ = runs.fresh_lakehouse(spark, "other_batches")
    requests, sites = tables.run_requests(spark, sf_dir), tables.sites(spark, sf_dir)
    responses = tables.api_responses(spark, sf_dir)
    first = requests.where("request_id % 2 = 0")
    jobs.backfill(lake, first, sites, responses, batch_rows=20, max_batches=1)
    jobs.backfill(lake, requests, sites, responses, batch_rows=1000)
    run = jobs.backfill_run("history")
    assert Counter(spark_rows(lake.run_rows(run))) == Counter(spark_rows(runs.backfill(spark, sf_dir)))


def test_backfills_whose_names_begin_alike_are_apart(spark, sf_dir):
    lake, _ = runs.fresh_lakehouse(spark, "names")
    args = (lake, tables.run_requests(spark, sf_dir), tables.sites(spark, sf_dir), tables.api_responses(spark, sf_dir))
    added = [jobs.backfill(*args, run_key=key).rows_added for key in ("history-2025", "history", "it's 2025/01")]
    assert added[0] == added[1] == added[2] > 0 and lake.bronze_rows() == sum(added)


def test_fetches_are_answered_once_and_loaded_once(spark, sf_dir, monkeypatch):
    lake, _ = runs.fresh_lakehouse(spark, "fetches")
    requests, sites = tables.run_requests(spark, sf_dir), tables.sites(spark, sf_dir)
    responses, asked = tables.api_responses(spark, sf_dir), []

    def fetch(urls):
        assert "url" in urls.columns
        asked.append(urls.count())
        return ingest.recorded_answers(urls.drop("url"), responses).withColumnRenamed("received_at", "fetched_at")

    with monkeypatch.context() as stopped:
        stopped.setattr(lake, "record_failures", lambda rows, run: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.fetch_to_bronze(lake, requests, sites, "live", fetch, batch_rows=30)
    grid = ingest.request_fetches(requests, sites)
    assert sum(asked) == grid.count() == lake.answers("live").count()
    report = jobs.fetch_to_bronze(lake, requests, sites, "live", fetch, batch_rows=30)
    assert sum(asked) == grid.count() and report.open_batches == 0
    answers = payloads.classify(ingest.recorded_answers(grid, responses))
    want = ingest.appended_rows(answers, sites, F.col("mode") == "backfill").select(*lake.bronze().columns)
    assert Counter(spark_rows(lake.run_rows("live"))) == Counter(spark_rows(want))
    assert lake.failures("live").count() == answers.where("outcome <> 'loaded'").count()


def test_backfill_restart_equals_one_run(spark, sf_dir):
    one = spark_rows(runs.backfill(spark, sf_dir))
    restarted = spark_rows(runs.backfill_restart(spark, sf_dir))
    assert Counter(one) == Counter(restarted)
    recorded = tables.api_responses(spark, sf_dir).collect()
    counted = _counted(recorded, lambda r: True)
    requests = tables.run_requests(spark, sf_dir).where("mode = 'backfill'")
    fetches = ingest.request_fetches(requests, tables.sites(spark, sf_dir)).collect()
    want = sum(ref.outcome(counted[k].status, counted[k].body)[1]
               for k in ((f.site_id, f.chunk_start, f.chunk_end) for f in fetches) if k in counted)
    assert len(one) == want


def test_finished_backfill_adds_nothing(spark, sf_dir):
    lake, _ = runs.fresh_lakehouse(spark, "cut")
    args = (lake, tables.run_requests(spark, sf_dir), tables.sites(spark, sf_dir), tables.api_responses(spark, sf_dir))
    jobs.backfill(*args, batch_rows=50, max_batches=1)
    report = jobs.backfill(*args, batch_rows=50)
    assert report.open_batches == 0 and report.rows_total == lake.bronze_rows()
    assert jobs.backfill(*args, batch_rows=100).rows_added == 0
    assert Counter(spark_rows(lake.bronze())) == Counter(spark_rows(runs.backfill(spark, sf_dir)))
    failures = lake.failures(jobs.backfill_run("history"))
    assert failures.count() == failures.select("request_id", "site_id", "chunk_start").distinct().count() > 0


def test_raw_json_land_keeps_latest_non_empty_object(spark, sf_dir):
    recorded = tables.api_responses(spark, sf_dir).collect()
    best = {}
    for r in recorded:
        doc = ref.parse(r.body) if r.status == 200 else None
        if doc:
            rank = (r.received_at, r.response_id)
            if r.site_id not in best or rank > best[r.site_id][0]:
                best[r.site_id] = (rank, r.response_id)
    got = {r.site_id: r.response_id for r in runs.raw_json_land(spark, sf_dir).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_landing_replaces_only_the_sites_file(spark, tmp_path):
    # Made-up answers: site 1 answers again, later and then earlier.
    landing = RawLanding(spark, str(tmp_path / "raw"))

    def land(*rows):
        landing.land(spark.createDataFrame([(s, r, dt.datetime(2025, 1, d), b) for s, r, d, b in rows],
                                           "site_id long, response_id long, received_at timestamp, body string"))
        return {r.site_id: (r.response_id, json.loads(r.body)) for r in landing.read_current().collect()}

    assert land((1, 10, 1, '{"a":\n 1}'), (2, 11, 1, '{"ã": 2}')) == {1: (10, {"a": 1}), 2: (11, {"ã": 2})}
    assert land((1, 12, 3, '{"a": 3}')) == {1: (12, {"a": 3}), 2: (11, {"ã": 2})}
    assert land((1, 13, 2, '{"a": 4}')) == {1: (12, {"a": 3}), 2: (11, {"ã": 2})}
    assert sorted(p.parent.name for p in (tmp_path / "raw" / "files").glob("*/*.txt")) == ["site_id=1", "site_id=2"]


def test_table_replace_and_fail_mode(spark, sf_dir):
    got = runs.table_replace(spark, sf_dir)
    source = tables.hourly_raw(spark, sf_dir)
    assert got.count() == source.count()
    assert got.schema == source.schema


def test_jdbc_round_trip(spark, small_dir):
    got = runs.jdbc_sink(spark, small_dir)
    only_ours, only_theirs = multiset_diff(spark_rows(got), spark_rows(tables.hourly_raw(spark, small_dir)))
    assert not only_ours and not only_theirs


def test_failed_silver_gate_leaves_gold_untouched(spark, small_dir):
    lake, _ = runs.fresh_lakehouse(spark, "gate")
    silver = clean.silver_hourly(tables.hourly_raw(spark, small_dir), tables.sites(spark, small_dir))
    report = jobs.gate_and_publish(lake, silver).report.collect()
    assert [(r.layer, r.outcome) for r in report] == [("bronze", "not run"), ("silver", "passed"),
                                                       ("gold", "passed")]
    before = spark_rows(lake.gold("daily"))
    broken = silver.withColumn("medido_em", F.when(F.col("hora") == 0, None).otherwise(F.col("medido_em")))
    with pytest.raises(quality.QualityGateError):
        jobs.gate_and_publish(lake, broken)
    assert Counter(spark_rows(lake.gold("daily"))) == Counter(before)


def test_silver_view_sql_equals_dataframe(spark, small_dir):
    lake, _ = runs.fresh_lakehouse(spark, "view")
    lake.append(tables.hourly_raw(spark, small_dir), "initial")
    view = jobs.publish_silver(lake, f"{small_dir}/sites.parquet")
    frame = clean.silver_hourly(tables.hourly_raw(spark, small_dir), tables.sites(spark, small_dir))
    assert view.columns == frame.columns
    assert Counter(spark_rows(view)) == Counter(spark_rows(frame))


def test_http_fetch_with_made_up_transport(spark):
    manifest = spark.createDataFrame([(i, f"https://archive.example/v1/archive?i={i}") for i in range(6)],
                                     "request_id long, url string")

    def transport(row, timeout, headers):
        # Made-up answers for the test: one timeout, one HTTP error, the rest JSON.
        if row["request_id"] == 2:
            return http.Answer(error="timeout")
        if row["request_id"] == 3:
            return http.Answer(401, "Unauthorized", "HTTP 401")
        return http.Answer(200, '{"id": %d}' % row["request_id"])

    got = {r.request_id: (r.status, r.error) for r in
           http.fetch(manifest, transport, concurrency=2, pause=0.0, token="t").collect()}
    assert got[2] == (None, "timeout") and got[3] == (401, "HTTP 401") and got[0] == (200, None)


def test_incremental_partials_merge_exactly(spark, small_dir):
    silver = clean.silver_hourly(tables.hourly_raw(spark, small_dir), tables.sites(spark, small_dir))
    halves = silver.randomSplit([0.5, 0.5], seed=7)
    merged = rollups.daily_from_partials(rollups.merge_daily_partials(
        rollups.daily_partials(halves[0]).unionByName(rollups.daily_partials(halves[1]))))
    assert Counter(spark_rows(merged)) == Counter(spark_rows(rollups.gold_daily(silver)))


def test_lakehouse_reopens_committed_loads(spark, small_dir):
    lake, root = runs.fresh_lakehouse(spark, "reopen")
    lake.append(tables.hourly_raw(spark, small_dir).limit(100), "first")
    again = Lakehouse(spark, root, namespace=lake.bronze_schema.replace("bronze", "") + "b_")
    assert again.bronze_rows() == 100


def test_strict_fetch_fails_on_an_error_status(spark):
    manifest = spark.createDataFrame([(1, "https://archive.example/v1/archive?x=1")], "request_id long, url string")

    def transport(row, timeout, headers):
        # A made-up HTTP 401 answer for the test.
        return http.Answer(401, "Unauthorized", "HTTP 401")

    with pytest.raises(Exception, match="HTTP 401"):
        http.fetch(manifest, transport, concurrency=1, pause=0.0, strict=True).collect()


def test_transport_turns_errors_into_answers(monkeypatch):
    # Stands in for the network: every URL names what happens to it.
    def urlopen(request, timeout):
        assert timeout == 5 and request.headers == {"Token": "made-up"}
        kind = request.full_url.rsplit("/", 1)[1]
        if kind == "ok":
            return contextlib.closing(SimpleNamespace(status=200, read=lambda: "{\"ã\": 1}".encode(), close=lambda: None))
        if kind == "teapot":
            raise urllib.error.HTTPError(request.full_url, 418, "no", {}, io.BytesIO(b"\xff no"))
        raise TimeoutError("too slow") if kind == "slow" else urllib.error.URLError("no route")

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    got = [http.urllib_transport({"url": f"https://archive.example/{kind}"}, 5, {"token": "made-up"})
           for kind in ("ok", "teapot", "slow", "lost")]
    assert got == [(200, '{"ã": 1}', None, None), (418, "\ufffd no", "HTTP 418", None),
                   (None, None, "TimeoutError: too slow", None),
                   (None, None, "URLError: <urlopen error no route>", None)]


def test_refreshes_repeat_and_reorder_without_effect(spark, small_dir, monkeypatch):
    silver = layers.silver(spark, small_dir)
    parts = [silver.where("hora < 5"), silver.where("hora >= 5 and latitude < -2.2"),
             silver.where("hora >= 5 and latitude >= -2.2")]
    want = Counter(spark_rows(layers.monthly(spark, small_dir)))
    for order in ((0, 1, 2), (2, 0, 1)):
        schema = f"again_{uuid.uuid4().hex[:8]}"
        gold = jobs.IncrementalGold(spark, schema, new_run_folder(spark, "again"))
        with monkeypatch.context() as stopped:
            stopped.setattr(jobs.rollups, "monthly_aggregates", lambda days: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                gold.refresh(parts[order[0]], "0")
        for number, part in enumerate(order):
            gold.refresh(parts[part], str(number))
        gold.refresh(parts[order[1]], "1")
        assert Counter(spark_rows(spark.table(gold.monthly).select(*MONTHLY_COLUMNS))) == want


def test_refresh_rewrites_only_months_that_windows_reach(spark, small_dir):
    silver = layers.silver(spark, small_dir)
    gold = jobs.IncrementalGold(spark, f"reach_{uuid.uuid4().hex[:8]}", new_run_folder(spark, "reach"))
    gold.refresh(silver, "all")
    last = silver.agg(F.max("data_medicao")).first()[0]
    assert gold.refresh(silver.where(F.col("data_medicao") == last), "more") == [f"{last:%Y-%m}"]
