"""Properties: chunks tile their range, layers do not depend on partitioning, plans stay lean."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chuvisco.operators import clean, manifest, rollups
from chuvisco.sinks.lakehouse import RawLanding
from chuvisco.operators import ingest
from chuvisco.plans import layers
from chuvisco.sources import payloads, tables
from compare import spark_rows

DATES = st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2026, 12, 31))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(DATES, DATES), min_size=1, max_size=6))
def test_chunks_tile_their_range(spark, ranges):
    rows = [(i, "backfill", dt.date(2027, 1, 1), a, b, None) for i, (a, b) in enumerate(ranges)]
    requests = spark.createDataFrame(rows, "request_id long, mode string, run_date date, start_date date, "
                                           "end_date date, site_names string")
    chunks = {}
    for r in manifest.month_chunks(requests).collect():
        chunks.setdefault(r.request_id, []).append(r)
    for i, (start, end) in enumerate(ranges):
        got = sorted(chunks.get(i, []), key=lambda r: r.chunk_no)
        if start > end:
            assert got == []
            continue
        assert got[0].chunk_start == start and got[-1].chunk_end == end
        for before, after in zip(got, got[1:]):
            assert after.chunk_start == before.chunk_end + dt.timedelta(days=1)
        assert [r.chunk_no for r in got] == list(range(1, len(got) + 1))


def test_daily_counts_sum_to_silver_rows(spark, sf_dir):
    silver = layers.silver(spark, sf_dir)
    daily = rollups.gold_daily(silver)
    assert daily.agg(F.sum("horas_com_dados")).first()[0] == silver.count()


def test_gold_does_not_depend_on_partitioning(spark, small_dir):
    raw, sites = tables.hourly_raw(spark, small_dir), tables.sites(spark, small_dir)
    one = rollups.gold_daily(clean.silver_hourly(raw.coalesce(1), sites))
    many = rollups.gold_daily(clean.silver_hourly(raw.repartition(7, "time"), sites))
    assert Counter(spark_rows(one)) == Counter(spark_rows(many))


def test_latest_only_silver_holds_each_hour_once(spark, small_dir):
    silver = layers.silver(spark, small_dir, latest_only=True)
    keys = silver.select("latitude", "longitude", "medido_em")
    assert keys.count() == keys.distinct().count()


def test_landed_files_round_trip(spark, sf_dir, tmp_path):
    landing = RawLanding(spark, str(tmp_path / "raw"))
    answers = ingest.daily_answers(tables.api_responses(spark, sf_dir))
    landing.land(ingest.latest_per_site(answers))
    read = landing.read_current()
    landed = Counter(spark_rows(payloads.hourly_unnest(read.withColumn("status", F.lit(200)))))
    chosen = ingest.latest_per_site(answers).withColumn("status", F.lit(200))
    assert landed == Counter(spark_rows(payloads.hourly_unnest(chosen)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_trends_read_the_hours_once(spark, sf_dir):
    aggregated = _plan(rollups.monthly_aggregates(layers.daily(spark, sf_dir)))
    assert sum("FileScan parquet" in line and "hourly_raw" in line for line in aggregated.split("\n")) == 1
    for build in (layers.monthly, layers.rain_rolling_12m, layers.rain_deviation_pct):
        # The numbered months are stored; the trends read these and no hours.
        plan = _plan(build(spark, sf_dir))
        assert "hourly_raw" not in plan and "FileScan parquet" in plan
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in aggregated + plan
    for build in (layers.water_balance, layers.water_status):
        plan = _plan(build(spark, sf_dir))
        assert plan.count("hourly_raw.parquet") == 1 and "Window" not in plan


def test_silver_scan_prunes_columns_and_pushes_the_time_filter(spark, sf_dir):
    plan = _plan(layers.daily_rain(spark, sf_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "hourly_raw" in line][0]
    assert "isnotnull(time" in scan.lower()
    assert "temperature_2m" not in scan and "precipitation" in scan
    assert "BroadcastHashJoin" in plan


def test_approx_rain_quantiles_within_rank_bound(spark, sf_dir):
    daily = rollups.gold_daily(layers.silver(spark, sf_dir))
    values: dict = {}
    for r in daily.where(F.col("chuva_total_mm").isNotNull()).select("nome_localidade", "chuva_total_mm").collect():
        values.setdefault(r.nome_localidade, []).append(r.chuva_total_mm)
    from chuvisco.operators.sketches import approx_rain_quantiles
    for row in approx_rain_quantiles(daily).collect():
        ordered = sorted(values[row.nome_localidade])
        n = len(ordered)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_hours_within_five_percent(spark, sf_dir):
    from chuvisco.functions.labels import with_site_label
    from chuvisco.operators.sketches import approx_distinct_hours
    raw, sites = tables.hourly_raw(spark, sf_dir), tables.sites(spark, sf_dir)
    exact = with_site_label(raw.where(F.col("time").isNotNull()), sites).groupBy("nome_localidade").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("latitude", "longitude", "time").alias("exact")).collect()
    want = {r.nome_localidade: (r.rows, r.exact) for r in exact}
    for row in approx_distinct_hours(raw, sites).collect():
        rows, distinct = want[row.nome_localidade]
        assert row.rows == rows
        assert abs(row.distinct_hours - distinct) <= 0.05 * distinct


def _brute_clusters(points):
    parent = {i: i for i, _, _ in points}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a, b in points:
        for j, c, d in points:
            if a is not None and c is not None and abs(a - c) < 0.1 and abs(b - d) < 0.1:
                ri, rj = find(i), find(j)
                parent[max(ri, rj)] = min(ri, rj)
    groups: dict = {}
    for i, _, _ in points:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=120),
       st.sampled_from([0.01, 0.005, 0.0137]))
def test_box_clusters_match_brute_force(spark, cells, step):
    # Made-up catalogs: points on a fine grid, crowded enough to chain and repeat.
    from chuvisco.operators.clusters import site_box_clusters
    points = [(i + 1, -2.0 + a * step, -48.0 + b * step) for i, (a, b) in enumerate(cells)]
    points.append((len(points) + 1, None, None))
    sites = spark.createDataFrame(points, "site_id long, latitude double, longitude double")
    got = {r.site_id: (r.cluster_id, r.cluster_size) for r in site_box_clusters(sites).collect()}
    assert got == _brute_clusters(points)
