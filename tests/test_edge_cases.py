"""Hand-computed cases for the rules that obvious translations get wrong."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chuvisco.functions.decimals import exact_mean
from chuvisco.functions.text import plain_number
from chuvisco.operators import clean, manifest, rollups, trends
from chuvisco.schemas import BRONZE_SCHEMA, SITE_KEY

# A small made-up catalog for the tests.
SITES = [(1, "vila_aurora", "Vila Áurea", -7.60, -40.63, 10.0, "America/Belem"),
         (2, "serra_clara", "Serra Clara", -6.10, -38.40, 20.0, "America/Belem"),
         (3, "porto_feliz", "Porto Félix", -9.25, -41.05, 30.0, "America/Belem")]
SITES_DDL = ("site_id long, nome string, label string, latitude double, longitude double, "
             "elevation_m double, timezone string")


def bronze(spark, rows):
    """Made-up bronze rows: (time, temperature_2m, precipitation, latitude, longitude)."""
    full = []
    for time, temp, rain, lat, lon in rows:
        values = {"time": time, "temperature_2m": temp, "precipitation": rain, "latitude": lat,
                  "longitude": lon, "elevation": 10.0, "timezone": "America/Belem",
                  "_loaded_at": dt.datetime(2024, 1, 2, 9, 0), "_source": "wx_vila_aurora"}
        full.append(tuple(values.get(f.name) for f in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame(SITES, SITES_DDL)


ONE_DAY = [("2024-01-01T00:00", 25.0, 0.004, -7.60, -40.63),
           ("2024-01-01T01:00", 25.1, 1.005, -7.60, -40.63),
           ("2024-01-01T23:00", None, None, -7.60, -40.63),
           (None, 99.0, 99.0, -7.60, -40.63)]


@pytest.mark.parametrize("copies,rain,wet,hours", [(1, "1.01", 1, 3), (2, "2.02", 2, 6)])
def test_one_day_counts_duplicates(spark, sites, copies, rain, wet, hours):
    daily = rollups.gold_daily(clean.silver_hourly(bronze(spark, ONE_DAY * copies), sites)).collect()
    assert len(daily) == 1
    row = daily[0]
    assert row.nome_localidade == "Vila Áurea"
    assert row.temperatura_media_c == Decimal("25.1")
    assert row.chuva_total_mm == Decimal(rain)
    assert (row.horas_com_chuva, row.horas_com_dados) == (wet, hours)


def test_months_with_a_gap(spark):
    rains = [("2024-01-01", "79.9"), ("2024-02-01", "80.0"), ("2024-03-01", "120.0"),
             ("2024-05-01", None), ("2024-06-01", "0.0")]
    monthly = spark.createDataFrame(
        [("Moju", Decimal("-1.88"), Decimal("-41.25"), Decimal("40.0"), "America/Belem",
          dt.date.fromisoformat(m), None if r is None else Decimal(r)) for m, r in rains],
        "nome_localidade string, latitude decimal(10,6), longitude decimal(10,6), elevacao_m decimal(8,1), "
        "fuso_horario string, mes date, chuva_total_mm decimal(12,1)")
    staged = monthly.select(
        "mes", trends.rolling_sum(3).alias("acum_3m"), trends.rain_delta().alias("delta"),
        trends.water_balance().alias("balanco"), trends.rolling_mean(12).alias("media"),
        trends.water_status().alias("status"), "chuva_total_mm")
    rows = staged.select("*", trends.deviation_pct(F.col("chuva_total_mm"), F.col("media")).alias("desvio")
                         ).orderBy("mes").collect()

    def d(x):
        return None if x is None else Decimal(x)

    assert [(r.acum_3m, r.delta, r.balanco, r.media, r.status, r.desvio) for r in rows] == [
        (d("79.9"), None, d("-40.1"), d("79.9"), "CRÍTICO", d("0.0")),
        (d("159.9"), d("0.1"), d("-40.0"), d("80.0"), "ATENÇÃO", d("0.0")),
        (d("279.9"), d("40.0"), d("0.0"), d("93.3"), "NORMAL", d("28.6")),
        (d("200.0"), None, None, d("93.3"), "NORMAL", None),
        (d("120.0"), None, d("-120.0"), d("70.0"), "CRÍTICO", d("-100.0")),
    ]


def test_monthly_mean_is_mean_of_daily_means(spark, sites):
    rows = [("2024-01-01T0%d:00" % h, 20.0, 0.0, -7.60, -40.63) for h in range(3)]
    rows.append(("2024-01-02T00:00", 30.0, 0.0, -7.60, -40.63))
    daily = rollups.gold_daily(clean.silver_hourly(bronze(spark, rows), sites))
    monthly = rollups.monthly_aggregates(daily).collect()
    assert monthly[0].temperatura_media_c == Decimal("25.0")


def test_box_edges_use_raw_doubles(spark, sites):
    rows = [("2024-01-01T00:00", 25.0, 0.0, lat, -40.63) for lat in (-7.55, -7.65)]
    labels = {r.latitude: r.nome_localidade for r in
              clean.silver_hourly(bronze(spark, rows), sites).select(
                  F.col("latitude").cast("double").alias("latitude"), "nome_localidade").collect()}
    assert labels == {-7.55: "Vila Áurea", -7.65: "Desconhecido"}
    null_point = spark.createDataFrame([(None, None)], "latitude double, longitude double")
    from chuvisco.functions.labels import label_points, with_site_label
    assert label_points(null_point, sites).first().nome_localidade == "Desconhecido"
    both = spark.createDataFrame([(-7.55, -40.63), (-7.65, -40.63), (None, -40.63)],
                                 "latitude double, longitude double")
    assert [r.nome_localidade for r in with_site_label(both, sites).orderBy(
        F.col("latitude").desc_nulls_last()).collect()] == ["Vila Áurea", "Desconhecido", "Desconhecido"]


def test_cast_rounds_half_away_and_overflow_fails(spark, sites):
    typed = clean.typed_measures(bronze(spark, [("2024-01-01T00:00", -0.25, 1.005, -7.60, -40.63)])).first()
    assert typed.temperatura_c == Decimal("-0.3") and typed.chuva_mm == Decimal("1.01")
    with pytest.raises(PySparkException):
        clean.typed_measures(bronze(spark, [("2024-01-01T00:00", 100000.0, 0.0, -7.60, -40.63)])).collect()
    for value in (float("inf"), float("-inf"), float("nan")):
        with pytest.raises(PySparkException, match="cannot convert"):
            clean.silver_hourly(bronze(spark, [("2024-01-01T00:00", 1.0, value, -7.60, -40.63)]), sites).collect()
    with pytest.raises(PySparkException):
        clean.silver_hourly(bronze(spark, [("not a time", 1.0, 0.0, -7.60, -40.63)]), sites).collect()


def test_time_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = clean.time_parts(bronze(spark, [("2024-01-01T23:00", 1.0, 0.0, 0.0, 0.0)])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    assert (row.data_medicao, row.hora) == (dt.date(2024, 1, 1), 23)


def test_exact_mean_beyond_avg_precision(spark):
    # 10,001 values of 0.1 and one of 0.05 below a rounding edge: avg() would round twice.
    values = [Decimal("0.1")] * 5000 + [Decimal("0.0")] * 5001
    df = spark.createDataFrame([(v,) for v in values], "x decimal(6,1)")
    exact = df.agg(exact_mean(F.col("x"), 1, 1).alias("m")).first().m
    assert exact == Decimal("0.0")


def test_chunks_drift_and_reversed_ranges(spark):
    requests = spark.createDataFrame(
        [(1, "backfill", dt.date(2024, 5, 1), dt.date(2024, 1, 31), dt.date(2024, 4, 15), None),
         (2, "backfill", dt.date(2024, 5, 1), dt.date(2024, 4, 15), dt.date(2024, 1, 31), None),
         (3, "daily", dt.date(2024, 5, 1), None, None, None)],
        "request_id long, mode string, run_date date, start_date date, end_date date, site_names string")
    chunks = [(r.request_id, r.chunk_no, r.chunk_start.isoformat(), r.chunk_end.isoformat())
              for r in manifest.month_chunks(requests).orderBy("request_id", "chunk_no").collect()]
    assert chunks == [(1, 1, "2024-01-31", "2024-02-28"), (1, 2, "2024-02-29", "2024-03-28"),
                      (1, 3, "2024-03-29", "2024-04-15")]


def test_default_backfill_range_clamps_leap_day(spark):
    requests = spark.createDataFrame([(1, "backfill", dt.date(2024, 3, 1), None, None, None)],
                                     "request_id long, mode string, run_date date, start_date date, "
                                     "end_date date, site_names string")
    r = manifest.request_ranges(requests).first()
    assert (r.range_start, r.range_end) == (dt.date(2022, 2, 28), dt.date(2024, 2, 29))


def test_site_lists(spark, sites):
    requests = spark.createDataFrame([(1, "backfill", dt.date(2024, 5, 1), None, None, " serra_clara, porto_feliz,serra_clara,xyz,")],
                                     "request_id long, mode string, run_date date, start_date date, "
                                     "end_date date, site_names string")
    assert sorted(r.nome for r in manifest.site_select(requests, sites).collect()) == ["porto_feliz", "serra_clara"]
    assert sorted(r.name for r in manifest.site_unknown(requests, sites).collect()) == ["", "xyz"]


def test_plain_coordinates(spark):
    df = spark.createDataFrame([(-7.61,), (-48.6,), (-48.0,), (0.125,)], "x double")
    assert [r.t for r in df.select(plain_number(F.col("x")).alias("t")).collect()] == [
        "-7.61", "-48.6", "-48", "0.125"]


def test_shared_label_shares_one_sequence(spark):
    monthly = spark.createDataFrame(
        [("Desconhecido", Decimal(lat), Decimal("0"), None, None, dt.date(2024, 1, 1), Decimal("10.0"))
         for lat in ("1", "2")],
        "nome_localidade string, latitude decimal(10,6), longitude decimal(10,6), elevacao_m decimal(8,1), "
        "fuso_horario string, mes date, chuva_total_mm decimal(12,1)")
    rows = monthly.select(*SITE_KEY, trends.rolling_sum(3).alias("acc")).orderBy("latitude").collect()
    assert [r.acc for r in rows] == [Decimal("10.0"), Decimal("20.0")]


def test_trends_do_not_depend_on_blocks(spark, sf_dir):
    from chuvisco.plans import layers
    from compare import spark_rows
    monthly = rollups.monthly_aggregates(layers.daily(spark, sf_dir)).cache()
    whole = monthly.select(*SITE_KEY, "mes", trends.rolling_sum(12).alias("chuva_acum_12m_mm"),
                           trends.rain_delta().alias("chuva_delta_mm"))
    for block_rows in (11, 13, trends.BLOCK_ROWS):
        assert Counter(spark_rows(trends.with_trends(monthly, block_rows).select(*whole.columns))) == Counter(
            spark_rows(whole))
    monthly.unpersist()


def test_monthly_humidity_reads_no_other_measure(spark, sf_dir):
    from chuvisco.plans import layers
    plan = layers.monthly_humidity(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "relativehumidity_2m" in plan
    assert not any(other in plan for other in ("precipitation", "temperature_2m", "windspeed_10m", "pressure_msl"))


def test_new_files_show_in_the_same_session(spark, sites, tmp_path):
    from chuvisco.plans import layers
    sites.write.parquet(str(tmp_path / "sites.parquet"))
    hours = str(tmp_path / "hourly_raw.parquet")
    bronze(spark, [("2024-01-01T00:00", 25.0, 0.0, -7.60, -40.63)]).write.parquet(hours)
    assert layers.monthly(spark, str(tmp_path)).count() == 1
    bronze(spark, [("2024-02-01T00:00", 25.0, 0.0, -7.60, -40.63)]).write.mode("append").parquet(hours)
    months = layers.monthly(spark, str(tmp_path)).collect()
    assert len(months) == 2 and len({r.nome_localidade for r in months}) == 1
