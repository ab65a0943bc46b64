"""Silver and gold built from the source tables, their projections and reports.

Each function reads its tables from ``source_dir`` and returns a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chuvisco.functions.labels import label_points
from chuvisco.operators import clean, history, quality, rollups, runs, sketches, trends
from chuvisco.schemas import SITE_KEY
from chuvisco.session import new_run_folder
from chuvisco.sources import tables

DAILY_KEY = SITE_KEY + ["data_medicao"]
MONTHLY_KEY = SITE_KEY + ["mes"]


def silver(spark: SparkSession, source_dir: str, latest_only: bool = False) -> DataFrame:
    """Silver over ``hourly_raw``; ``latest_only`` keeps only the latest load of each hour.

    By default every copy of an hour stays, so repeated loads count in gold;
    ``latest_only`` is for users who want each grid-point hour once.
    """
    bronze = tables.hourly_raw(spark, source_dir)
    if latest_only:
        bronze = history.latest_copies(bronze)
    return clean.silver_hourly(bronze, tables.sites(spark, source_dir))


def daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.gold_daily(silver(spark, source_dir))


def monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.with_trends(rollups.monthly_aggregates(daily(spark, source_dir)))


def _daily_columns(*columns: str):
    def build(spark: SparkSession, source_dir: str) -> DataFrame:
        return daily(spark, source_dir).select(*DAILY_KEY, *columns)
    return build


def _monthly_aggregates(*columns: str):
    def build(spark: SparkSession, source_dir: str) -> DataFrame:
        return rollups.monthly_aggregates(daily(spark, source_dir)).select(*MONTHLY_KEY, *columns)
    return build


def _monthly_columns(*columns: str):
    def build(spark: SparkSession, source_dir: str) -> DataFrame:
        return monthly(spark, source_dir).select(*MONTHLY_KEY, *columns)
    return build


daily_temperature = _daily_columns(
    "temperatura_media_c", "temperatura_max_c", "temperatura_min_c", "temperatura_sensacao_media_c")
daily_rain = _daily_columns("chuva_total_mm", "horas_com_chuva")
daily_humidity = _daily_columns("umidade_media_pct", "umidade_max_pct", "umidade_min_pct", "orvalho_medio_c")
daily_wind = _daily_columns("vento_velocidade_media_ms", "vento_rajada_max_ms")
daily_pressure = _daily_columns("pressao_media_mb")
daily_radiation = _daily_columns("radiacao_total_wm2", "radiacao_media_wm2")
daily_coverage = _daily_columns("horas_com_dados")

monthly_rain = _monthly_aggregates("chuva_total_mm", "chuva_media_diaria_mm", "dias_com_chuva")
monthly_temperature = _monthly_aggregates("temperatura_media_c", "temperatura_max_c", "temperatura_min_c")
monthly_humidity = _monthly_aggregates("umidade_media_pct")
monthly_wind = _monthly_aggregates("vento_medio_ms", "vento_rajada_max_ms")
monthly_radiation = _monthly_aggregates("radiacao_total_wm2")
monthly_coverage = _monthly_aggregates("dias_com_dados")
rain_rolling_3m = _monthly_columns("chuva_total_mm", "chuva_acum_3m_mm")
rain_rolling_6m = _monthly_columns("chuva_total_mm", "chuva_acum_6m_mm")
rain_rolling_12m = _monthly_columns("chuva_total_mm", "chuva_acum_12m_mm")
rain_delta = _monthly_columns("chuva_total_mm", "chuva_delta_mm")
rain_mean_12m = _monthly_columns("chuva_total_mm", "chuva_media_12m_mm")


def water_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_rain(spark, source_dir).select(
        *MONTHLY_KEY, "chuva_total_mm", trends.water_balance().alias("balanco_hidrico_mm"))


def water_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_rain(spark, source_dir).select(
        *MONTHLY_KEY, "chuva_total_mm", trends.water_status().alias("status_hidrico"))


rain_deviation_pct = _monthly_columns("chuva_total_mm", "chuva_media_12m_mm", "desvio_vs_media_12m_pct")
water_shortage_report = _monthly_columns(
    "chuva_total_mm", "chuva_media_12m_mm", "status_hidrico", "desvio_vs_media_12m_pct")


def daily_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_sorted(daily(spark, source_dir))


def monthly_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_sorted(monthly(spark, source_dir))


def site_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_points(tables.hourly_raw(spark, source_dir), tables.sites(spark, source_dir))


def drop_null_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.drop_null_time(tables.hourly_raw(spark, source_dir))


def typed_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.typed_measures(tables.hourly_raw(spark, source_dir))


def typed_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.typed_coordinates(tables.hourly_raw(spark, source_dir))


def time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.time_parts(tables.hourly_raw(spark, source_dir))


def month_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = clean.drop_null_time(tables.hourly_raw(spark, source_dir))
    return clean.month_bucket(rows.select(*clean.time_part_columns()))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_profile(tables.hourly_raw(spark, source_dir))


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview(tables.hourly_raw(spark, source_dir))


def not_null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six not-null rules, counted while each layer is built once from the one before."""
    found = []

    def watched(table: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
        seen, counted = quality.watch_nulls(table, rules)
        found.append((counted, rules))
        return seen

    bronze = watched(tables.hourly_raw(spark, source_dir), quality.BRONZE_RULES)
    silver_rows = watched(clean.silver_hourly(bronze, tables.sites(spark, source_dir)), quality.SILVER_RULES)
    folder = new_run_folder(spark, "not_null_checks")
    watched(rollups.gold_daily(silver_rows), quality.GOLD_DAILY_RULES).write.parquet(f"{folder}/daily")
    monthly_rows = trends.with_trends(rollups.monthly_aggregates(spark.read.parquet(f"{folder}/daily")))
    watched(monthly_rows, quality.GOLD_MONTHLY_RULES).write.parquet(f"{folder}/monthly")
    return quality.null_report(spark, found)


def bronze_dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.latest_copies(tables.hourly_raw(spark, source_dir))


def late_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.late_row_report(tables.hourly_raw(spark, source_dir))


def duplicate_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.duplicate_load_report(tables.hourly_raw(spark, source_dir))


def coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.coverage_gaps(tables.hourly_raw(spark, source_dir))


def rain_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.rain_episodes(tables.hourly_raw(spark, source_dir))


def dry_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.dry_spells(daily(spark, source_dir))


def drought_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.drought_runs(monthly(spark, source_dir))


def approx_rain_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_rain_quantiles(daily(spark, source_dir))


def approx_distinct_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_hours(tables.hourly_raw(spark, source_dir),
                                          tables.sites(spark, source_dir))


def site_box_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from chuvisco.operators.clusters import site_box_clusters as clusters
    from chuvisco.session import work_root
    work_root(spark)
    return clusters(tables.sites(spark, source_dir))


def label_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.label_collisions(tables.sites(spark, source_dir))
