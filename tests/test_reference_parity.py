"""Each query equals its DuckDB reference SQL, as a multiset of rows, on sf0.01."""

from __future__ import annotations

import pytest

from chuvisco.operators import audits_sql, ingest, manifest_sql, quality, reference_sql, reports_sql
from chuvisco.plans import audits, layers, payloads, requests, runs
from chuvisco.sources import payloads_sql
from compare import duckdb_connection, duckdb_rows, multiset_diff, spark_rows

_KEY = ["nome_localidade", "latitude", "longitude", "elevacao_m", "fuso_horario"]

CASES = {
    "silver_hourly": (layers.silver, reference_sql.SILVER_HOURLY_SQL),
    "gold_daily": (layers.daily, reference_sql.GOLD_DAILY_SQL),
    "gold_monthly": (layers.monthly, reference_sql.GOLD_MONTHLY_SQL),
    "site_label": (layers.site_label, reports_sql.SITE_LABEL_SQL),
    "drop_null_time": (layers.drop_null_time, reports_sql.DROP_NULL_TIME_SQL),
    "typed_measures": (layers.typed_measures, reports_sql.TYPED_MEASURES_SQL),
    "typed_coordinates": (layers.typed_coordinates, reports_sql.TYPED_COORDINATES_SQL),
    "time_parts": (layers.time_parts, reports_sql.TIME_PARTS_SQL),
    "month_bucket": (layers.month_bucket, reports_sql.MONTH_BUCKET_SQL),
    "column_profile": (layers.column_profile, reports_sql.COLUMN_PROFILE_SQL),
    "preview": (layers.preview, reports_sql.PREVIEW_SQL),
    "not_null_checks": (layers.not_null_checks, reports_sql.NOT_NULL_CHECKS_SQL),
    "bronze_dedup_latest": (layers.bronze_dedup_latest, reports_sql.BRONZE_DEDUP_LATEST_SQL),
    "late_row_report": (layers.late_row_report, reports_sql.LATE_ROW_REPORT_SQL),
    "duplicate_load_report": (layers.duplicate_load_report, reports_sql.DUPLICATE_LOAD_REPORT_SQL),
    "coverage_gaps": (layers.coverage_gaps, reports_sql.COVERAGE_GAPS_SQL),
    "rain_episodes": (layers.rain_episodes, reports_sql.RAIN_EPISODES_SQL),
    "dry_spells": (layers.dry_spells, reports_sql.DRY_SPELLS_SQL),
    "drought_runs": (layers.drought_runs, reports_sql.DROUGHT_RUNS_SQL),
    "request_ranges": (requests.request_ranges, manifest_sql.REQUEST_RANGES_SQL),
    "month_chunks": (requests.month_chunks, manifest_sql.MONTH_CHUNKS_SQL),
    "site_select": (requests.site_select, manifest_sql.SITE_SELECT_SQL),
    "site_unknown": (requests.site_unknown, manifest_sql.SITE_UNKNOWN_SQL),
    "request_grid": (requests.request_grid, manifest_sql.REQUEST_GRID_SQL),
    "request_urls": (requests.request_urls, manifest_sql.REQUEST_URLS_SQL),
    "point_drift_report": (audits.point_drift_report, audits_sql.POINT_DRIFT_SQL),
    "nearest_site_report": (audits.nearest_site_report, audits_sql.NEAREST_SITE_SQL),
    "gap_backfill": (audits.gap_backfill, audits_sql.GAP_CHUNKS_SQL),
    "drought_status_corrections": (audits.drought_status_corrections, audits_sql.STATUS_CORRECTIONS_SQL),
    "answer_reconciliation": (audits.answer_reconciliation, audits_sql.ANSWER_RECONCILIATION_SQL),
    "site_hours_filled": (audits.site_hours_filled, audits_sql.SITE_HOURS_FILLED_SQL),
    "soil_water_reserve": (audits.soil_water_reserve, audits_sql.SOIL_WATER_RESERVE_SQL),
    "rain_map": (audits.rain_map, audits_sql.RAIN_MAP_SQL),
    "label_collisions": (layers.label_collisions, quality.LABEL_COLLISIONS_SQL),
    "retry_report": (payloads.retry_report, ingest.RETRY_REPORT_SQL),
    "fetch_outcomes": (payloads.fetch_outcomes, payloads_sql.FETCH_OUTCOMES_SQL),
    "hourly_unnest": (payloads.hourly_unnest, payloads_sql.HOURLY_UNNEST_SQL),
    "payload_metadata": (payloads.payload_metadata, payloads_sql.PAYLOAD_METADATA_SQL),
    "union_sites": (payloads.union_sites, payloads_sql.UNION_SITES_SQL),
    "lineage_stamp": (payloads.lineage_stamp, payloads_sql.LINEAGE_STAMP_SQL),
    "raw_json_scan": (payloads.raw_json_scan, payloads_sql.RAW_JSON_SCAN_SQL),
    "payload_schema_drift": (payloads.payload_schema_drift, payloads_sql.PAYLOAD_SCHEMA_DRIFT_SQL),
    "daily_ingest": (runs.daily_ingest, payloads_sql.DAILY_INGEST_SQL),
    "backfill": (runs.backfill, payloads_sql.backfill_sql(manifest_sql.REQUEST_GRID_SQL)),
    "raw_json_land": (runs.raw_json_land, payloads_sql.RAW_JSON_LAND_SQL),
    "quality_gate": (runs.quality_gate, reports_sql.QUALITY_GATE_SQL),
    "site_box_clusters": (layers.site_box_clusters, reports_sql.SITE_BOX_CLUSTERS_SQL),
}


@pytest.fixture(scope="module")
def con(sf_dir):
    return duckdb_connection(sf_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, con, name):
    build, sql = CASES[name]
    df = build(spark, sf_dir)
    ours = spark_rows(df)
    theirs = duckdb_rows(con, sql, df.columns)
    only_ours, only_theirs = multiset_diff(ours, theirs)
    assert not only_ours and not only_theirs, (only_ours, only_theirs)
    assert len(ours) == len(theirs)


def test_projections_follow_gold(spark, sf_dir, con):
    df = layers.rain_deviation_pct(spark, sf_dir)
    sql = reference_sql.select_from(reference_sql.GOLD_MONTHLY_SQL, df.columns)
    assert sorted(spark_rows(df), key=repr) == sorted(duckdb_rows(con, sql, df.columns), key=repr)
