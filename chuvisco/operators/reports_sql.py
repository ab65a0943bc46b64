"""DuckDB SQL stating what the bronze reports and run queries compute, for tests."""

from chuvisco.operators.reference_sql import (
    GOLD_DAILY_SQL,
    GOLD_MONTHLY_SQL,
    SILVER_HOURLY_SQL,
    _dec,
)
from chuvisco.schemas import BRONZE_SCHEMA, SILVER_COORDINATES, SILVER_MEASURES, VARIABLES

_TS = "strptime(time, '%Y-%m-%dT%H:%M')"

SITE_LABEL_SQL = """
SELECT p.latitude, p.longitude,
       coalesce(min_by(s.label, s.site_id), 'Desconhecido') AS nome_localidade
FROM (SELECT DISTINCT latitude, longitude FROM hourly_raw) p
LEFT JOIN sites s
  ON abs(p.latitude - s.latitude) < 0.05 AND abs(p.longitude - s.longitude) < 0.05
GROUP BY p.latitude, p.longitude
"""

DROP_NULL_TIME_SQL = "SELECT * FROM hourly_raw WHERE time IS NOT NULL"

TYPED_MEASURES_SQL = "SELECT " + ", ".join(
    f"{_dec(src, p, s)} AS {dst}" for src, dst, p, s in SILVER_MEASURES
) + " FROM hourly_raw WHERE time IS NOT NULL"

TYPED_COORDINATES_SQL = "SELECT _loaded_at, _source, " + ", ".join(
    f"{_dec(src, p, s)} AS {dst}" for src, dst, p, s in SILVER_COORDINATES
) + ", timezone AS fuso_horario FROM hourly_raw WHERE time IS NOT NULL"

TIME_PARTS_SQL = f"""
SELECT time, {_TS} AS medido_em, CAST({_TS} AS DATE) AS data_medicao,
  CAST(hour({_TS}) AS INTEGER) AS hora
FROM (SELECT DISTINCT time FROM hourly_raw WHERE time IS NOT NULL) t
"""

MONTH_BUCKET_SQL = f"""
SELECT DISTINCT CAST({_TS} AS DATE) AS data_medicao,
  CAST(date_trunc('month', CAST({_TS} AS DATE)) AS DATE) AS mes
FROM hourly_raw WHERE time IS NOT NULL
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null, count(*) AS rows FROM hourly_raw"
    for i, f in enumerate(BRONZE_SCHEMA.fields)
)

_REST = [f.name for f in BRONZE_SCHEMA.fields if f.name not in ("time", "latitude", "longitude", "_loaded_at")]
PREVIEW_SQL = (
    "SELECT * FROM hourly_raw ORDER BY time ASC NULLS LAST, latitude ASC NULLS FIRST, "
    "longitude ASC NULLS FIRST, _loaded_at ASC NULLS FIRST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _REST) + " LIMIT 5"
)

NOT_NULL_CHECKS_SQL = f"""
WITH s AS ({SILVER_HOURLY_SQL}), d AS ({GOLD_DAILY_SQL}), m AS ({GOLD_MONTHLY_SQL}),
r AS (
  SELECT 'bronze' AS table_name, '_loaded_at' AS column_name,
         count(*) FILTER (WHERE _loaded_at IS NULL) AS failures FROM hourly_raw
  UNION ALL SELECT 'bronze', 'time', count(*) FILTER (WHERE time IS NULL) FROM hourly_raw
  UNION ALL SELECT 'silver', 'medido_em', count(*) FILTER (WHERE medido_em IS NULL) FROM s
  UNION ALL SELECT 'silver', 'data_medicao', count(*) FILTER (WHERE data_medicao IS NULL) FROM s
  UNION ALL SELECT 'gold_daily', 'data_medicao', count(*) FILTER (WHERE data_medicao IS NULL) FROM d
  UNION ALL SELECT 'gold_monthly', 'mes', count(*) FILTER (WHERE mes IS NULL) FROM m)
SELECT table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

_ORDER_REST = ", ".join(
    f"{f.name} DESC NULLS LAST" for f in BRONZE_SCHEMA.fields
    if f.name not in ("time", "latitude", "longitude", "_loaded_at"))

BRONZE_DEDUP_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, time
                               ORDER BY _loaded_at DESC NULLS LAST, {_ORDER_REST}) AS rn
  FROM hourly_raw WHERE time IS NOT NULL) q
WHERE rn = 1
"""

LATE_ROW_REPORT_SQL = f"""
SELECT latitude, longitude, data_medicao, first_loaded_at, last_loaded_at, loads, rows,
  CAST(date_diff('day', data_medicao, CAST(timezone('UTC', last_loaded_at) AS DATE)) AS INTEGER) AS lag_days
FROM (
  SELECT latitude, longitude, CAST({_TS} AS DATE) AS data_medicao,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
    CAST(count(DISTINCT _loaded_at) AS BIGINT) AS loads, CAST(count(*) AS BIGINT) AS rows
  FROM hourly_raw WHERE time IS NOT NULL GROUP BY ALL) q
"""

_DIFFERS = " OR ".join(
    f"(count(DISTINCT {v}) > 1 OR (count({v}) > 0 AND count({v}) < count(*)))" for v in VARIABLES)

DUPLICATE_LOAD_REPORT_SQL = f"""
SELECT latitude, longitude, time, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT _loaded_at) AS BIGINT) AS loads, ({_DIFFERS}) AS values_differ
FROM hourly_raw WHERE time IS NOT NULL
GROUP BY latitude, longitude, time HAVING count(*) >= 2
"""

COVERAGE_GAPS_SQL = f"""
WITH h AS (
  SELECT latitude, longitude, CAST({_TS} AS DATE) AS d, count(DISTINCT hour({_TS})) AS n
  FROM hourly_raw WHERE time IS NOT NULL GROUP BY ALL),
s AS (SELECT latitude, longitude, min(d) AS lo, max(d) AS hi FROM h GROUP BY ALL),
c AS (SELECT latitude, longitude, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM s)
SELECT c.latitude, c.longitude, c.d AS data_medicao, CAST(coalesce(h.n, 0) AS INTEGER) AS hours_present,
  CAST(24 - coalesce(h.n, 0) AS INTEGER) AS missing_hours
FROM c LEFT JOIN h USING (latitude, longitude, d)
WHERE coalesce(h.n, 0) < 24
"""

RAIN_EPISODES_SQL = f"""
WITH w AS (
  SELECT latitude, longitude, {_TS} AS ts, {_dec('precipitation', 8, 2)} AS rain
  FROM ({BRONZE_DEDUP_LATEST_SQL}) l),
p AS (
  SELECT *, date_diff('day', DATE '1970-01-01', CAST(ts AS DATE)) * 24 + hour(ts) AS pos
  FROM w WHERE rain > 0),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY latitude, longitude ORDER BY pos) AS run FROM p)
SELECT latitude, longitude, min(ts) AS episode_start, max(ts) AS episode_end,
  CAST(count(*) AS INTEGER) AS hours, CAST(sum(rain) AS DECIMAL(12,2)) AS rain_mm
FROM g GROUP BY latitude, longitude, run
"""

_KEY = "nome_localidade, latitude, longitude, elevacao_m, fuso_horario"

DRY_SPELLS_SQL = f"""
WITH d AS (SELECT {_KEY}, data_medicao FROM ({GOLD_DAILY_SQL}) g WHERE chuva_total_mm = 0),
g AS (SELECT *, date_diff('day', DATE '1970-01-01', data_medicao)
        - row_number() OVER (PARTITION BY {_KEY} ORDER BY data_medicao) AS run FROM d)
SELECT {_KEY}, min(data_medicao) AS spell_start, max(data_medicao) AS spell_end,
  CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY {_KEY}, run
"""

DROUGHT_RUNS_SQL = f"""
WITH m AS (SELECT {_KEY}, mes, chuva_total_mm FROM ({GOLD_MONTHLY_SQL}) g WHERE status_hidrico = 'CRÍTICO'),
g AS (SELECT *, year(mes) * 12 + month(mes)
        - row_number() OVER (PARTITION BY {_KEY} ORDER BY mes) AS run FROM m)
SELECT {_KEY}, min(mes) AS run_start, max(mes) AS run_end, CAST(count(*) AS INTEGER) AS months,
  CAST(round(sum(chuva_total_mm), 1) AS DECIMAL(14,1)) AS rain_mm
FROM g GROUP BY {_KEY}, run
"""

SITE_BOX_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT a.site_id AS a, b.site_id AS b FROM sites a JOIN sites b
    ON abs(a.latitude - b.latitude) < 0.1 AND abs(a.longitude - b.longitude) < 0.1),
reach(site_id, other) AS (
  SELECT site_id, site_id FROM sites
  UNION
  SELECT r.site_id, e.b FROM reach r JOIN e ON e.a = r.other)
SELECT site_id, min(other) AS cluster_id, CAST(count(*) AS BIGINT) AS cluster_size FROM reach GROUP BY site_id
"""

QUALITY_GATE_SQL = f"""
WITH s AS ({SILVER_HOURLY_SQL}), d AS ({GOLD_DAILY_SQL}), m AS ({GOLD_MONTHLY_SQL}),
f AS (
  SELECT (SELECT count(*) FILTER (WHERE medido_em IS NULL) + count(*) FILTER (WHERE data_medicao IS NULL) FROM s)
           AS silver,
         (SELECT count(*) FILTER (WHERE data_medicao IS NULL) FROM d)
         + (SELECT count(*) FILTER (WHERE mes IS NULL) FROM m) AS gold)
SELECT 'bronze' AS layer, false AS checked, CAST(NULL AS BIGINT) AS failures, 'not run' AS outcome
UNION ALL SELECT 'silver', true, CAST(silver AS BIGINT), CASE WHEN silver = 0 THEN 'passed' ELSE 'failed' END FROM f
UNION ALL SELECT 'gold', silver = 0, CASE WHEN silver = 0 THEN CAST(gold AS BIGINT) END,
  CASE WHEN silver > 0 THEN 'not run' WHEN gold = 0 THEN 'passed' ELSE 'failed' END FROM f
"""
