"""DuckDB statements of the audit reports."""

from __future__ import annotations

from chuvisco.operators.reference_sql import GOLD_MONTHLY_SQL
from chuvisco.schemas import VARIABLES
from chuvisco.sources.payloads_sql import HOURLY_UNNEST_SQL, PAYLOAD_METADATA_SQL

_ALL_BRONZE = "(SELECT * FROM hourly_raw UNION ALL BY NAME SELECT * FROM hourly_regrid)"

POINT_DRIFT_SQL = f"""
WITH r AS (
  SELECT _source, CAST(CAST(latitude AS VARCHAR) AS DECIMAL(10,6)) AS latitude,
    CAST(CAST(longitude AS VARCHAR) AS DECIMAL(10,6)) AS longitude,
    CAST(CAST(elevation AS VARCHAR) AS DECIMAL(8,1)) AS elevacao_m, _loaded_at
  FROM {_ALL_BRONZE} b WHERE time IS NOT NULL AND _source <> 'wx'),
p AS (
  SELECT _source, latitude, longitude, elevacao_m, min(_loaded_at) AS first_loaded_at,
    max(_loaded_at) AS last_loaded_at, count(DISTINCT _loaded_at) AS loads, count(*) AS rows
  FROM r GROUP BY ALL)
SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY _source) > 1
"""

NEAREST_SITE_SQL = f"""
WITH d AS (
  SELECT p.latitude, p.longitude, s.site_id, s.nome,
    greatest(abs(p.latitude - s.latitude), abs(p.longitude - s.longitude)) AS distance_deg
  FROM (SELECT DISTINCT latitude, longitude FROM {_ALL_BRONZE} b) p, sites s)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_deg, site_id) = 1
  AND distance_deg >= 0.05
"""

GAP_CHUNKS_SQL = f"""
WITH RECURSIVE held AS (
  SELECT s.site_id, CAST(CAST(h.time AS TIMESTAMP) AS DATE) AS day, count(DISTINCT hour(CAST(h.time AS TIMESTAMP))) AS n
  FROM hourly_raw h JOIN sites s ON h._source IN ('wx_' || s.nome, 'wx_' || s.nome || '_backfill')
  WHERE h.time IS NOT NULL AND coalesce({", ".join(VARIABLES)}) IS NOT NULL GROUP BY ALL),
days AS (
  SELECT s.site_id, CAST(d AS DATE) AS day
  FROM sites s, (SELECT unnest(generate_series(DATE '2022-12-31', DATE '2024-12-31', INTERVAL 1 DAY)) AS d)),
gaps AS (
  SELECT site_id, day, 24 - coalesce(n, 0) AS missing,
    day - CAST(row_number() OVER (PARTITION BY site_id ORDER BY day) AS INTEGER) AS run
  FROM days LEFT JOIN held USING (site_id, day) WHERE coalesce(n, 0) < 24),
runs AS (SELECT site_id, min(day) AS first, max(day) AS last FROM gaps GROUP BY site_id, run),
chunks AS (
  SELECT site_id, first AS chunk_start, last FROM runs
  UNION ALL
  SELECT site_id, CAST(chunk_start + INTERVAL 1 MONTH AS DATE), last FROM chunks
  WHERE chunk_start + INTERVAL 1 MONTH <= last),
ends AS (SELECT site_id, chunk_start, least(CAST(chunk_start + INTERVAL 1 MONTH AS DATE) - 1, last) AS chunk_end FROM chunks)
SELECT e.site_id, e.chunk_start, e.chunk_end, CAST(sum(g.missing) AS BIGINT) AS missing_hours
FROM ends e JOIN gaps g ON g.site_id = e.site_id AND g.day BETWEEN e.chunk_start AND e.chunk_end GROUP BY ALL
"""

STATUS_CORRECTIONS_SQL = f"""
WITH latest AS (
  SELECT latitude, longitude, time, arg_max(precipitation, (_loaded_at, precipitation)) AS rain
  FROM hourly_raw WHERE time IS NOT NULL AND precipitation IS NOT NULL GROUP BY ALL),
rain AS (
  SELECT CAST(CAST(latitude AS VARCHAR) AS DECIMAL(10,6)) AS latitude,
    CAST(CAST(longitude AS VARCHAR) AS DECIMAL(10,6)) AS longitude,
    CAST(date_trunc('month', CAST(time AS TIMESTAMP)) AS DATE) AS mes,
    CAST(round(sum(CAST(CAST(rain AS VARCHAR) AS DECIMAL(8,2))), 1) AS DECIMAL(12,1)) AS chuva_corrigida_mm
  FROM latest GROUP BY ALL),
c AS (
  SELECT m.*, r.chuva_corrigida_mm, CASE WHEN r.chuva_corrigida_mm < 80 THEN 'CRÍTICO'
    WHEN r.chuva_corrigida_mm < 120 THEN 'ATENÇÃO' ELSE 'NORMAL' END AS status_corrigido
  FROM ({GOLD_MONTHLY_SQL}) m LEFT JOIN rain r USING (latitude, longitude, mes))
SELECT nome_localidade, latitude, longitude, elevacao_m, fuso_horario, mes, chuva_total_mm, status_hidrico,
  chuva_corrigida_mm, status_corrigido
FROM c WHERE status_corrigido <> status_hidrico
"""

_ALIKE = " AND ".join(f"b.{v} IS NOT DISTINCT FROM u.{v}" for v in VARIABLES)

ANSWER_RECONCILIATION_SQL = f"""
WITH a AS (
  SELECT u.response_id, u.pos, u.time, count(b.time) AS copies, count(b.time) FILTER ({_ALIKE}) AS alike
  FROM ({HOURLY_UNNEST_SQL}) u JOIN ({PAYLOAD_METADATA_SQL}) m USING (response_id, pos)
  LEFT JOIN {_ALL_BRONZE} b ON b.latitude = m.latitude AND b.longitude = m.longitude AND b.time = u.time
  GROUP BY ALL)
SELECT response_id, r.site_id, count(a.time) AS hours, count(a.time) FILTER (alike > 0) AS hours_equal,
  count(a.time) FILTER (copies > 0 AND alike = 0) AS hours_different, count(a.time) FILTER (copies = 0) AS hours_lost
FROM a JOIN api_responses r USING (response_id) GROUP BY ALL
"""

SOIL_WATER_RESERVE_SQL = f"""
WITH RECURSIVE m AS (
  SELECT nome_localidade, latitude, longitude, elevacao_m, fuso_horario, mes, chuva_total_mm,
    dense_rank() OVER (ORDER BY nome_localidade, latitude, longitude, elevacao_m, fuso_horario) AS site
  FROM ({GOLD_MONTHLY_SQL}) g WHERE chuva_total_mm IS NOT NULL),
w AS (
  SELECT site, mes, mes AS run, CAST(200 + chuva_total_mm - 120 AS DECIMAL(14,1)) AS water
  FROM m WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.site = m.site AND p.mes = m.mes - INTERVAL 1 MONTH)
  UNION ALL
  SELECT m.site, m.mes, w.run, CAST(least(greatest(w.water, 0), 200) + m.chuva_total_mm - 120 AS DECIMAL(14,1))
  FROM w JOIN m ON m.site = w.site AND m.mes = w.mes + INTERVAL 1 MONTH)
SELECT m.* EXCLUDE (site), least(greatest(water, 0), 200) AS reserva_mm, greatest(-water, 0) AS deficit_mm,
  greatest(water - 200, 0) AS excedente_mm, sum(greatest(-water, 0)) OVER (
    PARTITION BY site, run ORDER BY mes ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS deficit_12m_mm
FROM m JOIN w USING (site, mes)
"""

_OWN = ", ".join(f"arg_max({v}, (_loaded_at, {v})) FILTER ({v} IS NOT NULL) AS {v}" for v in VARIABLES)
_GIVEN = ", ".join(f"d.{v}" for v in VARIABLES)

SITE_HOURS_FILLED_SQL = f"""
WITH own AS (
  SELECT s.site_id, date_trunc('hour', CAST(b.time AS TIMESTAMP)) AS medido_em, {_OWN}
  FROM {_ALL_BRONZE} b JOIN sites s ON b._source IN ('wx_' || s.nome, 'wx_' || s.nome || '_backfill')
  WHERE b.time IS NOT NULL AND coalesce({", ".join(VARIABLES)}) IS NOT NULL GROUP BY ALL),
hours AS (
  SELECT site_id, unnest(generate_series(min(medido_em), max(medido_em), INTERVAL 1 HOUR)) AS medido_em
  FROM own GROUP BY site_id),
near AS (
  SELECT a.site_id, b.site_id AS other, greatest(abs(a.latitude - b.latitude), abs(a.longitude - b.longitude)) AS d
  FROM sites a, sites b WHERE d < 1.0),
giver AS (
  SELECT h.site_id, h.medido_em, arg_min(n.other, (n.d, n.other)) AS other
  FROM hours h ANTI JOIN own o USING (site_id, medido_em) JOIN near n USING (site_id)
  JOIN own x ON x.site_id = n.other AND x.medido_em = h.medido_em GROUP BY ALL)
SELECT h.site_id, h.medido_em, {_GIVEN}, d.site_id AS source_site_id
FROM hours h LEFT JOIN giver g USING (site_id, medido_em)
LEFT JOIN own d ON d.site_id = coalesce(g.other, h.site_id) AND d.medido_em = h.medido_em
"""

RAIN_MAP_SQL = """
WITH latest AS (
  SELECT latitude, longitude, time, arg_max(precipitation, (_loaded_at, precipitation)) AS rain
  FROM hourly_raw WHERE time IS NOT NULL AND precipitation IS NOT NULL GROUP BY ALL),
rates AS (
  SELECT latitude AS lat, longitude AS lon, CAST(date_trunc('month', CAST(time AS TIMESTAMP)) AS DATE) AS mes,
    24 * (CAST(sum(CAST(CAST(rain AS VARCHAR) AS DECIMAL(8,2))) AS DOUBLE) / count(*)) AS rate
  FROM latest GROUP BY ALL),
rows AS (SELECT r.*, i / 4 AS latitude FROM rates r JOIN range(-400, 401) g(i) ON abs(i / 4 - lat) <= 1),
cells AS (SELECT r.*, j / 4 AS longitude FROM rows r JOIN range(-800, 801) g(j) ON abs(j / 4 - lon) <= 1),
near AS (
  SELECT *, sqrt((latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon)) AS d FROM cells WHERE d < 1)
SELECT mes, latitude, longitude, coalesce(max(rate) FILTER (d = 0), greatest(min(rate), least(max(rate),
  sum(rate * ((1 - d) / d) ** 2) FILTER (d > 0) / sum(((1 - d) / d) ** 2) FILTER (d > 0)))) AS chuva_mm_dia
FROM near GROUP BY ALL
"""
