"""DuckDB SQL stating what the payload queries compute, for tests.

Bodies are checked with ``json_valid``/``json_type``; array lengths come from
every key of ``hourly``; arrays are cast once to typed lists and read by position.
"""

from chuvisco.schemas import VARIABLES

_CLASSIFIED = """
WITH p AS (
  SELECT r.*, coalesce(json_valid(r.body) AND json_type(CASE WHEN json_valid(r.body) THEN r.body END) = 'OBJECT',
                        false) AS is_obj
  FROM api_responses r),
q AS (SELECT p.*, CASE WHEN is_obj THEN body END AS jbody FROM p),
h AS (
  SELECT q.*, json_extract(jbody, '$.hourly') AS hourly_raw_json FROM q),
o AS (
  SELECT h.*, CASE WHEN json_type(hourly_raw_json) = 'OBJECT' THEN hourly_raw_json END AS hobj FROM h),
k AS (
  SELECT response_id, key, CASE WHEN json_type(v) = 'ARRAY' THEN json_array_length(v) END AS n
  FROM (SELECT response_id, key, json_extract(hobj, '$."' || key || '"') AS v
        FROM (SELECT response_id, hobj, unnest(json_keys(hobj)) AS key FROM o WHERE hobj IS NOT NULL) x) y),
t AS (SELECT response_id, max(n) FILTER (WHERE key = 'time') AS n_time FROM k GROUP BY response_id),
s AS (
  SELECT k.response_id, t.n_time,
    t.n_time IS NULL OR bool_or(k.n IS NOT NULL AND k.n <> t.n_time) AS ragged,
    bool_and(k.n IS NULL OR k.n = 0) AS all_empty
  FROM k JOIN t USING (response_id) GROUP BY k.response_id, t.n_time),
c AS (
  SELECT o.*, s.n_time, s.ragged, coalesce(s.all_empty, o.hobj IS NOT NULL) AS all_empty,
    CASE
      WHEN o.status = 200 AND o.is_obj AND o.hobj IS NOT NULL AND s.n_time > 0 AND NOT s.ragged THEN 'loaded'
      WHEN o.status = 200 AND o.is_obj AND (o.hourly_raw_json IS NULL
           OR (o.hobj IS NOT NULL AND coalesce(s.all_empty, true))) THEN 'empty'
      ELSE 'failed' END AS outcome
  FROM o LEFT JOIN s USING (response_id))
"""

FETCH_OUTCOMES_SQL = _CLASSIFIED + """
SELECT response_id, outcome, CAST(CASE WHEN outcome = 'loaded' THEN n_time ELSE 0 END AS BIGINT) AS rows FROM c
"""

_ARRAYS = ",\n    ".join(f"CAST(json_extract(hobj, '$.{v}') AS DOUBLE[]) AS a_{v}" for v in VARIABLES)
_CELLS = ",\n  ".join(f"a_{v}[pos + 1] AS {v}" for v in VARIABLES)


def _positions(where: str = "TRUE") -> str:
    """Loaded responses exploded by position, with point metadata (``where`` filters them)."""
    return _CLASSIFIED + f"""
, a AS (
  SELECT response_id, site_id, start_date, end_date, attempt, received_at, n_time,
    CAST(json_extract(hobj, '$.time') AS VARCHAR[]) AS a_time,
    {_ARRAYS},
    CAST(json_extract(jbody, '$.latitude') AS DOUBLE) AS latitude,
    CAST(json_extract(jbody, '$.longitude') AS DOUBLE) AS longitude,
    CAST(json_extract(jbody, '$.elevation') AS DOUBLE) AS elevation,
    json_extract_string(jbody, '$.timezone') AS timezone
  FROM c WHERE outcome = 'loaded' AND ({where})),
u AS (SELECT a.*, unnest(range(CAST(n_time AS BIGINT))) AS pos FROM a)
SELECT response_id, site_id, start_date, end_date, received_at, CAST(pos AS INTEGER) AS pos,
  a_time[pos + 1] AS time,
  {_CELLS},
  latitude, longitude, elevation, timezone
FROM u
"""


HOURLY_UNNEST_SQL = f"SELECT response_id, pos, time, {', '.join(VARIABLES)} FROM ({_positions()}) q"

PAYLOAD_METADATA_SQL = f"SELECT response_id, pos, latitude, longitude, elevation, timezone FROM ({_positions()}) q"

_BRONZE = ", ".join(f"q.{c}" for c in ["time", *VARIABLES, "latitude", "longitude", "elevation", "timezone"])


def _bronze_rows(positions: str, suffix: str = "") -> str:
    return f"""
SELECT {_BRONZE}, q.received_at AS _loaded_at,
  CASE WHEN s.nome IS NULL THEN 'wx' ELSE 'wx_' || s.nome || '{suffix}' END AS _source
FROM ({positions}) q LEFT JOIN (SELECT site_id, nome FROM sites) s USING (site_id)
"""


UNION_SITES_SQL = _bronze_rows(_positions())

_COUNTED = """
c.response_id IN (
  SELECT arg_max(response_id, (attempt, received_at, response_id))
  FROM api_responses GROUP BY site_id, start_date, end_date)
"""

DAILY_INGEST_SQL = _bronze_rows(_positions(
    "c.end_date = c.start_date + INTERVAL 1 DAY AND c.response_id IN ("
    "SELECT arg_max(response_id, (attempt, received_at, response_id)) FROM api_responses "
    "WHERE end_date = start_date + INTERVAL 1 DAY GROUP BY site_id, start_date, end_date)"))

LINEAGE_STAMP_SQL = f"""
SELECT q.response_id, q.pos, TIMESTAMPTZ '2025-03-01 12:00:00+00' AS _loaded_at,
  CASE WHEN s.nome IS NULL THEN 'wx' ELSE 'wx_' || s.nome END AS _source
FROM ({_positions()}) q LEFT JOIN sites s USING (site_id)
"""

RAW_JSON_SCAN_SQL = _CLASSIFIED + """
SELECT response_id,
  CAST(json_extract(jbody, '$.latitude') AS DOUBLE) AS latitude,
  CAST(json_extract(jbody, '$.longitude') AS DOUBLE) AS longitude,
  CAST(json_extract(jbody, '$.elevation') AS DOUBLE) AS elevation,
  json_extract_string(jbody, '$.timezone') AS timezone,
  CAST(json_extract(jbody, '$.utc_offset_seconds') AS BIGINT) AS utc_offset_seconds,
  CASE WHEN hobj IS NOT NULL AND list_contains(json_keys(hobj), 'time') THEN CAST(n_time AS INTEGER) END AS n_hours,
  CASE WHEN hobj IS NOT NULL THEN list_sort(list_filter(json_keys(hobj), lambda x: x <> 'time')) END AS variables
FROM c WHERE status = 200 AND is_obj
"""

_DECLARED = "[" + ", ".join(f"'{v}'" for v in VARIABLES) + "]"

PAYLOAD_SCHEMA_DRIFT_SQL = _CLASSIFIED + f"""
, d AS (
  SELECT response_id,
    list_sort(list_filter({_DECLARED}, lambda x: NOT list_contains(coalesce(json_keys(hobj), []), x))) AS missing,
    list_sort(list_filter(coalesce(json_keys(hobj), []), lambda x: x <> 'time' AND NOT list_contains({_DECLARED}, x)))
      AS extra,
    coalesce(ragged, true) AS ragged
  FROM c WHERE status = 200 AND is_obj AND hourly_raw_json IS NOT NULL)
SELECT * FROM d WHERE len(missing) > 0 OR len(extra) > 0 OR ragged
"""

_COUNTED_ANY = ("c.response_id IN (SELECT arg_max(response_id, (attempt, received_at, response_id)) "
                "FROM api_responses GROUP BY site_id, start_date, end_date)")


def requests_sql(request_grid_sql: str, modes: str = "'daily', 'backfill'") -> str:
    """Rows that run requests of some modes append: each fetch's counted, loaded answer."""
    return f"""
WITH m AS (SELECT g.*, r.mode FROM ({request_grid_sql}) g JOIN run_requests r USING (request_id) WHERE r.mode IN ({modes}))
SELECT {_BRONZE}, q.received_at AS _loaded_at,
  CASE WHEN s.nome IS NULL THEN 'wx' WHEN m.mode = 'daily' THEN 'wx_' || s.nome
    ELSE 'wx_' || s.nome || '_backfill' END AS _source
FROM m JOIN ({_positions(_COUNTED_ANY)}) q
  ON q.site_id = m.site_id AND q.start_date = m.chunk_start AND q.end_date = m.chunk_end
LEFT JOIN (SELECT site_id, nome FROM sites) s ON s.site_id = m.site_id
"""


def backfill_sql(request_grid_sql: str) -> str:
    """Rows a backfill appends."""
    return requests_sql(request_grid_sql, "'backfill'")


RAW_JSON_LAND_SQL = _CLASSIFIED + """
SELECT site_id, arg_max(response_id, (received_at, response_id)) AS response_id
FROM c WHERE status = 200 AND is_obj AND len(json_keys(jbody)) > 0
GROUP BY site_id
"""
