"""DuckDB SQL stating what the manifest operators compute, for tests."""

from chuvisco.operators.manifest import ARCHIVE_URL
from chuvisco.schemas import VARIABLES

REQUEST_RANGES_SQL = """
SELECT request_id, mode,
  CASE WHEN mode = 'daily' THEN CAST(run_date - INTERVAL 1 DAY AS DATE)
       ELSE coalesce(start_date, CAST(run_date - INTERVAL 1 DAY - INTERVAL 24 MONTH AS DATE)) END AS range_start,
  CASE WHEN mode = 'daily' THEN run_date
       ELSE coalesce(end_date, CAST(run_date - INTERVAL 1 DAY AS DATE)) END AS range_end
FROM run_requests
"""

MONTH_CHUNKS_SQL = f"""
WITH RECURSIVE r AS (SELECT * FROM ({REQUEST_RANGES_SQL}) x WHERE mode = 'backfill'),
c(request_id, chunk_no, chunk_start, range_end) AS (
  SELECT request_id, 1, range_start, range_end FROM r WHERE range_start <= range_end
  UNION ALL
  SELECT request_id, chunk_no + 1, CAST(chunk_start + INTERVAL 1 MONTH AS DATE), range_end FROM c
  WHERE CAST(chunk_start + INTERVAL 1 MONTH AS DATE) <= range_end)
SELECT request_id, CAST(chunk_no AS INTEGER) AS chunk_no, chunk_start,
  least(CAST(chunk_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE), range_end) AS chunk_end
FROM c
"""

_ITEMS = """
SELECT DISTINCT request_id, trim(item, ' \t\n\r') AS name
FROM (SELECT request_id, unnest(string_split(site_names, ',')) AS item
      FROM run_requests WHERE site_names IS NOT NULL) q
"""

SITE_SELECT_SQL = f"""
SELECT i.request_id, s.site_id, s.nome FROM ({_ITEMS}) i JOIN sites s ON s.nome = i.name
UNION ALL
SELECT r.request_id, s.site_id, s.nome FROM run_requests r, sites s WHERE r.site_names IS NULL
"""

SITE_UNKNOWN_SQL = f"""
SELECT i.request_id, i.name FROM ({_ITEMS}) i
WHERE NOT EXISTS (SELECT 1 FROM sites s WHERE s.nome = i.name)
"""

REQUEST_GRID_SQL = f"""
WITH spans AS (
  SELECT request_id, chunk_start, chunk_end FROM ({MONTH_CHUNKS_SQL}) c
  UNION ALL
  SELECT request_id, range_start, range_end FROM ({REQUEST_RANGES_SQL}) r WHERE mode = 'daily')
SELECT s.request_id, s.site_id, p.chunk_start, p.chunk_end
FROM ({SITE_SELECT_SQL}) s JOIN spans p USING (request_id)
"""


def _plain(col: str) -> str:
    digits = f"CAST(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({digits}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


REQUEST_URLS_SQL = f"""
SELECT g.request_id, g.site_id, g.chunk_start, g.chunk_end,
  '{ARCHIVE_URL}?latitude=' || {_plain('s.latitude')} || '&longitude=' || {_plain('s.longitude')}
  || '&start_date=' || strftime(g.chunk_start, '%Y-%m-%d') || '&end_date=' || strftime(g.chunk_end, '%Y-%m-%d')
  || '&hourly={",".join(VARIABLES)}&timezone=' || s.timezone || '&wind_speed_unit=ms' AS url
FROM ({REQUEST_GRID_SQL}) g JOIN sites s USING (site_id)
"""
