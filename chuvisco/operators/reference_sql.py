"""DuckDB SQL that states what the silver and gold layers compute.

These texts are an independent statement of the rules, used to test the Spark
plans: means and ratios are computed with integers and rounded half away from
zero, and doubles reach decimals through their shortest text, as Spark casts.
Tables are visible under their source names (``hourly_raw``, ``sites``).
"""

from __future__ import annotations

from chuvisco.schemas import SILVER_MEASURES


def _q(n: str, d: str) -> str:
    """n / d rounded half away from zero, in HUGEINT arithmetic; NULL unless d > 0."""
    n = f"CAST({n} AS HUGEINT)"
    d = f"CAST({d} AS HUGEINT)"
    return f"(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) END)"


def _mean(col: str, scale_in: int, scale_out: int, p: int, s: int, count: str | None = None,
          total: str | None = None) -> str:
    total = total or f"sum({col})"
    count = count or f"count({col})"
    n = f"({total}) * {10 ** scale_in}"
    d = f"({count}) * {10 ** (scale_in - scale_out)}"
    return f"CAST({_q(n, d)} * {1 / 10 ** scale_out if scale_out else 1} AS DECIMAL({p},{s}))"


def _dec(col: str, p: int, s: int) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL({p},{s}))"


_MEASURES = ",\n  ".join(f"{_dec('b.' + src, p, s)} AS {dst}" for src, dst, p, s in SILVER_MEASURES)

POINT_LABELS_SQL = """
SELECT p.latitude, p.longitude,
       coalesce(min_by(s.label, s.site_id), 'Desconhecido') AS nome_localidade
FROM (SELECT DISTINCT latitude, longitude FROM hourly_raw WHERE time IS NOT NULL) p
LEFT JOIN sites s
  ON abs(p.latitude - s.latitude) < 0.05 AND abs(p.longitude - s.longitude) < 0.05
GROUP BY p.latitude, p.longitude
"""

SILVER_HOURLY_SQL = f"""
SELECT b._loaded_at, b._source,
  {_dec('b.latitude', 10, 6)} AS latitude,
  {_dec('b.longitude', 10, 6)} AS longitude,
  {_dec('b.elevation', 8, 1)} AS elevacao_m,
  b.timezone AS fuso_horario,
  coalesce(l.nome_localidade, 'Desconhecido') AS nome_localidade,
  strptime(b.time, '%Y-%m-%dT%H:%M') AS medido_em,
  CAST(strptime(b.time, '%Y-%m-%dT%H:%M') AS DATE) AS data_medicao,
  CAST(hour(strptime(b.time, '%Y-%m-%dT%H:%M')) AS INTEGER) AS hora,
  {_MEASURES}
FROM hourly_raw b
LEFT JOIN ({POINT_LABELS_SQL}) l
  ON b.latitude IS NOT DISTINCT FROM l.latitude AND b.longitude IS NOT DISTINCT FROM l.longitude
WHERE b.time IS NOT NULL
"""

_KEY = "nome_localidade, latitude, longitude, elevacao_m, fuso_horario"

GOLD_DAILY_SQL = f"""
SELECT {_KEY}, data_medicao,
  {_mean('temperatura_c', 1, 1, 6, 1)} AS temperatura_media_c,
  CAST(max(temperatura_c) AS DECIMAL(6,1)) AS temperatura_max_c,
  CAST(min(temperatura_c) AS DECIMAL(6,1)) AS temperatura_min_c,
  {_mean('temperatura_sensacao_c', 1, 1, 6, 1)} AS temperatura_sensacao_media_c,
  CAST(round(sum(chuva_mm), 2) AS DECIMAL(12,2)) AS chuva_total_mm,
  CAST(count(*) FILTER (WHERE chuva_mm > 0) AS BIGINT) AS horas_com_chuva,
  {_mean('umidade_pct', 1, 1, 5, 1)} AS umidade_media_pct,
  CAST(max(umidade_pct) AS DECIMAL(5,1)) AS umidade_max_pct,
  CAST(min(umidade_pct) AS DECIMAL(5,1)) AS umidade_min_pct,
  {_mean('orvalho_c', 1, 1, 6, 1)} AS orvalho_medio_c,
  {_mean('vento_velocidade_ms', 1, 1, 6, 1)} AS vento_velocidade_media_ms,
  CAST(max(vento_rajada_ms) AS DECIMAL(6,1)) AS vento_rajada_max_ms,
  {_mean('pressao_mb', 2, 1, 8, 1)} AS pressao_media_mb,
  CAST(round(sum(radiacao_wm2), 0) AS DECIMAL(12,0)) AS radiacao_total_wm2,
  {_mean('radiacao_wm2', 2, 1, 8, 1)} AS radiacao_media_wm2,
  CAST(count(*) AS BIGINT) AS horas_com_dados
FROM ({SILVER_HOURLY_SQL}) silver
GROUP BY ALL
"""

MONTHLY_AGGREGATES_SQL = f"""
SELECT {_KEY}, CAST(date_trunc('month', data_medicao) AS DATE) AS mes,
  CAST(round(sum(chuva_total_mm), 1) AS DECIMAL(12,1)) AS chuva_total_mm,
  {_mean('chuva_total_mm', 2, 1, 12, 1)} AS chuva_media_diaria_mm,
  CAST(count(*) FILTER (WHERE chuva_total_mm > 0) AS BIGINT) AS dias_com_chuva,
  {_mean('temperatura_media_c', 1, 1, 6, 1)} AS temperatura_media_c,
  CAST(max(temperatura_max_c) AS DECIMAL(6,1)) AS temperatura_max_c,
  CAST(min(temperatura_min_c) AS DECIMAL(6,1)) AS temperatura_min_c,
  {_mean('umidade_media_pct', 1, 1, 5, 1)} AS umidade_media_pct,
  {_mean('vento_velocidade_media_ms', 1, 1, 6, 1)} AS vento_medio_ms,
  CAST(max(vento_rajada_max_ms) AS DECIMAL(6,1)) AS vento_rajada_max_ms,
  CAST(round(sum(radiacao_total_wm2), 0) AS DECIMAL(14,0)) AS radiacao_total_wm2,
  CAST(count(*) AS BIGINT) AS dias_com_dados
FROM ({GOLD_DAILY_SQL}) daily
GROUP BY ALL
"""

_W = ("PARTITION BY nome_localidade ORDER BY mes ASC NULLS FIRST, latitude ASC NULLS FIRST, "
      "longitude ASC NULLS FIRST, elevacao_m ASC NULLS FIRST, fuso_horario ASC NULLS FIRST")


def _frame(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


GOLD_MONTHLY_SQL = f"""
WITH m AS ({MONTHLY_AGGREGATES_SQL}),
t AS (
  SELECT m.*,
    CAST(round(sum(chuva_total_mm) OVER {_frame(3)}, 1) AS DECIMAL(14,1)) AS chuva_acum_3m_mm,
    CAST(round(sum(chuva_total_mm) OVER {_frame(6)}, 1) AS DECIMAL(14,1)) AS chuva_acum_6m_mm,
    CAST(round(sum(chuva_total_mm) OVER {_frame(12)}, 1) AS DECIMAL(14,1)) AS chuva_acum_12m_mm,
    CAST(chuva_total_mm - lag(chuva_total_mm) OVER ({_W}) AS DECIMAL(14,1)) AS chuva_delta_mm,
    CAST(chuva_total_mm - 120 AS DECIMAL(14,1)) AS balanco_hidrico_mm,
    {_mean('', 1, 1, 14, 1, count=f'count(chuva_total_mm) OVER {_frame(12)}',
           total=f'sum(chuva_total_mm) OVER {_frame(12)}')} AS chuva_media_12m_mm,
    CASE WHEN chuva_total_mm < 80 THEN 'CRÍTICO' WHEN chuva_total_mm < 120 THEN 'ATENÇÃO'
         ELSE 'NORMAL' END AS status_hidrico
  FROM m)
SELECT {_KEY}, mes, chuva_total_mm, chuva_media_diaria_mm, dias_com_chuva,
  temperatura_media_c, temperatura_max_c, temperatura_min_c, umidade_media_pct,
  vento_medio_ms, vento_rajada_max_ms, radiacao_total_wm2, dias_com_dados,
  chuva_acum_3m_mm, chuva_acum_6m_mm, chuva_acum_12m_mm, chuva_delta_mm,
  balanco_hidrico_mm, chuva_media_12m_mm, status_hidrico,
  CAST(CASE WHEN chuva_media_12m_mm > 0 AND chuva_total_mm IS NOT NULL
    THEN {_q('(chuva_total_mm - chuva_media_12m_mm) * 10000', 'chuva_media_12m_mm * 10')} * 0.1
    END AS DECIMAL(14,1)) AS desvio_vs_media_12m_pct
FROM t
"""


def select_from(sql: str, columns: list[str]) -> str:
    """A projection of some columns of another reference query."""
    return f"SELECT {', '.join(columns)} FROM ({sql}) q"
