"""Declared schemas and column layouts of the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten hourly variables asked of the archive service, in request order.
VARIABLES = [
    "temperature_2m",
    "apparent_temperature",
    "relativehumidity_2m",
    "dewpoint_2m",
    "precipitation",
    "windspeed_10m",
    "windgusts_10m",
    "winddirection_10m",
    "pressure_msl",
    "shortwave_radiation",
]

# Top-level point metadata repeated on every hourly row of a payload.
POINT_METADATA = [
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("elevation", T.DoubleType()),
    ("timezone", T.StringType()),
]

LINEAGE = [("_loaded_at", T.TimestampType()), ("_source", T.StringType())]

BRONZE_SCHEMA = T.StructType(
    [T.StructField("time", T.StringType())]
    + [T.StructField(v, T.DoubleType()) for v in VARIABLES]
    + [T.StructField(n, t) for n, t in POINT_METADATA]
    + [T.StructField(n, t) for n, t in LINEAGE]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Which fetch and which answer a stored bronze row comes from; null where a batch names none.
FETCH_LINEAGE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("chunk_start", T.DateType()),
    T.StructField("response_id", T.LongType()),
])

# A fetch that gave no rows, and why.
FAILURE_SCHEMA = T.StructType(FETCH_LINEAGE.fields + [
    T.StructField("chunk_end", T.DateType()),
    T.StructField("reason", T.StringType()),
])

# What the archive service said to a fetch, and the batch of fetches that it belongs to.
ANSWER_SCHEMA = T.StructType(FETCH_LINEAGE.fields + [
    T.StructField("chunk_end", T.DateType()),
    T.StructField("mode", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch", T.StringType()),
])

# Silver measures: bronze column, silver column, decimal precision and scale.
SILVER_MEASURES = [
    ("temperature_2m", "temperatura_c", 6, 1),
    ("apparent_temperature", "temperatura_sensacao_c", 6, 1),
    ("precipitation", "chuva_mm", 8, 2),
    ("relativehumidity_2m", "umidade_pct", 5, 1),
    ("dewpoint_2m", "orvalho_c", 6, 1),
    ("windspeed_10m", "vento_velocidade_ms", 6, 1),
    ("windgusts_10m", "vento_rajada_ms", 6, 1),
    ("winddirection_10m", "vento_direcao_graus", 5, 1),
    ("pressure_msl", "pressao_mb", 8, 2),
    ("shortwave_radiation", "radiacao_wm2", 8, 2),
]
SILVER_SCALE = {silver: scale for _, silver, _, scale in SILVER_MEASURES}

# Coordinates and elevation: bronze column, silver column, precision, scale.
SILVER_COORDINATES = [
    ("latitude", "latitude", 10, 6),
    ("longitude", "longitude", 10, 6),
    ("elevation", "elevacao_m", 8, 1),
]

SILVER_COLUMNS = [
    "_loaded_at", "_source", "latitude", "longitude", "elevacao_m", "fuso_horario",
    "nome_localidade", "medido_em", "data_medicao", "hora",
] + [silver for _, silver, _, _ in SILVER_MEASURES]

# The five columns that identify a site in the gold tables.
SITE_KEY = ["nome_localidade", "latitude", "longitude", "elevacao_m", "fuso_horario"]

DAILY_COLUMNS = SITE_KEY + [
    "data_medicao",
    "temperatura_media_c", "temperatura_max_c", "temperatura_min_c",
    "temperatura_sensacao_media_c", "chuva_total_mm", "horas_com_chuva",
    "umidade_media_pct", "umidade_max_pct", "umidade_min_pct", "orvalho_medio_c",
    "vento_velocidade_media_ms", "vento_rajada_max_ms", "pressao_media_mb",
    "radiacao_total_wm2", "radiacao_media_wm2", "horas_com_dados",
]

MONTHLY_COLUMNS = SITE_KEY + [
    "mes",
    "chuva_total_mm", "chuva_media_diaria_mm", "dias_com_chuva",
    "temperatura_media_c", "temperatura_max_c", "temperatura_min_c",
    "umidade_media_pct", "vento_medio_ms", "vento_rajada_max_ms",
    "radiacao_total_wm2", "dias_com_dados",
    "chuva_acum_3m_mm", "chuva_acum_6m_mm", "chuva_acum_12m_mm", "chuva_delta_mm",
    "balanco_hidrico_mm", "chuva_media_12m_mm", "status_hidrico",
    "desvio_vs_media_12m_pct",
]

# Label given to a grid point that lies in no catalog site's box.
UNKNOWN_SITE = "Desconhecido"

# Drought status labels and their rain thresholds in mm per month.
STATUS_CRITICAL = "CRÍTICO"
STATUS_ATTENTION = "ATENÇÃO"
STATUS_NORMAL = "NORMAL"
CRITICAL_BELOW_MM = 80
ATTENTION_BELOW_MM = 120

# Fixed monthly evapotranspiration estimate used by the water balance, in mm.
EVAPOTRANSPIRATION_MM = 120



# Gold daily table as published (22 columns).
DAILY_SCHEMA = T.StructType([
    T.StructField("nome_localidade", T.StringType()),
    T.StructField("latitude", T.DecimalType(10, 6)),
    T.StructField("longitude", T.DecimalType(10, 6)),
    T.StructField("elevacao_m", T.DecimalType(8, 1)),
    T.StructField("fuso_horario", T.StringType()),
    T.StructField("data_medicao", T.DateType()),
    T.StructField("temperatura_media_c", T.DecimalType(6, 1)),
    T.StructField("temperatura_max_c", T.DecimalType(6, 1)),
    T.StructField("temperatura_min_c", T.DecimalType(6, 1)),
    T.StructField("temperatura_sensacao_media_c", T.DecimalType(6, 1)),
    T.StructField("chuva_total_mm", T.DecimalType(12, 2)),
    T.StructField("horas_com_chuva", T.LongType()),
    T.StructField("umidade_media_pct", T.DecimalType(5, 1)),
    T.StructField("umidade_max_pct", T.DecimalType(5, 1)),
    T.StructField("umidade_min_pct", T.DecimalType(5, 1)),
    T.StructField("orvalho_medio_c", T.DecimalType(6, 1)),
    T.StructField("vento_velocidade_media_ms", T.DecimalType(6, 1)),
    T.StructField("vento_rajada_max_ms", T.DecimalType(6, 1)),
    T.StructField("pressao_media_mb", T.DecimalType(8, 1)),
    T.StructField("radiacao_total_wm2", T.DecimalType(12, 0)),
    T.StructField("radiacao_media_wm2", T.DecimalType(8, 1)),
    T.StructField("horas_com_dados", T.LongType()),
])
