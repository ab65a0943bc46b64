"""Silver layer: drop rows without time, type the measures, parse the local hour, label.

Silver keeps every bronze row that has a time, duplicates included.  Casting
doubles to fixed-scale decimals rounds half away from zero on the value's
shortest decimal text (1.005 -> 1.01); a value that does not fit and a time that
does not parse fail the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chuvisco.functions.labels import with_site_label
from chuvisco.schemas import SILVER_COLUMNS, SILVER_COORDINATES, SILVER_MEASURES, UNKNOWN_SITE


def _ansi() -> bool:
    session = SparkSession.getActiveSession()
    return session is not None and str(session.conf.get("spark.sql.ansi.enabled", "true")).lower() == "true"


def _checked_cast(source: Column, target: T.DataType, what: str) -> Column:
    """Cast that fails the job when a non-null value does not convert.

    Under ANSI mode the cast itself raises, save for NaN and infinite numbers,
    which it makes NULL; these give NaN when multiplied by zero.
    """
    cast = source.cast(target)
    refused = F.raise_error(F.concat(F.lit(f"{what}: cannot convert "), source.cast("string")))
    if not _ansi():
        return F.when(source.isNotNull() & cast.isNull(), refused).otherwise(cast)
    return F.when(F.isnan(source * 0.0), refused).otherwise(cast) if isinstance(target, T.DecimalType) else cast


def drop_null_time(bronze: DataFrame) -> DataFrame:
    """Bronze rows that have a time; the only row filter before gold."""
    return bronze.where(F.col("time").isNotNull())


def typed_measure_columns() -> list[Column]:
    """The ten measures cast to their silver decimals and renamed."""
    return [
        _checked_cast(F.col(src), T.DecimalType(p, s), dst).alias(dst)
        for src, dst, p, s in SILVER_MEASURES
    ]


def typed_coordinate_columns() -> list[Column]:
    """Lineage, coordinates and elevation as decimals, and the time zone."""
    coords = [
        _checked_cast(F.col(src), T.DecimalType(p, s), dst).alias(dst)
        for src, dst, p, s in SILVER_COORDINATES
    ]
    return [F.col("_loaded_at"), F.col("_source")] + coords + [F.col("timezone").alias("fuso_horario")]


def time_part_columns(time: Column | None = None) -> list[Column]:
    """Local wall-clock timestamp, date and hour of ``yyyy-MM-ddTHH:mm`` text.

    ``timestamp_ntz`` carries no zone, so neither the session zone nor the row's
    time zone can move an hour to another day.
    """
    time = F.col("time") if time is None else time
    measured = _checked_cast(time, T.TimestampNTZType(), "time")
    return [
        measured.alias("medido_em"),
        measured.cast("date").alias("data_medicao"),
        F.hour(measured).cast("int").alias("hora"),
    ]


def typed_measures(bronze: DataFrame) -> DataFrame:
    return drop_null_time(bronze).select(*typed_measure_columns())


def typed_coordinates(bronze: DataFrame) -> DataFrame:
    return drop_null_time(bronze).select(*typed_coordinate_columns())


def time_parts(bronze: DataFrame) -> DataFrame:
    """One row per distinct non-null time text with its parsed parts."""
    times = drop_null_time(bronze).select("time").distinct()
    return times.select("time", *time_part_columns())


def silver_hourly(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """The 20 silver columns for every bronze row with a time.

    The label is taken from the raw doubles before any cast, so a point that is
    inside a box as a double keeps that label even if its decimal is not.
    """
    labelled = with_site_label(drop_null_time(bronze), sites)
    typed = labelled.select(
        *typed_coordinate_columns(),
        F.col("nome_localidade"),
        *time_part_columns(),
        *typed_measure_columns(),
    )
    return typed.select(*SILVER_COLUMNS)


def month_bucket(silver: DataFrame) -> DataFrame:
    """Each distinct measurement date with the first day of its month."""
    return (silver.select("data_medicao").distinct()
            .select("data_medicao", F.trunc("data_medicao", "month").alias("mes")))


def silver_view_sql(bronze_table: str, sites_table: str, half_width: float = 0.05) -> str:
    """Spark SQL of the silver layer over a bronze table, for publishing as a view.

    It states the same rules as :func:`silver_hourly`: labels from the raw
    doubles through the lookup of grid cells, casts that round half away from
    zero, and the local time parsed without a zone.
    """
    size = 2 * half_width
    strict = _ansi()

    def cast(column: str, target: str) -> str:
        plain = f"CAST({column} AS {target})"
        if strict and not target.startswith("DECIMAL"):
            return plain
        refused = f"isnan({column} * 0D)" if strict else f"{column} IS NOT NULL AND {plain} IS NULL"
        return (f"CASE WHEN {refused} "
                f"THEN raise_error(concat('cannot convert ', CAST({column} AS STRING))) ELSE {plain} END")

    measures = ",\n  ".join(
        f"{cast('b.' + src, f'DECIMAL({p},{s})')} AS {dst}" for src, dst, p, s in SILVER_MEASURES)
    coords = ",\n  ".join(
        f"{cast('b.' + src, f'DECIMAL({p},{s})')} AS {dst}" for src, dst, p, s in SILVER_COORDINATES)
    measured = cast("b.time", "TIMESTAMP_NTZ")
    return f"""
WITH b AS (SELECT * FROM {bronze_table} WHERE time IS NOT NULL),
catalog AS (
  SELECT latitude AS site_lat, longitude AS site_lon, min_by(struct(site_id, label), site_id) AS site
  FROM {sites_table} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY latitude, longitude),
cells AS (
  SELECT CAST(floor(site_lat / {size}) AS BIGINT) + d_lat AS cell_lat,
         CAST(floor(site_lon / {size}) AS BIGINT) + d_lon AS cell_lon,
         collect_list(struct(site, site_lat, site_lon)) AS candidates
  FROM catalog
  LATERAL VIEW explode(array(-1, 0, 1)) a AS d_lat
  LATERAL VIEW explode(array(-1, 0, 1)) o AS d_lon
  GROUP BY 1, 2)
SELECT b._loaded_at, b._source,
  {coords},
  b.timezone AS fuso_horario,
  coalesce(array_min(transform(
    filter(c.candidates, s -> abs(b.latitude - s.site_lat) < {half_width} AND abs(b.longitude - s.site_lon) < {half_width}),
    s -> s.site)).label, '{UNKNOWN_SITE}') AS nome_localidade,
  {measured} AS medido_em,
  CAST({measured} AS DATE) AS data_medicao,
  hour({measured}) AS hora,
  {measures}
FROM b LEFT JOIN cells c
  ON CAST(floor(b.latitude / {size}) AS BIGINT) = c.cell_lat
 AND CAST(floor(b.longitude / {size}) AS BIGINT) = c.cell_lon
"""
