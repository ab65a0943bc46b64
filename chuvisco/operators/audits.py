"""Reports that find what bronze lacks, counts twice or places wrongly, and how to mend it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chuvisco.functions.decimals import typed
from chuvisco.functions.labels import HALF_WIDTH
from chuvisco.operators.clean import drop_null_time, typed_coordinate_columns, typed_measure_columns
from chuvisco.operators.manifest import month_starts
from chuvisco.operators.trends import water_status
from chuvisco.schemas import SITE_KEY, VARIABLES

POINT = ["latitude", "longitude", "elevacao_m"]
HOURS_A_DAY = 24


def point_drift(bronze: DataFrame) -> DataFrame:
    """Points of every source whose payloads have named more than one, with the loads that did.

    A point is a latitude, longitude and elevation as silver holds them.  The source
    without a site's name is left out, as it covers many.
    """
    rows = drop_null_time(bronze).where(F.col("_source") != "wx").select(*typed_coordinate_columns())
    loads = rows.groupBy("_source", *POINT, "_loaded_at").agg(F.count(F.lit(1)).alias("rows"))
    points = loads.groupBy("_source", *POINT).agg(
        F.min("_loaded_at").alias("first_loaded_at"), F.max("_loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("loads"), F.sum("rows").alias("rows"))
    return points.withColumn("_points", F.count(F.lit(1)).over(Window.partitionBy("_source"))).where("_points > 1").drop(
        "_points")


def nearest_sites(points: DataFrame, sites: DataFrame, half_width: float = HALF_WIDTH) -> DataFrame:
    """For every distinct point outside all site boxes, the nearest catalog site.

    Distance is the greater of the differences in latitude and longitude: the half-width
    a box would need.  Points meet the sites of their own and the eight neighbouring
    grid cells; a point whose best site is nearer than a cell is wide is settled, and
    the others try again with cells twice as wide.
    """
    open_points = points.select("latitude", "longitude").dropna().distinct()
    catalog = sites.dropna(subset=["latitude", "longitude"]).select(
        "site_id", "nome", F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"))
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    distance = F.greatest(F.abs(F.col("latitude") - F.col("site_lat")), F.abs(F.col("longitude") - F.col("site_lon")))
    found, width = None, 2 * half_width
    while width < 720 and not catalog.isEmpty():
        def cell(column: str) -> Column:
            return F.floor(F.col(column) / width)

        def around(column: str) -> Column:
            return F.explode(F.transform(steps, lambda step: cell(column) + step))

        near = catalog.select("*", around("site_lat").alias("row")).select("*", around("site_lon").alias("column"))
        met = open_points.withColumns({"row": cell("latitude"), "column": cell("longitude")}).join(
            near, ["row", "column"]).withColumn("distance_deg", distance)
        best = met.groupBy("latitude", "longitude").agg(F.min(F.struct("distance_deg", "site_id", "nome")).alias("best"))
        settled = best.where(F.col("best.distance_deg") < width * 0.999).checkpoint()
        found = settled if found is None else found.unionByName(settled)
        open_points = open_points.join(settled, ["latitude", "longitude"], "left_anti").checkpoint()
        if open_points.isEmpty():
            break
        width *= 2
    if found is None:
        found = open_points.limit(0).withColumn("best", F.struct(
            F.lit(0.0).alias("distance_deg"), F.lit(0).cast("long").alias("site_id"), F.lit("").alias("nome")))
    return found.where(F.col("best.distance_deg") >= half_width).select(
        "latitude", "longitude", "best.site_id", "best.nome", "best.distance_deg")


def site_sources(sites: DataFrame) -> DataFrame:
    """(site_id, _source): the names under which a site's daily and backfill rows are loaded."""
    names = F.explode(F.array(F.concat(F.lit("wx_"), "nome"), F.concat(F.lit("wx_"), "nome", F.lit("_backfill"))))
    return sites.select("site_id", names.alias("_source"))


def missing_hours(bronze: DataFrame, sites: DataFrame, first: Column, last: Column) -> DataFrame:
    """For every site and date from ``first`` to ``last``: how many hours bronze does not hold.

    A site holds an hour if a row under one of its source names has a measure for it.
    """
    measured = F.coalesce(*[F.col(v) for v in VARIABLES]).isNotNull()
    at = F.col("time").cast("timestamp_ntz")
    hours = bronze.where(F.col("time").isNotNull() & measured).select(
        "_source", at.cast("date").alias("day"), F.hour(at).alias("hour")).distinct()
    held = hours.join(site_sources(sites), "_source").groupBy("site_id", "day").agg(F.count_distinct("hour").alias("held"))
    days = sites.select("site_id", "nome", F.explode(F.sequence(first, last)).alias("day"))
    return days.join(held, ["site_id", "day"], "left").select(
        "site_id", "nome", "day", (F.lit(HOURS_A_DAY) - F.coalesce("held", F.lit(0))).alias("missing"))


def gap_chunks(missing: DataFrame) -> DataFrame:
    """Unbroken runs of incomplete dates, cut into month-long chunks from their first date."""
    by_day = Window.partitionBy("site_id").orderBy("day")
    gaps = missing.where("missing > 0").withColumn("run", F.date_sub("day", F.row_number().over(by_day)))
    runs = gaps.groupBy("site_id", "nome", "run").agg(
        F.min("day").alias("first"), F.max("day").alias("last"),
        F.transform(F.array_sort(F.collect_list(F.struct("day", "missing"))), lambda d: d.missing).alias("missing"))
    chunks = runs.select("*", F.explode(month_starts(F.col("first"), F.col("last"))).alias("chunk_start")).where(
        F.col("chunk_start") <= F.col("last")).withColumn(
        "chunk_end", F.least(F.date_sub(F.add_months("chunk_start", 1), 1), "last"))
    days = F.slice("missing", F.date_diff("chunk_start", "first") + 1, F.date_diff("chunk_end", "chunk_start") + 1)
    return chunks.select("site_id", "nome", "chunk_start", "chunk_end",
                         F.aggregate(days, F.lit(0).cast("long"), lambda total, n: total + n).alias("missing_hours"))


def gap_requests(chunks: DataFrame, run_date: Column) -> DataFrame:
    """``chunks`` as backfill requests, which the backfill job carries out as they are."""
    return chunks.select(
        F.xxhash64("site_id", "chunk_start").alias("request_id"), F.lit("backfill").alias("mode"),
        run_date.alias("run_date"), F.col("chunk_start").alias("start_date"), F.col("chunk_end").alias("end_date"),
        F.col("nome").alias("site_names"), F.current_timestamp().alias("submitted_at"))


def hourly_rain(bronze: DataFrame) -> DataFrame:
    """(latitude, longitude, mes, chuva_mm): the rain of every hour of a grid point, counted once.

    It is that of the hour's latest load with a value, whatever elevation or zone the
    load carries.
    """
    measured = drop_null_time(bronze).where(F.col("precipitation").isNotNull())
    latest = measured.groupBy("latitude", "longitude", "time").agg(
        F.max(F.struct("_loaded_at", "precipitation")).alias("l")).select("*", "l.precipitation")
    blank = [F.lit(None).cast("double").alias(v) for v in VARIABLES if v != "precipitation"]
    return latest.select("latitude", "longitude", "time", "precipitation", *blank).select(
        "latitude", "longitude", F.trunc(F.col("time").cast("timestamp_ntz").cast("date"), "month").alias("mes"),
        *typed_measure_columns()).select("latitude", "longitude", "mes", "chuva_mm")


def status_corrections(bronze: DataFrame, monthly: DataFrame) -> DataFrame:
    """Gold monthly rows whose drought status changes when every hour of their point counts once."""
    point = [F.col(c).cast("decimal(10,6)").alias(c) for c in ("latitude", "longitude")]
    rain = hourly_rain(bronze).groupBy(*point, "mes").agg(
        typed(F.round(F.sum("chuva_mm"), 1), 12, 1).alias("chuva_corrigida_mm"))
    corrected = monthly.join(rain, ["latitude", "longitude", "mes"], "left").withColumn(
        "status_corrigido", water_status(F.col("chuva_corrigida_mm")))
    return corrected.where("status_corrigido <> status_hidrico").select(
        *SITE_KEY, "mes", "chuva_total_mm", "status_hidrico", "chuva_corrigida_mm", "status_corrigido")
