"""Run requests to a manifest of fetches: ranges, month chunks, sites, URLs.

A daily request asks for yesterday and today of every selected site; a backfill
request asks for a range split into month-long chunks anchored at its start.
The manifest is an ordinary DataFrame, so fetching it is a distributed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.functions.text import list_items, plain_number
from chuvisco.schemas import VARIABLES

DEFAULT_BACKFILL_YEARS = 2
ARCHIVE_URL = "https://archive.example/v1/archive"


def request_ranges(requests: DataFrame, backfill_years: int = DEFAULT_BACKFILL_YEARS) -> DataFrame:
    """Inclusive (range_start, range_end) of each request from its mode and dates."""
    yesterday = F.date_sub(F.col("run_date"), 1)
    daily = F.col("mode") == "daily"
    start = F.when(daily, yesterday).otherwise(
        F.coalesce(F.col("start_date"), F.add_months(yesterday, -12 * backfill_years)))
    end = F.when(daily, F.col("run_date")).otherwise(F.coalesce(F.col("end_date"), yesterday))
    return requests.select("request_id", "mode", start.alias("range_start"), end.alias("range_end"))


def month_starts(start: Column, end: Column) -> Column:
    """``start`` and the dates that follow it month by month, up to ``end`` or one step beyond.

    Each is one clamped calendar month after the one before, so they drift (Jan 31,
    Feb 29, Mar 29); the fold over ``add_months`` keeps it.
    """
    steps = (F.floor(F.greatest(F.months_between(end, start), F.lit(0.0))) + 1).cast("int")
    return F.aggregate(F.sequence(F.lit(1), steps), F.array(start),
                       lambda found, _: F.concat(found, F.array(F.add_months(F.element_at(found, -1), 1))))


def month_chunks(requests: DataFrame, backfill_years: int = DEFAULT_BACKFILL_YEARS) -> DataFrame:
    """Consecutive month-long chunks of each backfill range, the last one clipped."""
    ranges = request_ranges(requests, backfill_years).where(F.col("mode") == "backfill")
    starts = month_starts(F.col("range_start"), F.col("range_end"))
    exploded = ranges.select("request_id", "range_end", F.posexplode(starts).alias("i", "chunk_start"))
    return exploded.where(F.col("chunk_start") <= F.col("range_end")).select(
        "request_id",
        (F.col("i") + 1).cast("int").alias("chunk_no"),
        "chunk_start",
        F.least(F.date_sub(F.add_months(F.col("chunk_start"), 1), 1), F.col("range_end")).alias("chunk_end"),
    )


def requested_names(requests: DataFrame) -> DataFrame:
    """Distinct stripped items of each non-null site list."""
    return (requests.where(F.col("site_names").isNotNull())
            .select("request_id", F.explode(list_items(F.col("site_names"))).alias("name"))
            .distinct())


def site_select(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """(request_id, site_id, nome) of every catalog site a request selects.

    A null list selects the whole catalog, so those requests pair with every
    site by definition; named lists are a semi join on the exact name.
    """
    catalog = sites.select("site_id", "nome")
    named = requested_names(requests).join(catalog, F.col("name") == F.col("nome")).select(
        "request_id", "site_id", "nome")
    everyone = (requests.where(F.col("site_names").isNull()).select("request_id")
                .crossJoin(catalog))
    return named.unionByName(everyone)


def site_unknown(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """(request_id, name) of listed names that match no catalog site; never fatal."""
    return requested_names(requests).join(
        sites.select(F.col("nome").alias("name")), "name", "left_anti").select("request_id", "name")


def request_grid(requests: DataFrame, sites: DataFrame,
                 backfill_years: int = DEFAULT_BACKFILL_YEARS) -> DataFrame:
    """Every fetch a run must make: selected sites times chunks, per request."""
    chunks = month_chunks(requests, backfill_years).select("request_id", "chunk_start", "chunk_end")
    daily = (request_ranges(requests, backfill_years).where(F.col("mode") == "daily")
             .select("request_id", F.col("range_start").alias("chunk_start"),
                     F.col("range_end").alias("chunk_end")))
    spans = chunks.unionByName(daily)
    return site_select(requests, sites).join(spans, "request_id").select(
        "request_id", "site_id", "chunk_start", "chunk_end")


def archive_url(base: str = ARCHIVE_URL, variables: list[str] | None = None):
    """Column builder for the archive query URL of a manifest row."""
    hourly = ",".join(variables or VARIABLES)

    def build(latitude, longitude, start, end, timezone):
        return F.concat(
            F.lit(f"{base}?latitude="), plain_number(latitude),
            F.lit("&longitude="), plain_number(longitude),
            F.lit("&start_date="), F.date_format(start, "yyyy-MM-dd"),
            F.lit("&end_date="), F.date_format(end, "yyyy-MM-dd"),
            F.lit(f"&hourly={hourly}&timezone="), timezone,
            F.lit("&wind_speed_unit=ms"),
        )

    return build


def request_urls(grid: DataFrame, sites: DataFrame, base: str = ARCHIVE_URL) -> DataFrame:
    """The request grid, any further columns included, with the URL of each fetch."""
    build = archive_url(base)
    located = grid.join(sites.select("site_id", "latitude", "longitude", "timezone"), "site_id")
    return located.select(
        *grid.columns,
        build(F.col("latitude"), F.col("longitude"), F.col("chunk_start"), F.col("chunk_end"),
              F.col("timezone")).alias("url"),
    )
