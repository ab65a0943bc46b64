"""Soil water carried from month to month, and the deficit that it leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.schemas import EVAPOTRANSPIRATION_MM, SITE_KEY

SOIL_CAPACITY_MM = 200
MONTHS_SUMMED = 12

_MM = "decimal(14,1)"
_MONTH = f"struct<mes:date,chuva_total_mm:decimal(12,1),run:int,reserva_mm:{_MM},deficit_mm:{_MM},excedente_mm:{_MM}>"


def _with_month(months: Column, month: Column) -> Column:
    """``months`` with one more, whose reserve follows from the last one's if that is the month before."""
    last = F.try_element_at(months, F.lit(-1))
    follows = F.coalesce(last["mes"] == F.add_months(month["mes"], -1), F.lit(False))
    reserve = F.when(follows, last["reserva_mm"]).otherwise(SOIL_CAPACITY_MM)
    run = F.coalesce(last["run"], F.lit(0)) + F.when(follows, 0).otherwise(1)
    water = reserve + month["chuva_total_mm"] - EVAPOTRANSPIRATION_MM
    nothing, full = F.lit(0), F.lit(SOIL_CAPACITY_MM)
    added = F.struct(month["mes"], month["chuva_total_mm"], run, F.least(F.greatest(water, nothing), full),
                     F.greatest(-water, nothing), F.greatest(water - full, nothing))
    return F.concat(months, F.array(added.cast(_MONTH)))


def _recent_deficit(months: Column, month: Column, place: Column) -> Column:
    """The deficit of a month and up to eleven before it in its run."""
    first = F.greatest(place - (MONTHS_SUMMED - 2), F.lit(1))
    recent = F.filter(F.slice(months, first, place + 2 - first), lambda m: m["run"] == month["run"])
    return F.aggregate(recent, F.lit(0).cast(_MM), lambda total, m: (total + m["deficit_mm"]).cast(_MM))


def soil_water_reserve(monthly: DataFrame) -> DataFrame:
    """Reserve, deficit and surplus of every month with rain data, for each site key.

    Soil starts full, gains the rain and loses the evapotranspiration of each month,
    and holds no more than its capacity.  A month without rain data, or a missing one,
    ends a run, and the next starts with full soil.  The months of one site key form
    an array: a few hundred at most, however many hours were loaded.
    """
    rain = monthly.where(F.col("chuva_total_mm").isNotNull())
    series = rain.groupBy(*SITE_KEY).agg(F.array_sort(F.collect_list(F.struct("mes", "chuva_total_mm"))).alias("rain"))
    months = F.aggregate("rain", F.array().cast(f"array<{_MONTH}>"), _with_month)
    # A generator keeps the series from being worked out again for every column that reads it.
    reserves = series.select(*SITE_KEY, F.inline(F.array(F.struct(months.alias("months")))))
    summed = F.transform("months", lambda month, place: F.struct(
        *[month[name].alias(name) for name in ("mes", "chuva_total_mm", "reserva_mm", "deficit_mm", "excedente_mm")],
        _recent_deficit(F.col("months"), month, place).alias("deficit_12m_mm")))
    return reserves.select(*SITE_KEY, F.inline(summed))
