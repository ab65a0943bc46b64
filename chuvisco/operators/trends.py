"""Rolling rain indicators, water balance, drought status and deviation.

All windows read the monthly rain of one site label ordered by month; frames
count rows, not calendar months, so a missing month reaches further back.
Points that share a label share one sequence; ties on the month are broken by
the rest of the site key so the result is repeatable.  Sequences are cut into
blocks of rows, each with a copy of the rows that its first frames reach back to,
so no task holds all points of a label such as that of unknown sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chuvisco.functions.decimals import ratio_rounded, scaled_quotient, shift_places, typed
from chuvisco.operators.ordering import number_rows
from chuvisco.schemas import (
    ATTENTION_BELOW_MM,
    CRITICAL_BELOW_MM,
    EVAPOTRANSPIRATION_MM,
    MONTHLY_COLUMNS,
    SITE_KEY,
    STATUS_ATTENTION,
    STATUS_CRITICAL,
    STATUS_NORMAL,
)

RAIN = "chuva_total_mm"


_REACH = 11  # how many earlier rows the longest frame holds
BLOCK_ROWS = 100_000
CHANGED = "_changed"


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ["mes", *SITE_KEY[1:]]]


def label_sequence() -> Window:
    """Months of one site label, ordered by month then the rest of the site key."""
    return Window.partitionBy("nome_localidade").orderBy(*_order())


def rolling_sum(months: int, sequence: Window | None = None) -> Column:
    frame = (sequence or label_sequence()).rowsBetween(-(months - 1), Window.currentRow)
    return typed(F.round(F.sum(RAIN).over(frame), 1), 14, 1)


def rain_delta(sequence: Window | None = None) -> Column:
    return typed(F.col(RAIN) - F.lag(RAIN).over(sequence or label_sequence()), 14, 1)


def rolling_mean(months: int, sequence: Window | None = None) -> Column:
    frame = (sequence or label_sequence()).rowsBetween(-(months - 1), Window.currentRow)
    return typed(scaled_quotient(F.sum(RAIN).over(frame), F.count(RAIN).over(frame), 1, 1), 14, 1)


def water_balance(rain: Column | None = None) -> Column:
    rain = F.col(RAIN) if rain is None else rain
    return typed(rain - F.lit(EVAPOTRANSPIRATION_MM), 14, 1)


def water_status(rain: Column | None = None) -> Column:
    """CRÍTICO below 80 mm, ATENÇÃO below 120 mm, else NORMAL, NULL rain included."""
    rain = F.col(RAIN) if rain is None else rain
    return (F.when(rain < CRITICAL_BELOW_MM, F.lit(STATUS_CRITICAL))
            .when(rain < ATTENTION_BELOW_MM, F.lit(STATUS_ATTENTION))
            .otherwise(F.lit(STATUS_NORMAL)))


def deviation_pct(rain: Column, mean: Column) -> Column:
    """(rain - mean) / mean * 100 to one place, exactly; NULL unless mean > 0."""
    numerator = (rain - mean) * 10000
    denominator = mean * 10
    value = shift_places(ratio_rounded(numerator, denominator), 1)
    return typed(F.when((mean > 0) & rain.isNotNull(), value), 14, 1)


def with_trends(monthly: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Monthly aggregates with the eight trend columns, in gold monthly order.

    The rows are numbered in order of their sequences, which stores them once, and
    cut into blocks of ``block_rows`` (11 at least).  If ``monthly`` marks rows in a
    boolean column ``_changed``, the result tells there which rows' windows hold one.
    """
    numbered = number_rows(monthly, [F.col("nome_localidade").asc_nulls_first(), *_order()], "_place")
    own = F.floor(F.col("_place") / block_rows)
    reached = F.floor((F.col("_place") + _REACH) / block_rows)
    blocks = numbered.withColumn("_own", own).withColumn("_block", F.explode(F.sequence(own, reached)))
    sequence = Window.partitionBy("nome_localidade", "_block").orderBy("_place")
    changed = [F.max(CHANGED).over(sequence.rowsBetween(-_REACH, 0)).alias(CHANGED)] if CHANGED in monthly.columns else []
    staged = blocks.select(
        *[c for c in blocks.columns if c != CHANGED],
        rolling_sum(3, sequence).alias("chuva_acum_3m_mm"),
        rolling_sum(6, sequence).alias("chuva_acum_6m_mm"),
        rolling_sum(12, sequence).alias("chuva_acum_12m_mm"),
        rain_delta(sequence).alias("chuva_delta_mm"),
        water_balance().alias("balanco_hidrico_mm"),
        rolling_mean(12, sequence).alias("chuva_media_12m_mm"),
        water_status().alias("status_hidrico"),
        *changed,
    ).where("_block = _own")
    return staged.select(
        *[c for c in MONTHLY_COLUMNS if c != "desvio_vs_media_12m_pct"],
        deviation_pct(F.col(RAIN), F.col("chuva_media_12m_mm")).alias("desvio_vs_media_12m_pct"),
        *[CHANGED for _ in changed],
    )


def daily_sorted(daily: DataFrame) -> DataFrame:
    """Gold daily read newest day first."""
    return daily.orderBy(F.col("data_medicao").desc())


def monthly_sorted(monthly: DataFrame) -> DataFrame:
    """Gold monthly by site label ascending, newest month first."""
    return monthly.orderBy(F.col("nome_localidade").asc_nulls_first(), F.col("mes").desc())
