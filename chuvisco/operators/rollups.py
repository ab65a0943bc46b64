"""Daily and monthly gold aggregates.

Daily rows come from one ``groupBy(site key, data_medicao)`` over silver; monthly
rows from one ``groupBy(site key, mes)`` over the rounded daily rows, so a
monthly mean is the unweighted mean of daily means.  Daily aggregates are built
from mergeable partials (sums, counts, extremes), which lets incremental and
streaming refreshes combine old and new rows exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.functions.decimals import exact_mean, scaled_quotient, typed
from chuvisco.schemas import DAILY_COLUMNS, SILVER_SCALE, SITE_KEY

DAILY_KEY = SITE_KEY + ["data_medicao"]
MONTHLY_KEY = SITE_KEY + ["mes"]

# Daily means: output column, silver input, output precision and scale.
DAILY_MEANS = [
    ("temperatura_media_c", "temperatura_c", 6, 1),
    ("temperatura_sensacao_media_c", "temperatura_sensacao_c", 6, 1),
    ("umidade_media_pct", "umidade_pct", 5, 1),
    ("orvalho_medio_c", "orvalho_c", 6, 1),
    ("vento_velocidade_media_ms", "vento_velocidade_ms", 6, 1),
    ("pressao_media_mb", "pressao_mb", 8, 1),
    ("radiacao_media_wm2", "radiacao_wm2", 8, 1),
]
# Daily extremes: output column, silver input, "max" or "min", precision, scale.
DAILY_EXTREMES = [
    ("temperatura_max_c", "temperatura_c", "max", 6, 1),
    ("temperatura_min_c", "temperatura_c", "min", 6, 1),
    ("umidade_max_pct", "umidade_pct", "max", 5, 1),
    ("umidade_min_pct", "umidade_pct", "min", 5, 1),
    ("vento_rajada_max_ms", "vento_rajada_ms", "max", 6, 1),
]
# Daily totals: output column, silver input, rounding places, precision.
DAILY_TOTALS = [
    ("chuva_total_mm", "chuva_mm", 2, 12),
    ("radiacao_total_wm2", "radiacao_wm2", 0, 12),
]


def daily_partial_aggregates() -> list[Column]:
    """Mergeable per-day aggregates of silver rows."""
    aggs: list[Column] = []
    for out, src, _, _ in DAILY_MEANS:
        aggs += [F.sum(src).alias(f"sum_{out}"), F.count(src).alias(f"n_{out}")]
    for out, src, how, _, _ in DAILY_EXTREMES:
        aggs.append((F.max(src) if how == "max" else F.min(src)).alias(out))
    for out, src, _, _ in DAILY_TOTALS:
        aggs.append(F.sum(src).alias(f"sum_{out}"))
    aggs.append(F.count_if(F.col("chuva_mm") > 0).alias("horas_com_chuva"))
    aggs.append(F.count(F.lit(1)).alias("horas_com_dados"))
    return aggs


def daily_partials(silver: DataFrame) -> DataFrame:
    """Per site key and date: sums, counts and extremes of the silver measures."""
    return silver.groupBy(*DAILY_KEY).agg(*daily_partial_aggregates())


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Combine several partial rows of the same site key and date into one."""
    aggs: list[Column] = []
    for out, _, _, _ in DAILY_MEANS:
        aggs += [F.sum(f"sum_{out}").alias(f"sum_{out}"), F.sum(f"n_{out}").alias(f"n_{out}")]
    for out, _, how, _, _ in DAILY_EXTREMES:
        aggs.append((F.max(out) if how == "max" else F.min(out)).alias(out))
    for out, _, _, _ in DAILY_TOTALS:
        aggs.append(F.sum(f"sum_{out}").alias(f"sum_{out}"))
    aggs.append(F.sum("horas_com_chuva").alias("horas_com_chuva"))
    aggs.append(F.sum("horas_com_dados").alias("horas_com_dados"))
    return partials.groupBy(*DAILY_KEY).agg(*aggs)


def daily_from_partials(partials: DataFrame) -> DataFrame:
    """The 22 gold daily columns from partial aggregates, rounded once."""
    cols: dict[str, Column] = {k: F.col(k) for k in DAILY_KEY}
    for out, src, p, s in DAILY_MEANS:
        cols[out] = typed(
            scaled_quotient(F.col(f"sum_{out}"), F.col(f"n_{out}"), SILVER_SCALE[src], s), p, s)
    for out, _, _, p, s in DAILY_EXTREMES:
        cols[out] = typed(F.col(out), p, s)
    for out, _, places, p in DAILY_TOTALS:
        cols[out] = typed(F.round(F.col(f"sum_{out}"), places), p, places)
    cols["horas_com_chuva"] = F.col("horas_com_chuva").cast("long")
    cols["horas_com_dados"] = F.col("horas_com_dados").cast("long")
    return partials.select(*[cols[c].alias(c) for c in DAILY_COLUMNS])


def gold_daily(silver: DataFrame) -> DataFrame:
    """One row per site key and local date (22 columns)."""
    return daily_from_partials(daily_partials(silver))


def monthly_aggregates(daily: DataFrame) -> DataFrame:
    """The 13 monthly aggregate columns of gold monthly, from gold daily rows."""
    with_month = daily.withColumn("mes", F.trunc("data_medicao", "month"))
    return with_month.groupBy(*MONTHLY_KEY).agg(
        typed(F.round(F.sum("chuva_total_mm"), 1), 12, 1).alias("chuva_total_mm"),
        typed(exact_mean(F.col("chuva_total_mm"), 2, 1), 12, 1).alias("chuva_media_diaria_mm"),
        F.count_if(F.col("chuva_total_mm") > 0).cast("long").alias("dias_com_chuva"),
        typed(exact_mean(F.col("temperatura_media_c"), 1, 1), 6, 1).alias("temperatura_media_c"),
        typed(F.max("temperatura_max_c"), 6, 1).alias("temperatura_max_c"),
        typed(F.min("temperatura_min_c"), 6, 1).alias("temperatura_min_c"),
        typed(exact_mean(F.col("umidade_media_pct"), 1, 1), 5, 1).alias("umidade_media_pct"),
        typed(exact_mean(F.col("vento_velocidade_media_ms"), 1, 1), 6, 1).alias("vento_medio_ms"),
        typed(F.max("vento_rajada_max_ms"), 6, 1).alias("vento_rajada_max_ms"),
        typed(F.round(F.sum("radiacao_total_wm2"), 0), 14, 0).alias("radiacao_total_wm2"),
        F.count(F.lit(1)).cast("long").alias("dias_com_dados"),
    )
