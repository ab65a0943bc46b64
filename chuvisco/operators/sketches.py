"""Approximate per-label statistics with mergeable sketches.

Both aggregates build a small sketch per task and merge sketches after the
shuffle, so a label holding most of the rows costs one sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chuvisco.functions.decimals import typed
from chuvisco.functions.labels import with_site_label
from chuvisco.operators.clean import drop_null_time

QUANTILES = [0.5, 0.9, 0.99]
# Relative rank error of percentile_approx is 1/accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_rain_quantiles(daily: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the daily rain totals per site label."""
    rain = daily.where(F.col("chuva_total_mm").isNotNull())
    q = rain.groupBy("nome_localidade").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("chuva_total_mm", QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "nome_localidade", "n",
        *[typed(F.col("_q")[i], 12, 2).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_distinct_hours(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct grid-point hours per site label."""
    labelled = with_site_label(drop_null_time(bronze).select("latitude", "longitude", "time"), sites)
    return labelled.groupBy("nome_localidade").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64("latitude", "longitude", "time"), DISTINCT_RSD)
        .cast("double").alias("distinct_hours"),
    )
