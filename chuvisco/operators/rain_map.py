"""Rain measured at scattered grid points, spread over a regular grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.operators.audits import HOURS_A_DAY, hourly_rain

CELL_DEG = 0.25
REACH_DEG = 1.0


def point_rates(bronze: DataFrame) -> DataFrame:
    """(latitude, longitude, mes, rate): mean rain in mm a day over the hours that have rain data."""
    mean = F.sum("chuva_mm").cast("double") / F.count("chuva_mm")
    return hourly_rain(bronze).groupBy("latitude", "longitude", "mes").agg((HOURS_A_DAY * mean).alias("rate"))


def spread(rates: DataFrame) -> DataFrame:
    """(mes, latitude, longitude, chuva_mm_dia) of every cell centre with a point nearer than ``REACH_DEG``.

    A cell has the mean of these points, weighted by ((1 - d) / d)^2 at distance d in
    degrees, or the rate of the point that lies exactly at its centre.  Every point
    is sent to the few cells in its reach, where sums are merged before the shuffle.
    """
    def centres(column: str) -> Column:
        first, last = F.ceil((F.col(column) - REACH_DEG) / CELL_DEG), F.floor((F.col(column) + REACH_DEG) / CELL_DEG)
        return F.explode(F.sequence(first, last))

    reached = rates.select("*", centres("latitude").alias("row")).select("*", centres("longitude").alias("column"))
    north, east = F.col("row") * CELL_DEG - F.col("latitude"), F.col("column") * CELL_DEG - F.col("longitude")
    near = reached.withColumn("d", F.sqrt(north * north + east * east)).where(F.col("d") < REACH_DEG)
    share = (REACH_DEG - F.col("d")) / F.nullif(F.col("d"), F.lit(0.0))
    cells = near.withColumn("weight", share * share).groupBy("mes", "row", "column").agg(
        F.max(F.when(F.col("d") == 0, F.col("rate"))).alias("centre"), F.min("rate").alias("least"),
        F.max("rate").alias("most"), (F.sum(F.col("weight") * F.col("rate")) / F.sum("weight")).alias("mean"))
    # Rounding of the sums must not lead out of the range of the rates.
    between = F.greatest("least", F.least("most", "mean"))
    return cells.select("mes", (F.col("row") * CELL_DEG).alias("latitude"), (F.col("column") * CELL_DEG).alias("longitude"),
                        F.coalesce("centre", between).alias("chuva_mm_dia"))
