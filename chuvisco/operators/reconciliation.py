"""Comparing the hours of loaded answers with what bronze holds."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chuvisco.operators.clean import drop_null_time
from chuvisco.operators.history import HOUR_KEY
from chuvisco.schemas import VARIABLES
from chuvisco.sources.payloads import hourly_positions, loaded_responses


def answered_hours(responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every position of every loaded answer, with ``held`` and ``equal``.

    Bronze holds an hour if a row has its point and time, and an equal one if such a
    row also agrees in all measures, null only with null.  Both sides of bronze are
    distinct, so an hour meets one row of each, however often it was loaded.
    """
    hours = hourly_positions(loaded_responses(responses), ["response_id", "site_id"]).select(
        "response_id", "site_id", *HOUR_KEY, *VARIABLES)
    rows = drop_null_time(bronze)
    versions = rows.select(*HOUR_KEY, *VARIABLES).distinct().withColumn("equal", F.lit(True)).alias("version")
    same = [F.col(f"hour.{c}") == F.col(f"version.{c}") for c in HOUR_KEY]
    same += [F.col(f"hour.{v}").eqNullSafe(F.col(f"version.{v}")) for v in VARIABLES]
    compared = hours.alias("hour").join(versions, reduce(and_, same), "left").select("hour.*", "equal")
    held = rows.select(*HOUR_KEY).distinct().withColumn("held", F.lit(True))
    return compared.join(held, HOUR_KEY, "left").select(
        "response_id", "site_id", *HOUR_KEY, *VARIABLES,
        *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("held", "equal")])


def lost_hours(hours: DataFrame) -> DataFrame:
    """The hours, with their measures, that bronze does not hold."""
    return drop_null_time(hours).where(~F.col("held")).drop("held", "equal")


def reconciled_answers(hours: DataFrame) -> DataFrame:
    """How many hours of each answer bronze holds alike, holds otherwise, or has lost."""
    timed = F.col("time").isNotNull()
    return hours.groupBy("response_id", "site_id").agg(
        F.count("time").alias("hours"), F.count_if(timed & F.col("equal")).alias("hours_equal"),
        F.count_if(timed & F.col("held") & ~F.col("equal")).alias("hours_different"),
        F.count_if(timed & ~F.col("held")).alias("hours_lost"))
