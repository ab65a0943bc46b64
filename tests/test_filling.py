"""Hourly series filled from neighbours, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chuvisco.operators import filling
from chuvisco.schemas import BRONZE_SCHEMA, VARIABLES

# Made-up sites: b and c are equally near to a, and d is out of everyone's reach.
SITES = [(1, "a", -2.0, -48.0), (3, "b", -2.5, -48.0), (2, "c", -2.0, -47.5), (4, "d", -9.0, -48.0)]


def series(spark, rows):
    blank = dict.fromkeys(BRONZE_SCHEMA.fieldNames())
    table = spark.createDataFrame([tuple({
        **blank, "_source": source, "time": hour and f"2024-01-01T{hour}:00", "precipitation": rain,
        "_loaded_at": dt.datetime(2024, 2, load)}.values()) for source, hour, rain, load in rows], BRONZE_SCHEMA)
    sites = spark.createDataFrame(SITES, "site_id long, nome string, latitude double, longitude double")
    found = filling.fill_hours(filling.own_hours(table, sites), sites).orderBy("site_id", "medido_em").collect()
    return [(row["site_id"], row["medido_em"].hour, row["precipitation"], row["source_site_id"]) for row in found]


def test_missing_hours_come_from_the_nearest_site(spark):
    rows = [("wx_a", "00", 1.0, 1), ("wx_a_backfill", "00", 2.0, 2), ("wx_a", "00", None, 3), ("wx_a", "04", 5.0, 1),
            ("wx_a", "01", None, 1), ("wx_a", None, 7.0, 1), ("wx", "01", 9.0, 1),
            ("wx_b", "01", 0.1, 1), ("wx_b", "02", 0.2, 1), ("wx_c", "01", 0.3, 1),
            ("wx_d", "03", 8.0, 1)]
    expected = [(1, 0, 2.0, 1), (1, 1, 0.3, 2), (1, 2, 0.2, 3), (1, 3, None, None), (1, 4, 5.0, 1),
                (2, 1, 0.3, 2), (3, 1, 0.1, 3), (3, 2, 0.2, 3), (4, 3, 8.0, 4)]
    assert series(spark, rows) == expected
    assert series(spark, rows * 2) == expected


def test_no_hours(spark):
    assert series(spark, []) == []


def test_a_dense_catalog_is_not_asked_in_full(spark, tmp_path):
    # Made-up sites close together, all but the first of which hold hours 0 to 9 without a break.
    sites = spark.range(40).select(F.col("id").alias("site_id"), (F.col("id") * 0.01).alias("latitude"),
                                   F.lit(0.0).alias("longitude"))
    held = spark.range(40).select(F.col("id").alias("site_id"), F.lit(0).cast("long").alias("block"),
                                  F.when(F.col("id") == 0, 0b1000000001).otherwise(0b1111111111).cast("long").alias("held"))
    found = filling.givers(held, sites, str(tmp_path)).collect()
    assert sorted((row["medido_em"].hour, row["giver_id"]) for row in found) == [(hour, 1) for hour in range(1, 9)]
    assert len(list(tmp_path.glob("round-*"))) == 1


def test_hours_far_apart_and_before_1970(spark):
    rows = spark.createDataFrame(
        [(1, dt.datetime(1969, 12, 28, 5)), (1, dt.datetime(1970, 1, 3, 20)), (2, dt.datetime(1969, 12, 31, 23))],
        "site_id long, medido_em timestamp_ntz").select("*", *[F.lit(1.0).alias(v) for v in VARIABLES])
    sites = spark.createDataFrame(SITES, "site_id long, nome string, latitude double, longitude double")
    found = {row["medido_em"]: row["source_site_id"] for row in filling.fill_hours(rows, sites).where("site_id = 1").collect()}
    first = dt.datetime(1969, 12, 28, 5)
    assert found == {first + dt.timedelta(hours=h): {0: 1, 90: 2, 159: 1}.get(h) for h in range(160)}
