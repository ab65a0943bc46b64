"""Soil water and the comparison of answers with bronze, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from chuvisco.operators import reconciliation, soil
from chuvisco.schemas import BRONZE_SCHEMA

MONTHLY_SCHEMA = """nome_localidade string, latitude decimal(10,6), longitude decimal(10,6), elevacao_m decimal(8,1),
    fuso_horario string, mes date, chuva_total_mm decimal(12,1)"""
KEY = ("Lagoa", Decimal("-2.5"), Decimal("-48.5"), None, "America/Belem")


def monthly(spark, rain):
    """Monthly rows of one made-up site, from (year, month) and millimetres of rain."""
    rows = [(*KEY, dt.date(*month, 1), None if mm is None else Decimal(mm)) for month, mm in rain.items()]
    return spark.createDataFrame(rows, MONTHLY_SCHEMA)


def reserves(table):
    rows = soil.soil_water_reserve(table).orderBy("mes").collect()
    return [tuple(float(row[c]) for c in ("reserva_mm", "deficit_mm", "excedente_mm", "deficit_12m_mm")) for row in rows]


def test_soil_fills_empties_and_starts_again_after_a_gap(spark):
    table = monthly(spark, {(2023, 11): "150.5", (2023, 12): "0.0", (2024, 1): "10.0", (2024, 2): "130.0",
                            (2024, 3): None, (2024, 4): "20.0"})
    assert reserves(table) == [
        (200, 0, 30.5, 0), (80, 0, 0, 0), (0, 30, 0, 30), (10, 0, 0, 30), (100, 0, 0, 0)]


def test_deficit_is_summed_over_twelve_months(spark):
    table = monthly(spark, {(2023 + i // 12, i % 12 + 1): "0.0" for i in range(15)})
    sums = [row[3] for row in reserves(table)]
    assert sums[:3] == [0, 40, 160]
    assert sums[11:] == [40 + 10 * 120, 40 + 11 * 120, 12 * 120, 12 * 120]


def test_soil_of_an_empty_table(spark):
    assert reserves(monthly(spark, {})) == []


def bronze(spark, *rows):
    blank = dict.fromkeys(BRONZE_SCHEMA.fieldNames())
    return spark.createDataFrame([tuple({**blank, **row}.values()) for row in rows], BRONZE_SCHEMA)


def answers(spark, *bodies):
    """Made-up answers of the archive service, numbered from 1."""
    rows = [(i, 7, 200, json.dumps(body)) for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "response_id long, site_id long, status int, body string")


def test_answers_against_bronze(spark):
    times = ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00", None]
    hourly = {"time": times, "precipitation": [1.5, None, 2.0, 3.0]}
    point = {"latitude": -2.5, "longitude": -48.5}
    held = bronze(spark, {**point, "time": times[0], "precipitation": 1.5}, {**point, "time": times[0], "precipitation": 1.5},
                  {**point, "time": times[0], "precipitation": 9.0}, {**point, "time": times[1], "precipitation": 0.0},
                  {**point, "time": None, "precipitation": 3.0})
    hours = reconciliation.answered_hours(answers(
        spark, {**point, "hourly": hourly}, {"longitude": -48.5, "hourly": hourly}, {**point, "hourly": {"time": [None]}}), held)
    found = reconciliation.reconciled_answers(hours).orderBy("response_id").collect()
    assert [tuple(row) for row in found] == [(1, 7, 3, 1, 1, 1), (2, 7, 3, 0, 0, 3), (3, 7, 0, 0, 0, 0)]
    lost = reconciliation.lost_hours(hours).orderBy("response_id", "time").collect()
    assert [(row["response_id"], row["time"], row["precipitation"]) for row in lost] == [
        (1, times[2], 2.0), (2, times[0], 1.5), (2, times[1], None), (2, times[2], 2.0)]
