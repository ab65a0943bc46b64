"""The rain map, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from chuvisco.operators import rain_map
from chuvisco.schemas import BRONZE_SCHEMA


def mapped(spark, rows):
    """{(latitude, longitude): mm a day} from made-up rows (latitude, longitude, time, rain, day of the load)."""
    blank = dict.fromkeys(BRONZE_SCHEMA.fieldNames())
    table = spark.createDataFrame([tuple({
        **blank, "_source": "wx_a", "latitude": lat, "longitude": lon, "time": time, "precipitation": rain,
        "_loaded_at": dt.datetime(2024, 2, load)}.values()) for lat, lon, time, rain, load in rows], BRONZE_SCHEMA)
    return {(r["latitude"], r["longitude"]): r["chuva_mm_dia"] for r in rain_map.spread(rain_map.point_rates(table)).collect()}


def test_cells_weigh_the_points_around_them(spark):
    rows = [(0.0, 0.0, "2024-01-01T00:00", 1.0, 1), (0.0, 0.0, "2024-01-01T00:00", 0.5, 2), (0.0, 0.0, "2024-01-01T01:00", 0.0, 1),
            (0.0, 0.0, "2024-01-01T02:00", None, 1), (0.0, 0.0, None, 9.0, 1),
            (0.0, 0.75, "2024-01-01T00:00", 1.0, 1), (5.0, 5.0, "2024-01-01T00:00", None, 1)]
    cells = mapped(spark, rows)
    assert cells == mapped(spark, rows * 2)
    assert cells[0.0, 0.0] == 6.0 and cells[0.0, 0.75] == 24.0  # each point alone at its own centre
    assert cells[0.0, 0.25] == pytest.approx((6.0 * 9 + 24.0 * 1) / 10)
    assert cells[0.0, -0.75] == pytest.approx(6.0)
    assert (0.0, -1.0) not in cells and (5.0, 5.0) not in cells
    centres = [(i / 4, j / 4) for i in range(-8, 9) for j in range(-8, 12)]
    assert set(cells) == {c for c in centres if min(math.dist(c, (0, 0)), math.dist(c, (0, 0.75))) < 1}


def test_no_rain_data(spark):
    assert mapped(spark, []) == {}
