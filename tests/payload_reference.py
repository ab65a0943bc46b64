"""A brute-force statement of the payload rules with Python's json module, for tests."""

from __future__ import annotations

import json

VARIABLES = ["temperature_2m", "apparent_temperature", "relativehumidity_2m", "dewpoint_2m",
             "precipitation", "windspeed_10m", "windgusts_10m", "winddirection_10m",
             "pressure_msl", "shortwave_radiation"]


def parse(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def outcome(status, body):
    doc = parse(body) if status == 200 else None
    if doc is None:
        return "failed", 0
    hourly = doc.get("hourly")
    if "hourly" not in doc:
        return "empty", 0
    if not isinstance(hourly, dict):
        return "failed", 0
    lengths = {k: len(v) for k, v in hourly.items() if isinstance(v, list)}
    if all(n == 0 for n in lengths.values()):
        return "empty", 0
    times = hourly.get("time")
    if not isinstance(times, list) or not times:
        return "failed", 0
    if any(n != len(times) for n in lengths.values()):
        return "failed", 0
    return "loaded", len(times)


def rows(status, body):
    kind, n = outcome(status, body)
    if kind != "loaded":
        return []
    doc = parse(body)
    hourly = doc["hourly"]
    out = []
    for i in range(n):
        values = []
        for v in VARIABLES:
            arr = hourly.get(v)
            x = arr[i] if isinstance(arr, list) else None
            values.append(None if x is None else float(x))
        out.append((i, hourly["time"][i], *values,
                    _num(doc.get("latitude")), _num(doc.get("longitude")), _num(doc.get("elevation")),
                    doc.get("timezone")))
    return out


def _num(x):
    return None if x is None else float(x)


def leaves(doc, prefix=None):
    for key, value in doc.items():
        path = key if prefix is None else f"{prefix}.{key}"
        if isinstance(value, dict) and value:
            yield from leaves(value, path)
        else:
            yield path, value
