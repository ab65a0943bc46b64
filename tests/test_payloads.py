"""Payload queries against a brute-force reading of every recorded body."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import payload_reference as ref
from chuvisco.sources import payloads, tables
from chuvisco.sources.payloads import classify
from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def recorded(spark, source):
    return tables.api_responses(spark, source).collect()


def test_fetch_outcomes(spark, source, recorded):
    got = {r.response_id: (r.outcome, r.rows) for r in
           payloads.fetch_outcomes(tables.api_responses(spark, source)).collect()}
    want = {r.response_id: ref.outcome(r.status, r.body) for r in recorded}
    assert got == want


def test_hourly_unnest_and_metadata(spark, source, recorded):
    responses = tables.api_responses(spark, source)
    unnest = payloads.hourly_unnest(responses)
    meta = payloads.payload_metadata(responses)
    joined = unnest.join(meta, ["response_id", "pos"]).select(
        "response_id", "pos", "time", *ref.VARIABLES, "latitude", "longitude", "elevation", "timezone")
    got = Counter(tuple(r) for r in joined.collect())
    want = Counter((r.response_id, *row) for r in recorded for row in ref.rows(r.status, r.body))
    assert got == want
    assert unnest.count() == sum(ref.outcome(r.status, r.body)[1] for r in recorded)


def test_union_sites_and_lineage(spark, source, recorded):
    responses, sites = tables.api_responses(spark, source), tables.sites(spark, source)
    nome = {r.site_id: r.nome for r in sites.collect()}
    union = payloads.union_sites(responses, sites)
    assert union.columns[-2:] == ["_loaded_at", "_source"] and len(union.columns) == 17
    want = Counter()
    for r in recorded:
        for row in ref.rows(r.status, r.body):
            want[(row[1], f"wx_{nome[r.site_id]}" if r.site_id in nome else "wx")] += 1
    assert Counter((r.time, r._source) for r in union.collect()) == want
    stamped = payloads.lineage_stamp(responses, sites, "2025-03-01T12:00:00Z", "backfill")
    sources = {r._source for r in stamped.collect()}
    assert all(s.endswith("_backfill") or s == "wx" for s in sources)
    assert stamped.select(F.countDistinct("_loaded_at")).first()[0] == 1


def test_raw_json_scan_and_quarantine(spark, source, recorded):
    documents, quarantine = payloads.raw_json_scan(tables.api_responses(spark, source))
    ok = {r.response_id: ref.parse(r.body) for r in recorded if r.status == 200}
    got = {r.response_id: r for r in documents.collect()}
    assert set(got) == {k for k, v in ok.items() if v is not None}
    assert {r.response_id for r in quarantine.collect()} == {k for k, v in ok.items() if v is None}
    for rid, row in got.items():
        doc = ok[rid]
        hourly = doc.get("hourly")
        assert row.timezone == doc.get("timezone")
        assert row.latitude == ref._num(doc.get("latitude"))
        if isinstance(hourly, dict):
            assert row.variables == sorted(k for k in hourly if k != "time")
            assert row.n_hours == (len(hourly["time"]) if "time" in hourly else None)
        else:
            assert row.variables is None and row.n_hours is None


def test_schema_drift(spark, source, recorded):
    got = {r.response_id: (r.missing, r.extra, r.ragged) for r in
           payloads.payload_schema_drift(tables.api_responses(spark, source)).collect()}
    want = {}
    for r in recorded:
        doc = ref.parse(r.body) if r.status == 200 else None
        if doc is None or "hourly" not in doc or not isinstance(doc["hourly"], dict):
            continue
        hourly = doc["hourly"]
        missing = sorted(v for v in ref.VARIABLES if v not in hourly)
        extra = sorted(k for k in hourly if k != "time" and k not in ref.VARIABLES)
        times = hourly.get("time")
        ragged = not isinstance(times, list) or any(
            isinstance(v, list) and len(v) != len(times) for v in hourly.values())
        if missing or extra or ragged:
            want[r.response_id] = (missing, extra, ragged)
    assert got == want


def _canonical(value) -> str:
    """JSON text of a value with every number as a float, so 24 and 24.0 compare equal."""
    def walk(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return [walk(x) for x in v]
        return {k: walk(x) for k, x in v.items()}
    return json.dumps(walk(value), sort_keys=True)


def test_json_flatten(spark, source, recorded):
    got = Counter((r.response_id, r.path, _canonical(json.loads(r.value_json)))
                  for r in payloads.json_flatten(tables.api_responses(spark, source)).collect())
    want = Counter()
    for r in recorded:
        doc = ref.parse(r.body) if r.status == 200 else None
        if doc is None:
            continue
        for path, value in ref.leaves(doc):
            want[(r.response_id, path, _canonical(value))] += 1
    assert got == want


def test_made_up_bodies(spark):
    # Bodies made up for the test: a null inside an array, an absent variable,
    # ragged arrays, '{}', a cut-off body and an HTML error page.
    bodies = [
        (1, 200, '{"latitude": -2.42, "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"],'
                 ' "temperature_2m": [25.0, null], "precipitation": [1, 2]}}'),
        (2, 200, '{"hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [25.0]}}'),
        (3, 200, '{}'),
        (4, 200, '{"latitude": -2.42, "hourly": {"time": ["2024-01-01T00:00"'),
        (5, 500, '<html>upstream error</html>'),
        (6, 200, '{"latitude": 1.0}'),
    ]
    df = spark.createDataFrame([(i, 7, s, b) for i, s, b in bodies],
                               "response_id long, site_id long, status int, body string")
    outcomes = {r.response_id: r.outcome for r in payloads.fetch_outcomes(df).collect()}
    assert outcomes == {1: "loaded", 2: "failed", 3: "empty", 4: "failed", 5: "failed", 6: "empty"}
    rows = payloads.hourly_unnest(df).orderBy("pos").collect()
    assert [(r.pos, r.temperature_2m, r.precipitation, r.windspeed_10m) for r in rows] == [
        (0, 25.0, 1.0, None), (1, None, 2.0, None)]


def test_text_after_the_document_makes_a_body_fail(spark):
    good = '{"hourly":{"time":["2024-01-01T00:00"],"precipitation":[1.0]}}'
    # Deliberately corrupted bodies, made up for the test.
    bodies = [good, f" {good}\n", good + " <html>", good + good, good + "} x", good + ',"x":1', "", None]
    rows = [(i, 200, body) for i, body in enumerate(bodies)]
    got = classify(spark.createDataFrame(rows, "response_id long, status int, body string"))
    outcomes = {r.response_id: r.outcome for r in got.select("response_id", "outcome").collect()}
    assert [outcomes[i] for i in range(len(bodies))] == ["loaded"] * 2 + ["failed"] * 6
