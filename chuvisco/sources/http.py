"""Fetching manifest URLs from the archive service, in parallel and rate-bounded.

The manifest is split into ``concurrency`` partitions and each partition fetches
its rows one after another with a pause between requests, so the service sees at
most ``concurrency`` requests at a time.  Fetching is side-effecting: write the
result once (every action or task retry would fetch again) and parse from
storage.  The transport is a parameter so the same job runs against recorded
answers.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FETCH_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


class Answer(NamedTuple):
    """What came back for one fetch; ``received_at`` is the time of the fetch unless told otherwise."""

    status: int | None = None
    body: str | None = None
    error: str | None = None
    received_at: datetime | None = None


# Takes a manifest row as a dict, the timeout in seconds and the headers.
Transport = Callable[[dict, float, dict], Answer]


def urllib_transport(row: dict, timeout: float, headers: dict) -> Answer:
    """GET ``row['url']``; any status but 200 is returned with its body, never raised."""
    request = urllib.request.Request(row["url"], headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return Answer(response.status, response.read().decode("utf-8", "replace"))
    except urllib.error.HTTPError as failure:
        return Answer(failure.code, failure.read().decode("utf-8", "replace"), f"HTTP {failure.code}")
    except Exception as failure:
        return Answer(error=f"{type(failure).__name__}: {failure}")


class FetchError(RuntimeError):
    """A strict fetch received an answer other than HTTP 200."""


def fetch(manifest: DataFrame, transport: Transport = urllib_transport, concurrency: int = 4,
          timeout: float = 30.0, pause: float = 1.0, token: str | None = None,
          strict: bool = False) -> DataFrame:
    """Fetch every manifest row's ``url``; adds ``status``, ``body``, ``error``, ``fetched_at``.

    By default failures are rows (no status, or a status other than 200) so a
    backfill can record them and go on; ``strict`` makes any of them fail the
    job instead, as a daily run that must not publish partial data wants.
    """
    headers = {"token": token} if token else {}
    schema = T.StructType(manifest.schema.fields + FETCH_FIELDS)
    columns = manifest.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            answers = []
            for row in batch.to_dict("records"):
                if not first and pause > 0:
                    time.sleep(pause)
                first = False
                answer = transport(row, timeout, headers)
                if strict and answer.status != 200:
                    raise FetchError(f"HTTP {answer.status} for {row['url']}: {answer.error or ''}")
                answers.append(answer._replace(received_at=answer.received_at or pd.Timestamp.now(tz="UTC")))
            out = batch[columns].copy()
            out["status"] = pd.array([a.status for a in answers], dtype="Int32")
            out["body"] = [a.body for a in answers]
            out["error"] = [a.error for a in answers]
            out["fetched_at"] = [a.received_at for a in answers]
            yield out

    return manifest.repartition(concurrency).mapInPandas(run, schema)
