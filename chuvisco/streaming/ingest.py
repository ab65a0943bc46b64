"""Continuous ingest: recorded responses read as a stream, appended to bronze once.

Each micro-batch is classified, and responses that the run has appended or recorded
as failed before are left out.  A micro-batch replayed after a restart, or a new
checkpoint over the same responses, therefore adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chuvisco.operators.ingest import appended_rows, as_fetches, failures
from chuvisco.sinks.lakehouse import Lakehouse
from chuvisco.sources.payloads import body_bytes, classify, dealt_for_parsing

STREAM_RUN = "stream"


def start_bronze_ingest(responses: DataFrame, sites: DataFrame, lake: Lakehouse, checkpoint: str,
                        run: str = STREAM_RUN, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of responses into ``lake``'s bronze."""

    def load(batch: DataFrame, batch_id: int) -> None:
        new = batch.join(lake.settled(run).select("response_id"), "response_id", "left_anti")
        size = batch.agg(body_bytes()).first()[0]
        parsed = as_fetches(classify(dealt_for_parsing(new, size, "response_id"))).persist()
        try:
            lake.append(appended_rows(parsed, sites), run)
            lake.record_failures(failures(parsed), run)
        finally:
            parsed.unpersist()

    writer = responses.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
