"""The gold daily table maintained from bronze read as a stream.

Silver rows are grouped by site key and date into mergeable partials (sums,
counts, extremes) held in Spark's state store.  No watermark is set, so a row
updates its day however late it arrives; state holds one small row per site-day
(the RocksDB state store provider is chosen when the session names none, so
state lives on local disk rather than in executor memory).  Each micro-batch emits the
updated site-days in full, and only the months they belong to are rewritten in
the gold table, so a replayed micro-batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chuvisco.operators import clean, rollups
from chuvisco.schemas import DAILY_COLUMNS, DAILY_SCHEMA
from chuvisco.sinks.lakehouse import create_table, replace_partitions

PART = "part"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _month(column: str = "data_medicao"):
    return F.date_format(F.col(column), "yyyy-MM")


def create_gold_daily(spark: SparkSession, table: str, path: str) -> None:
    """The gold daily table that the rollup maintains, one partition per month."""
    create_table(spark, table, path, DAILY_SCHEMA, [PART])


def start_daily_rollup(bronze: DataFrame, sites: DataFrame, gold: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``gold`` (a table name) from a streaming DataFrame of bronze rows."""
    spark = bronze.sparkSession
    if spark.conf.get(STATE_PROVIDER_KEY, None) in (None, ""):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    silver = clean.silver_hourly(bronze, sites)
    partials = rollups.daily_partials(silver)

    def merge(updated: DataFrame, batch_id: int) -> None:
        fresh = rollups.daily_from_partials(updated).withColumn(PART, _month()).persist()
        try:
            touched = [r[0] for r in fresh.select(PART).distinct().collect()]
            stored = spark.table(gold).where(F.col(PART).isin(touched))
            keep = stored.join(fresh.select(*rollups.DAILY_KEY), [
                stored[k].eqNullSafe(fresh[k]) for k in rollups.DAILY_KEY], "left_anti")
            replace_partitions(keep.select(*DAILY_COLUMNS, PART).unionByName(fresh), gold)
        finally:
            fresh.unpersist()

    writer = (partials.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
