"""Tables of the pipeline under one root folder, registered in the session catalog.

* **Bronze** is append-only and partitioned by the ``run`` that appended the rows.  Besides
  its 17 declared columns every row keeps which answer it came from, so a job
  finds what it has already appended by an anti-join, and a rerun adds only the rest.
* **Answers** and **failures** keep what the archive service said to each fetch,
  and which fetches gave no rows.
* **Gold** tables are rebuilt in full into a new version folder; the catalog
  table is switched to it only when the write is complete, so readers see the
  old or the new table, never a mix.
* **Silver** is a view over the bronze table, so appended rows show up without
  rebuilding it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chuvisco.schemas import ANSWER_SCHEMA, BRONZE_COLUMNS, BRONZE_SCHEMA, FAILURE_SCHEMA, FETCH_LINEAGE
from chuvisco.session import new_run_folder

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def conform(batch: DataFrame, schema: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """``batch`` projected by name onto ``schema``: absent columns NULL, extra ones dropped."""
    present = set(batch.columns)
    return batch.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def create_table(spark: SparkSession, name: str, path: str, schema: T.StructType, parts: list[str]) -> None:
    """Create partitioned table ``name`` at ``path`` if absent, with the partitions already stored there."""
    if spark.catalog.tableExists(name):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    # Appending no rows makes the folder, and leaves alone what it holds.
    whole = T.StructType(schema.fields + [T.StructField(part, T.StringType()) for part in parts])
    spark.createDataFrame([], whole).write.mode("append").partitionBy(*parts).parquet(path)
    spark.sql(f"CREATE TABLE {name} ({columns}, {', '.join(f'`{part}` string' for part in parts)}) "
              f"USING parquet PARTITIONED BY ({', '.join(f'`{part}`' for part in parts)}) LOCATION '{_quote(path)}'")
    spark.catalog.recoverPartitions(name)


@contextmanager
def _only_partitions_written(spark: SparkSession) -> Iterator[None]:
    """Overwriting a table leaves the partitions alone that get no rows."""
    before = spark.conf.get(OVERWRITE_MODE, None)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.unset(OVERWRITE_MODE) if before is None else spark.conf.set(OVERWRITE_MODE, before)


def replace_partitions(rows: DataFrame, table: str) -> None:
    """Replace every partition of ``table`` that ``rows`` holds with exactly those rows.

    The rows are stored under the session's work folder first, so they may come from the
    table itself, and a job that ends while partitions are exchanged has lost nothing.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark, "partitions")
    target = spark.table(table)
    rows.select(*target.columns).write.parquet(folder)
    exchange_partitions(spark.read.schema(target.schema).parquet(folder), table)


def exchange_partitions(stored: DataFrame, table: str) -> None:
    """Like :func:`replace_partitions`, for rows that already lie in a work folder."""
    spark = stored.sparkSession
    with _only_partitions_written(spark):
        stored.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


class Lakehouse:
    """Bronze, silver and gold tables under ``root``; ``namespace`` prefixes schema names."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_schema = f"{namespace}bronze"
        self.silver_schema = f"{namespace}silver"
        self.gold_schema = f"{namespace}gold"
        self.bronze_table = f"{self.bronze_schema}.hourly_raw"
        self.answers_table = f"{self.bronze_schema}.answers"
        self.failures_table = f"{self.bronze_schema}.failures"
        self._created = False

    # -- catalog ---------------------------------------------------------------
    def ensure_schema(self, name: str) -> None:
        layer = name.split("_")[-1] if "_" in name else name
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{_quote(self.root)}/{layer}'")

    def create_bronze(self) -> None:
        """Create the bronze schema and its tables if absent."""
        if not self._created:
            self.ensure_schema(self.bronze_schema)
            stored = T.StructType(BRONZE_SCHEMA.fields + FETCH_LINEAGE.fields)
            for table, schema in ((self.bronze_table, stored), (self.failures_table, FAILURE_SCHEMA),
                                  (self.answers_table, ANSWER_SCHEMA)):
                create_table(self.spark, table, f"{self.root}/bronze/{table.split('.')[1]}", schema, ["run"])
            self._created = True

    def _append(self, rows: DataFrame, table: str, run: str) -> int:
        """Append ``rows`` by column name to the partition of ``run`` and return how many they were.

        The partition is named in the statement; were it a column of the rows, every task
        would sort all its rows by it before writing.
        """
        self.create_bronze()
        counted = Observation(f"append-{uuid.uuid4().hex}")
        stored = T.StructType([f for f in self.spark.table(table).schema.fields if f.name != "run"])
        rows.sparkSession.sql(
            f"INSERT INTO {table} PARTITION (run = '{_quote(run)}') SELECT * FROM {{rows}}",
            rows=conform(rows, stored).observe(counted, F.count(F.lit(1)).alias("rows")))
        return int(counted.get["rows"])

    def _run_rows(self, table: str, run: str) -> DataFrame:
        self.create_bronze()
        return self.spark.table(table).where(F.col("run") == run)

    # -- bronze ----------------------------------------------------------------
    def append(self, batch: DataFrame, run: str) -> int:
        """Append ``batch`` to bronze as rows of ``run``; returns the number of rows.

        Columns are matched by name.  Nothing is compared with what the table holds.
        """
        return self._append(batch, self.bronze_table, run)

    def run_rows(self, run: str) -> DataFrame:
        """The rows that ``run`` appended, with the 17 declared columns."""
        return self._run_rows(self.bronze_table, run).select(*BRONZE_COLUMNS)

    def bronze(self) -> DataFrame:
        """The bronze table with its 17 declared columns."""
        self.create_bronze()
        return self.spark.table(self.bronze_table).select(*BRONZE_COLUMNS)

    def bronze_rows(self) -> int:
        return self.bronze().count()

    # -- fetches ---------------------------------------------------------------
    def store_answers(self, answers: DataFrame, run: str) -> int:
        """Keep the answers of a run's fetches, each in the ``batch`` its row names."""
        return self._append(answers, self.answers_table, run)

    def answers(self, run: str) -> DataFrame:
        return self._run_rows(self.answers_table, run).drop("run")

    def record_failures(self, failures: DataFrame, run: str) -> int:
        """Keep the fetches of a run that gave no rows, and why."""
        return self._append(failures, self.failures_table, run)

    def failures(self, run: str) -> DataFrame:
        return self._run_rows(self.failures_table, run).drop("run")

    def settled(self, run: str) -> DataFrame:
        """Origin of everything that ``run`` has appended or recorded as failed."""
        names = FETCH_LINEAGE.fieldNames()
        return self._run_rows(self.bronze_table, run).select(*names).distinct().unionByName(
            self.failures(run).select(*names))

    # -- gold ------------------------------------------------------------------
    def publish(self, name: str, table: DataFrame, approve: Callable[[], None] | None = None) -> str:
        """Rebuild gold table ``name`` in full; readers switch once it is complete.

        ``approve`` is called before the switch; if it raises, the old table stays.
        """
        self.ensure_schema(self.gold_schema)
        qualified = f"{self.gold_schema}.{name}"
        path = f"{self.root}/gold/{name}/version-{uuid.uuid4().hex}"
        table.write.parquet(path)
        if approve:
            approve()
        if self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_quote(path)}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{_quote(path)}'")
        return qualified

    def gold(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.gold_schema}.{name}")

    # -- silver ----------------------------------------------------------------
    def publish_view(self, name: str, sql: str) -> str:
        """Create or replace view ``name`` in the silver schema from SQL text."""
        self.ensure_schema(self.silver_schema)
        qualified = f"{self.silver_schema}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {sql}")
        return qualified

    def register_source(self, name: str, path: str) -> str:
        """A view over a source Parquet path, so SQL views can refer to it by name."""
        self.ensure_schema(self.silver_schema)
        qualified = f"{self.silver_schema}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM parquet.`{path}`")
        return qualified


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str, mode: str) -> None:
    """Write ``df`` as catalog table ``name`` at ``path`` in ``overwrite`` or ``errorifexists`` mode.

    Overwrite replaces the old contents; ``errorifexists`` raises when the table
    exists and leaves it unchanged.
    """
    df.write.mode(mode).option("path", path).saveAsTable(name)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Write a batch to a schema-qualified table of a relational database over JDBC."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


class RawLanding:
    """Raw answers under ``folder``: one file for each site, and a note of the response it holds.

    Files lie in ``files/site_id=<id>``, notes in ``notes/site_id=<id>``.  Landing a
    site's answer replaces these two and leaves the other sites alone.  An answer that
    arrived before the one a file holds does not replace it.
    """

    NOTE = "response_id long, received_at timestamp, site_id long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def land(self, latest: DataFrame) -> None:
        """Write one file per site of ``latest`` (site_id, response_id, received_at, body)."""
        held = self.current().select("site_id", F.struct("received_at", "response_id").alias("held"))
        newer = latest.join(held, "site_id", "left").where(
            F.col("held").isNull() | (F.struct("received_at", "response_id") > F.col("held"))).select(*latest.columns)
        # The number is given as Spark would otherwise write all these small files in one task.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Noted last, so that a landing that was stopped is repeated by the next one.
        for name, columns, form in (("files", ["body"], "text"), ("notes", ["response_id", "received_at"], "parquet")):
            newer.select("site_id", *columns).repartition(tasks, "site_id").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("site_id").format(form).save(f"{self.folder}/{name}")

    def read_current(self) -> DataFrame:
        """Each site's current file as (site_id, response_id, received_at, body).

        A file is one whole JSON document (it may span many lines); a file that
        is not one JSON object fails the read, as a landed file must never be
        silently skipped.
        """
        texts = self.spark.read.schema("value string, site_id long").text(f"{self.folder}/files", wholetext=True)
        is_object = F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>").isNotNull()
        wrong = F.raise_error(F.concat(F.lit("landed file is not a JSON object: site "), F.col("site_id").cast("string")))
        return self.current().join(texts, "site_id").select(
            "site_id", "response_id", "received_at", F.when(is_object, F.col("value")).otherwise(wrong).alias("body"))

    def current(self) -> DataFrame:
        """(site_id, response_id, received_at) of the answer that each site's file holds."""
        notes = f"{self.folder}/notes"
        # Appending no rows makes the folder, and leaves alone what it holds.
        self.spark.createDataFrame([], self.NOTE).write.mode("append").partitionBy("site_id").parquet(notes)
        return self.spark.read.schema(self.NOTE).parquet(notes).select("site_id", "response_id", "received_at")
