"""Data-quality checks, the run gate, table profiles and load audits."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six not-null rules: layer name and column.
BRONZE_RULES = [("bronze", "_loaded_at"), ("bronze", "time")]
SILVER_RULES = [("silver", "medido_em"), ("silver", "data_medicao")]
GOLD_DAILY_RULES = [("gold_daily", "data_medicao")]
GOLD_MONTHLY_RULES = [("gold_monthly", "mes")]

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def null_counts(table: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per rule with its failures, from a single aggregation of ``table``."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, (_, c) in enumerate(rules)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"_{i}").cast("long").alias("failures"))
        for i, (t, c) in enumerate(rules)
    ])).alias("r")).select("r.*")
    return stacked.withColumn("passed", F.col("failures") == 0)


def watch_nulls(table: DataFrame, rules: list[tuple[str, str]]) -> tuple[DataFrame, Observation]:
    """``table``, and the nulls of each rule's column, counted when its rows are next computed."""
    counted = Observation(f"nulls-{uuid.uuid4().hex}")
    return table.observe(counted, *[F.count_if(F.col(column).isNull()).alias(column) for _, column in rules]), counted


def null_report(spark: SparkSession, watched: list[tuple[Observation, list[tuple[str, str]]]]) -> DataFrame:
    """One row per rule of the watched tables with its failures."""
    return spark.createDataFrame([(table, column, counted.get[column], counted.get[column] == 0)
                                  for counted, rules in watched for table, column in rules], CHECK_SCHEMA)


class QualityGateError(RuntimeError):
    """A gating check failed, so downstream tables were not written."""

    def __init__(self, message: str, outcomes: list | None = None):
        super().__init__(message)
        self.outcomes = outcomes or []


@dataclass
class GateOutcome:
    layer: str
    checked: bool
    failures: int | None
    outcome: str


GATE_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("checked", T.BooleanType()),
    T.StructField("failures", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def total_failures(checks: DataFrame) -> int:
    """Sum of failures of a small check report (one row per rule)."""
    return int(checks.agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0])


def gate_report(spark: SparkSession, outcomes: list[GateOutcome]) -> DataFrame:
    return spark.createDataFrame([(o.layer, o.checked, o.failures, o.outcome) for o in outcomes],
                                 GATE_SCHEMA)


def column_profile(table: DataFrame) -> DataFrame:
    """Every column's position, simple type name and non-null count, with row count."""
    fields = table.schema.fields
    counts = table.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.col(f"`{f.name}`")).alias(f"_{i}") for i, f in enumerate(fields)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_{i}").cast("long").alias("non_null"),
                 F.col("_rows").cast("long").alias("rows"))
        for i, f in enumerate(fields)
    ])).alias("p")).select("p.*")
    return stacked


def preview(table: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` bronze rows in a fixed order (time, point, load, then the rest)."""
    lead = ["time", "latitude", "longitude", "_loaded_at"]
    rest = [c for c in table.columns if c not in lead]
    order = [F.col("time").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in lead[1:] + rest]
    return table.orderBy(*order).limit(n)


def _nfc(labels):
    import unicodedata
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalized_label(label):
    """Label in composed Unicode form without surrounding white space (a vectorized helper)."""
    from pyspark.sql.functions import pandas_udf
    nfc = pandas_udf(_nfc, "string")
    return F.trim(nfc(label))


def label_collisions(sites: DataFrame) -> DataFrame:
    """Catalog sites whose label needs cleaning or collides with another site's label.

    Labels are compared after composing accents (NFC) and trimming; a site is
    reported when its stored label differs from that form or when the form is
    shared by several sites.
    """
    normalized = sites.select("site_id", "nome", "label", normalized_label(F.col("label")).alias("normalized"))
    shared = normalized.groupBy("normalized").agg(F.count(F.lit(1)).alias("sites_sharing"))
    report = normalized.join(shared, "normalized").select(
        "site_id", "nome", "label", "normalized", "sites_sharing",
        (F.col("label") != F.col("normalized")).alias("needs_cleaning"))
    return report.where((F.col("sites_sharing") > 1) | F.col("needs_cleaning"))


LABEL_COLLISIONS_SQL = """
WITH n AS (SELECT site_id, nome, label, trim(nfc_normalize(label)) AS normalized FROM sites),
s AS (SELECT normalized, count(*) AS sites_sharing FROM n GROUP BY normalized)
SELECT n.site_id, n.nome, n.label, n.normalized, s.sites_sharing, n.label <> n.normalized AS needs_cleaning
FROM n JOIN s USING (normalized)
WHERE s.sites_sharing > 1 OR n.label <> n.normalized
"""
