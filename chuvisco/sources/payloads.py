"""Parsing archive responses: one JSON document per response, parsed once.

A body is parsed into a VARIANT with ``try_parse_json``; text that is not JSON
(a cut-off transfer, an HTML error page) becomes NULL instead of a row of NULLs,
and every later field lookup reads the parsed value.  ``hourly`` holds parallel
arrays; a response is *loaded* when its ``time`` array is non-empty and every
other array has the same length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.schemas import BRONZE_COLUMNS, VARIABLES

OUTCOME_LOADED = "loaded"
OUTCOME_EMPTY = "empty"
OUTCOME_FAILED = "failed"

# Bytes of response text that one task parses.
TASK_BYTES = 8 << 20


def body_bytes() -> Column:
    """Bytes of text in all bodies of a group."""
    return F.coalesce(F.sum(F.octet_length("body").cast("long")), F.lit(0))


def dealt_for_parsing(responses: DataFrame, size: int, *key: str) -> DataFrame:
    """``responses``, with ``size`` bytes of bodies in all, dealt by ``key`` over tasks of about ``TASK_BYTES``.

    JSON compresses so well that Spark, which goes by the size of files, would have a few
    tasks parse everything.
    """
    # A hash of the key, as Spark drops a repartition by columns that the rows are dealt by already.
    return responses.repartition(max(1, math.ceil(size / TASK_BYTES)), F.xxhash64(*key))


def _object(value: Column, path: str = "$") -> Column:
    """The JSON object at ``path`` as a map of parsed values; NULL if not an object."""
    return F.try_variant_get(value, path, "map<string,variant>")


def _array_length(value: Column) -> Column:
    return F.array_size(F.try_variant_get(value, "$", "array<variant>"))


def _whole_document(body: Column) -> Column:
    """The parsed JSON value that a body consists of; NULL if anything else follows or precedes it.

    The parser stops after the first complete value, so the body is parsed as one
    of two members of an object: text after its value leaves other members.
    """
    framed = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')))
    members = F.array(F.lit("body"), F.lit("end"))
    return F.transform(F.array(framed), lambda value: F.when(
        F.array_sort(F.map_keys(_object(value))) == members, F.try_variant_get(value, "$.body", "variant")))[0]


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Responses with parsed fields: ``doc``, ``top``, ``hourly``, ``n_hours``, ``ragged``.

    ``top`` is the top-level object (NULL when the body is not a JSON object),
    ``hourly`` the ``hourly`` object, ``n_hours`` the length of ``hourly.time``,
    ``ragged`` whether some array of ``hourly`` differs in length from ``time``.
    """
    # Parsing happens inside a generator: filters on the parsed fields cannot be
    # pushed below it, so each body is parsed exactly once.
    once = F.inline(F.array(F.struct(_whole_document(F.col("body")).alias("doc"))))
    parsed = responses.select("*", once).withColumn("top", _object(F.col("doc")))
    hourly = F.when(F.col("top").isNotNull(), _object(F.col("doc"), "$.hourly"))
    parsed = parsed.withColumn("hourly", hourly)
    time_len = _array_length(F.col("hourly")["time"])
    lengths = F.transform(F.map_values(F.col("hourly")), _array_length)
    ragged = F.when(
        F.col("hourly").isNotNull(),
        time_len.isNull() | F.exists(lengths, lambda n: n.isNotNull() & (n != time_len)),
    )
    all_empty = F.forall(lengths, lambda n: n.isNull() | (n == 0))
    return parsed.withColumn("n_hours", time_len.cast("int")).withColumn("ragged", ragged).withColumn(
        "all_empty", F.coalesce(all_empty, F.lit(True)))


def outcome(parsed: DataFrame) -> Column:
    """loaded, empty or failed, from the status and the parsed body."""
    ok = (F.col("status") == 200) & F.col("top").isNotNull()
    loaded = ok & F.col("hourly").isNotNull() & (F.col("n_hours") > 0) & ~F.col("ragged")
    empty = ok & (F.col("hourly").isNull() & ~F.array_contains(F.map_keys(F.col("top")), "hourly")
                  | (F.col("hourly").isNotNull() & F.col("all_empty")))
    return (F.when(F.coalesce(loaded, F.lit(False)), F.lit(OUTCOME_LOADED))
            .when(F.coalesce(empty, F.lit(False)), F.lit(OUTCOME_EMPTY))
            .otherwise(F.lit(OUTCOME_FAILED)))


def classify(responses: DataFrame) -> DataFrame:
    """Parsed responses with ``outcome`` and ``rows`` (hourly rows it yields)."""
    parsed = parse_bodies(responses)
    kind = outcome(parsed)
    rows = F.when(kind == OUTCOME_LOADED, F.col("n_hours")).otherwise(0).cast("long")
    # As with parsing, a generator keeps filters on the outcome from re-deriving it.
    return parsed.select("*", F.inline(F.array(F.struct(kind.alias("outcome"), rows.alias("rows")))))


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    return classify(responses).select("response_id", "outcome", "rows")


def loaded_responses(responses: DataFrame) -> DataFrame:
    """Only the loaded responses, parsed."""
    return classify(responses).where(F.col("outcome") == OUTCOME_LOADED)


def scalar(path: str, type_name: str) -> Column:
    return F.try_variant_get(F.col("doc"), path, type_name)


def raw_json_scan(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Top-level fields of status-200 bodies that are JSON objects, and the quarantine.

    Returns (documents, quarantine): quarantine lists status-200 responses whose
    body is not a JSON object, by ``response_id``.
    """
    parsed = parse_bodies(responses.where(F.col("status") == 200))
    variables = F.array_sort(F.filter(F.map_keys(F.col("hourly")), lambda k: k != "time"))
    has_time = F.array_contains(F.map_keys(F.col("hourly")), "time")
    documents = parsed.where(F.col("top").isNotNull()).select(
        "response_id",
        scalar("$.latitude", "double").alias("latitude"),
        scalar("$.longitude", "double").alias("longitude"),
        scalar("$.elevation", "double").alias("elevation"),
        scalar("$.timezone", "string").alias("timezone"),
        scalar("$.utc_offset_seconds", "bigint").alias("utc_offset_seconds"),
        F.when(has_time, F.col("n_hours")).cast("int").alias("n_hours"),
        variables.alias("variables"),
    )
    quarantine = parsed.where(F.col("top").isNull()).select("response_id", "received_at", "body")
    return documents, quarantine


def _variable(name: str) -> Column:
    return F.try_variant_get(F.col("doc"), f"$.hourly.{name}", "array<double>")


def hourly_positions(loaded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per position of ``hourly.time``: ``pos``, ``time`` and the ten variables.

    The arrays are zipped into one array of structs and expanded with ``inline``,
    so each output row carries only its own cells.  An absent variable is replaced
    by an array of NULLs of the same length before zipping, so it gives NULL cells
    instead of dropping the response; a NULL inside one array stays in its cell.
    """
    times = F.try_variant_get(F.col("doc"), "$.hourly.time", "array<string>")
    arrays = loaded.select(
        *keep,
        times.alias("time"),
        *[_variable(v).alias(f"_{v}") for v in VARIABLES],
        scalar("$.latitude", "double").alias("latitude"),
        scalar("$.longitude", "double").alias("longitude"),
        scalar("$.elevation", "double").alias("elevation"),
        scalar("$.timezone", "string").alias("timezone"),
    )
    n = F.size(F.col("time"))
    filled = arrays.select(
        *keep, "latitude", "longitude", "elevation", "timezone",
        F.sequence(F.lit(0), n - 1).alias("pos"), "time",
        *[F.coalesce(F.col(f"_{v}"), F.array_repeat(F.lit(None).cast("double"), n)).alias(v)
          for v in VARIABLES],
    )
    zipped = filled.select(
        *keep, "latitude", "longitude", "elevation", "timezone",
        F.inline(F.arrays_zip(*[F.col(c) for c in ["pos", "time", *VARIABLES]])),
    )
    return zipped.select(
        *keep, F.col("pos").cast("int").alias("pos"), "time", *VARIABLES,
        "latitude", "longitude", "elevation", "timezone",
    )


def hourly_unnest(responses: DataFrame) -> DataFrame:
    rows = hourly_positions(loaded_responses(responses), ["response_id"])
    return rows.select("response_id", "pos", "time", *VARIABLES)


def payload_metadata(responses: DataFrame) -> DataFrame:
    rows = hourly_positions(loaded_responses(responses), ["response_id"])
    return rows.select("response_id", "pos", "latitude", "longitude", "elevation", "timezone")


def source_name(nome: Column, backfill: Column | bool = False) -> Column:
    """``wx_<nome>``, with ``_backfill`` for history loads; ``wx`` without a site."""
    suffix = F.when(F.lit(backfill) if isinstance(backfill, bool) else backfill, F.lit("_backfill")).otherwise("")
    return F.when(nome.isNull(), F.lit("wx")).otherwise(F.concat(F.lit("wx_"), nome, suffix))


def bronze_rows(loaded: DataFrame, sites: DataFrame, loaded_at: Column,
                backfill: Column | bool = False, keep: list[str] | None = None,
                positions: bool = False) -> DataFrame:
    """Bronze-shaped rows (17 columns, plus ``keep`` and optionally ``pos``) of loaded responses."""
    keep = keep or []
    named = loaded.join(sites.select("site_id", "nome"), "site_id", "left")
    named = named.withColumn("_loaded_at", loaded_at).withColumn(
        "_source", source_name(F.col("nome"), backfill))
    rows = hourly_positions(named, keep + ["_loaded_at", "_source"])
    return rows.select(*BRONZE_COLUMNS, *keep, *(["pos"] if positions else []))


def union_sites(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Every loaded response's rows, aligned by name; ``_loaded_at`` is its arrival."""
    return bronze_rows(loaded_responses(responses), sites, F.col("received_at"))


def lineage_stamp(responses: DataFrame, sites: DataFrame, load_time: str, mode: str) -> DataFrame:
    """Unnested rows stamped with one load instant and a source name from the site."""
    stamped = bronze_rows(loaded_responses(responses), sites, F.lit(load_time).cast("timestamp"),
                          backfill=(mode == "backfill"), keep=["response_id"], positions=True)
    return stamped.select("response_id", "pos", "_loaded_at", "_source")


def payload_schema_drift(responses: DataFrame, declared: list[str] | None = None) -> DataFrame:
    """Responses whose ``hourly`` keys differ from the declared list or whose arrays are ragged."""
    declared = declared or VARIABLES
    parsed = parse_bodies(responses.where(F.col("status") == 200))
    with_hourly = parsed.where(F.col("top").isNotNull() & F.array_contains(F.map_keys("top"), "hourly"))
    keys = F.coalesce(F.map_keys(F.col("hourly")), F.array().cast("array<string>"))
    names = F.array(*[F.lit(v) for v in declared])
    missing = F.array_sort(F.array_except(names, keys))
    extra = F.array_sort(F.filter(keys, lambda k: (k != "time") & ~F.array_contains(names, k)))
    drift = with_hourly.select(
        "response_id", missing.alias("missing"), extra.alias("extra"),
        F.coalesce(F.col("ragged"), F.lit(True)).alias("ragged"))
    return drift.where((F.size("missing") > 0) | (F.size("extra") > 0) | F.col("ragged"))


def json_leaves(documents: DataFrame) -> DataFrame:
    """One frontier step: (response_id, path, value) of every key of an object value."""
    entries = documents.select(
        "response_id", "path", F.explode(_object(F.col("value"))).alias("key", "child"))
    path = F.when(F.col("path").isNull(), F.col("key")).otherwise(F.concat_ws(".", "path", "key"))
    return entries.select("response_id", path.alias("path"), F.col("child").alias("value"))


def json_flatten(responses: DataFrame) -> DataFrame:
    """Dotted leaf paths of every status-200 JSON object body, arrays kept whole.

    Objects are expanded one level per step; each step's remaining objects are
    checkpointed to the session's checkpoint folder so later steps do not parse
    the bodies again.  The loop ends when no object is left to expand.
    """
    parsed = parse_bodies(responses.where(F.col("status") == 200)).where(F.col("top").isNotNull())
    frontier = parsed.select("response_id", F.lit(None).cast("string").alias("path"),
                             F.col("doc").alias("value"))
    leaves = []
    while True:
        entries = json_leaves(frontier)
        children = _object(F.col("value"))
        nested = children.isNotNull() & (F.size(children) > 0)
        leaves.append(entries.where(~nested).select(
            "response_id", "path", F.to_json(F.col("value")).alias("value_json")))
        frontier = entries.where(nested).checkpoint()
        if frontier.isEmpty():
            break
    result = leaves[0]
    for more in leaves[1:]:
        result = result.unionByName(more)
    return result
