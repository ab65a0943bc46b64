"""Quality of texts as perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of order four over code
points.  N-grams are counted over all trusted texts, and the tables of all orders
are distributed: they grow with the corpus and are only ever joined.  Documents
are gathered into blocks of compressed pieces; each block looks up its distinct
n-grams once, which are far fewer than its characters.  A text is rejected when its perplexity lies
above what the trusted texts of its language reach, measured by their quantiles.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.session import new_run_folder, work_root

ORDER = 4
PRIOR_SYMBOLS = 40
SPREADS_ABOVE = 8.0
PIECE_CHARS = 1 << 20
BLOCK_CHARS = 1 << 24
# Three code points of 21 bits fit into the number of a context.
CODE_BITS = 21
REPEATED_WORD = "\x01"

GRAM = ["context", "symbol"]
PIECE_SCHEMA = "block long, doc_ids array<long>, rows binary"
GRAM_SCHEMA = "block long, context long, symbol long, n long"
SCORE_SCHEMA = "row_key long, doc_id long, lang string, surprise double, size long"


def mark_repeats(text: str) -> str:
    """The text with every word that equals the word before it, and the space between, as one mark."""
    words = text.split()
    if not any(map(eq, words, words[1:])):
        return text
    return "".join([words[0], *(REPEATED_WORD if a == b else " " + b for a, b in zip(words, words[1:], strict=False))])


def distinct_grams(texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """(distinct n-grams, which of them every character ends, characters of each text)."""
    marked = [mark_repeats(text) if text else "" for text in texts]
    pad = " " * (ORDER - 1)
    codes = np.frombuffer("".join(pad + text for text in marked).encode("utf-32-le", "surrogatepass"),
                          dtype=np.uint32).astype(np.int64)
    sizes = np.array([len(text) for text in marked], dtype=np.int64)
    before = np.where(codes == ord(REPEATED_WORD), ord(" "), codes)  # else a run of repeats would explain itself
    # Each text's characters, without the padding before them.
    at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1) * (ORDER - 1), sizes)
    context = np.zeros(len(at), dtype=np.int64)
    for back in range(ORDER - 1, 0, -1):
        context = context << CODE_BITS | before[at - back]
    number, contexts = pd.factorize(context)
    which, grams = pd.factorize(number << CODE_BITS | codes[at])
    return pd.DataFrame({"context": contexts[grams >> CODE_BITS], "symbol": grams & (1 << CODE_BITS) - 1}), which, sizes


def pieces(texts: list[str | None]) -> Iterator[slice]:
    """Places of the texts in order, in runs of about ``PIECE_CHARS`` characters."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text or "") > PIECE_CHARS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text or "")
    if texts:
        yield slice(first, len(texts))


def packed(rows: pd.DataFrame) -> bytes:
    """Rows as one compressed Arrow stream."""
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def _in_blocks(documents: DataFrame, table: str) -> DataFrame:
    """The documents as pieces (``PIECE_SCHEMA``), about ``BLOCK_CHARS`` characters to a block.

    They are stored as ``table`` in buckets of blocks, so that later steps join to them without moving them.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size = 0, BLOCK_CHARS
        for batch in batches:
            texts = batch["text"].tolist()
            for piece in pieces(texts):
                if size >= BLOCK_CHARS:
                    block, size = uuid.uuid4().int >> 65, 0
                size += sum(len(text or "") for text in texts[piece])
                rows = batch.iloc[piece]
                yield pd.DataFrame({"block": [block], "doc_ids": [rows["doc_id"].dropna().astype("int64").tolist()],
                                    "rows": [packed(rows)]})

    spark = documents.sparkSession
    stored = documents.select(_row_key().alias("row_key"), F.col("doc_id").cast("long"), "lang", "text").mapInPandas(
        gather, PIECE_SCHEMA)
    stored.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option(
        "path", new_run_folder(spark, table)).saveAsTable(table)
    return spark.table(table)


def _block_grams(stored: pd.DataFrame, trusted: pd.DataFrame) -> pd.DataFrame:
    """The distinct n-grams of a block, and how often its trusted texts hold each."""
    found = []
    for data in stored["rows"]:
        rows = unpacked(data)
        grams, which, sizes = distinct_grams(rows["text"].tolist())
        counted = np.repeat(rows["doc_id"].isin(trusted["doc_id"]).to_numpy(), sizes)
        found.append(grams.assign(n=np.bincount(which[counted], minlength=len(grams))))
    grams = pd.concat(found).groupby(GRAM, sort=False, as_index=False)["n"].sum()
    return grams.assign(block=stored["block"].iloc[0] if len(stored) else 0)[["block", *GRAM, "n"]]


def _discount(table: DataFrame) -> Column:
    """Modified Kneser-Ney discount of the count ``n``, from how many n-grams occur one to four times."""
    seen = table.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).head()
    n1, n2, n3, n4 = (max(1, k) for k in seen)
    y = n1 / (n1 + 2 * n2)
    taken = [min(max(k - (k + 1) * y * more / less, 0.1), k) for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.when(F.col("n") == 1, taken[0]).when(F.col("n") == 2, taken[1]).otherwise(taken[2])


def log_probabilities(grams: DataFrame) -> DataFrame:
    """(context, symbol, n, log): log-probability of each n-gram, where ``n`` is its count in trusted text or 0."""
    orders = [grams.where("n > 0")]
    for kept in range(ORDER - 2, -1, -1):  # a lower order counts in how many different contexts a gram continues
        shorter = F.col("context").bitwiseAND((1 << CODE_BITS * kept) - 1)
        orders.insert(0, orders[0].groupBy(shorter.alias("context"), "symbol").agg(F.count("*").alias("n")).checkpoint())
    found = grams.withColumn("p", F.lit(1 / (orders[0].count() + 1)))
    for length, table in enumerate(orders):
        taken = _discount(table)
        contexts = table.groupBy(F.col("context").alias("part")).agg(
            F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("backoff"))
        seen = table.select(F.col("context").alias("part"), "symbol", (F.col("n") - taken).alias("left"))
        if length == 0:
            seen = F.broadcast(seen)  # a row for each code point at most
        if length <= 1:
            contexts = F.broadcast(contexts)  # likewise
        part = F.col("context").bitwiseAND((1 << CODE_BITS * length) - 1)
        found = found.select(*GRAM, "n", "p", part.alias("part")).join(seen, ["part", "symbol"], "left").join(
            contexts, "part", "left").select(*GRAM, "n", (
                F.coalesce(F.col("left") / F.col("total"), F.lit(0.0))
                + F.coalesce("backoff", F.lit(1.0)) * F.col("p")).alias("p"))
    return found.select(*GRAM, "n", F.log("p").alias("log"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.col("lang").isNull(), "lang", "text")


def _surprise(stored: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """Summed surprise and number of characters of each text of a block, whose n-grams are all in ``model``."""
    found = [pd.DataFrame(columns=[field.split()[0] for field in SCORE_SCHEMA.split(", ")])]
    for data in stored["rows"]:
        rows = unpacked(data)
        grams, which, sizes = distinct_grams(rows["text"].tolist())
        logs = grams.merge(model[[*GRAM, "log"]], on=GRAM, how="left")["log"].to_numpy()
        sums = np.concatenate([[0.0], np.cumsum(logs[which])])
        ends = np.cumsum(sizes)
        found.append(rows[["row_key", "doc_id", "lang"]].assign(surprise=sums[ends - sizes] - sums[ends], size=sizes))
    return pd.concat(found[1:] or found)


def _trusted(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")


def score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(row_key, doc_id, lang, perplexity) of every document, stored.

    The model learns from all documents that ``labels`` (doc_id, quality) marks
    with quality 1.  Short texts are drawn towards the perplexity of these.
    """
    spark = documents.sparkSession
    work_root(spark)
    table = f"text_blocks_{uuid.uuid4().hex}"
    stored = _in_blocks(documents, table)
    trusted = _trusted(stored.select(F.col("block").alias("home"), F.explode("doc_ids").alias("doc_id")), labels)
    folder = new_run_folder(spark, "block-grams")
    stored.groupBy("block").cogroup(trusted.groupBy("home")).applyInPandas(_block_grams, GRAM_SCHEMA).write.parquet(folder)
    grams = spark.read.parquet(folder)
    model = log_probabilities(grams.groupBy(*GRAM).agg(F.sum("n").alias("n")).checkpoint()).checkpoint()
    usual = model.agg(-F.sum(F.col("n") * F.col("log")) / F.greatest(F.sum("n"), F.lit(1))).head()[0] or 0.0
    looked_up = grams.join(model, GRAM).select(F.col("block").alias("home"), *GRAM, "log")
    found = stored.groupBy("block").cogroup(looked_up.groupBy("home")).applyInPandas(_surprise, SCORE_SCHEMA)
    perplexity = F.exp((F.col("surprise") + PRIOR_SYMBOLS * usual) / (F.col("size") + PRIOR_SYMBOLS))
    folder = new_run_folder(spark, "perplexities")
    found.select("row_key", "doc_id", "lang", perplexity.alias("perplexity")).write.parquet(folder)
    spark.sql(f"DROP TABLE {table}")
    return spark.read.parquet(folder)


def language_limits(scores: DataFrame, labels: DataFrame) -> dict[str | None, float]:
    """The greatest perplexity accepted for each language, from the quantiles of its trusted texts."""
    quantiles = _trusted(scores, labels).groupBy("lang").agg(
        F.percentile_approx("perplexity", [0.5, 0.99], 10_000).alias("q")).collect()
    return {row["lang"]: row["q"][0] + SPREADS_ABOVE * (row["q"][1] - row["q"][0]) for row in quantiles}


def _judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    scores = score(documents, labels)
    limits = language_limits(scores, labels)
    limit = F.lit(max(limits.values(), default=float("inf")))
    for language, greatest in limits.items():
        limit = F.when(F.col("lang").eqNullSafe(F.lit(language)), greatest).otherwise(limit)
    return scores.withColumn("max_perplexity", limit).withColumn("kept", F.col("perplexity") <= F.col("max_perplexity"))


def rate_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, max_perplexity and kept of every document.

    Null and empty texts have the usual perplexity and are kept, as they hold
    nothing to object to.  A language without trusted texts has the widest limit
    of the others, and without any trusted text everything is kept.
    """
    return _judged(documents, labels).drop("row_key")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, columns unchanged."""
    rejected = _judged(documents, labels).where(~F.col("kept")).select("row_key")
    return documents.join(rejected, _row_key() == rejected["row_key"], "left_anti")
