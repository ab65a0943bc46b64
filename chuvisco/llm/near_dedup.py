"""Near duplicates by SetSketch registers, verified on full shingle sets.

Every text becomes a SetSketch: for each of 128 hash functions, the smallest
hash of the text's five-word shingles, truncated to an exponentially spaced
scale.  Documents that agree in one of 32 bands of four registers are
candidates.  Among candidates the registers estimate the Jaccard similarity by
maximum likelihood, jointly with the known set sizes; what may reach the
threshold is verified on the full sets, and documents linked directly or through
others form a component.

Texts with equal sets are one class from the start, so copies cost one row.
Candidate groups too large for one task are verified in blocks of documents,
dealt anew twice; then only what is not in a group's largest component is
compared with everything in the group.  No link is given up for being in a
large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chuvisco.llm.exact_dedup import keep_chosen
from chuvisco.llm.words import shingle_set, text_blocks, word_hashes
from chuvisco.operators.clusters import components
from chuvisco.session import new_run_folder

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
REGISTERS, BAND_REGISTERS = 128, 4
BASE, RATE = 1.001, 20.0
# Six standard errors of an estimate from 128 registers below the threshold.
PLAUSIBLE = SIMILAR_PERCENT / 100 - 6 * (0.75 * 0.25 / REGISTERS) ** 0.5
BLOCK_DOCUMENTS = 1000
DOCUMENTS_PER_TASK = 1000
COLUMNS_AT_ONCE = 2048
CELLS_AT_ONCE = 1 << 22

_FACTORS = np.random.Generator(np.random.PCG64(75)).integers(
    0, 2**31, REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, registers binary"
GROUP_SCHEMA = "hi long, lo long"


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes; merge two sets' registers by their element-wise maximum."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    step = CELLS_AT_ONCE // REGISTERS
    least = np.min([(short[None, i : i + step] * _FACTORS).min(axis=1) for i in range(0, len(short), step)], axis=0)
    waited = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(waited) / np.log(BASE)), 0, 2**16 - 1).astype("<u2")


def estimated_similarity(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of all pairs of sketches, given the sizes of their sets.

    With a base near 1 a register is greater in the first set with probability
    u - vJ, in the second with v - uJ, and equal with J, where u and v are the
    sets' shares of the summed sizes; the likelihood is greatest at the root of a
    quadratic equation.
    """
    above = np.stack([(row > sketches).sum(axis=1) for row in sketches]).astype(float)
    equal = sketches.shape[1] - above - above.T
    u = sizes[:, None] / (sizes[:, None] + sizes[None, :])
    v = 1 - u
    linear = (u**2 + v**2) * equal + v**2 * above + u**2 * above.T
    square = u * v * sketches.shape[1]
    return (linear - np.sqrt(np.maximum(linear**2 - 4 * square * u * v * equal, 0))) / (2 * square)


def common_shingles(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every set of the first list with every set of the second."""
    held = np.concatenate([*first, *second])
    rows = np.repeat(np.arange(len(first) + len(second)), [len(s) for s in (*first, *second)])
    _, columns, times = np.unique(held, return_inverse=True, return_counts=True)
    shared = times[columns] > 1
    numbers = np.cumsum(times > 1) - 1
    rows, columns = rows[shared], numbers[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = np.zeros((len(first), len(second)), dtype=np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE]))
        width = int(columns[part][-1]) - start + 1
        present = np.zeros((len(first) + len(second), width), dtype=np.float32)
        present[rows[part], columns[part] - start] = 1
        total += present[: len(first)] @ present[len(first) :].T
    return total


def similar(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets reach the threshold, exactly."""
    both = common_shingles(first, second).astype(np.int64)
    sizes = np.array([len(s) for s in first])[:, None] + np.array([len(s) for s in second])[None, :]
    return 100 * both >= SIMILAR_PERCENT * (sizes - both)


def smallest_reachable(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each id the smallest one that links lead to; ``linked`` is a symmetric matrix with a true diagonal."""
    reached = ids
    while True:
        step = np.where(linked, reached[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (step == reached).all():
            return reached
        reached = step


def text_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The shingle set of each text, with A-Z in lower case."""
    for _, block in text_blocks(texts, lower=True):
        hashes, offsets = word_hashes(block)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield shingle_set(hashes[start:end], SHINGLE_WORDS)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set and the registers; the last two null for empty sets."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), registers(s).tobytes())
                    if len(s) else (0, None, None) for s in text_sets(batch["text"].tolist())]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"]).assign(
                doc_id=batch["doc_id"].array)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(sketch, SKETCH_SCHEMA)


def candidate_links(classes: DataFrame) -> DataFrame:
    """(hi, lo): every class linked to the smallest one that agrees with it in a band."""
    width = 2 * BAND_REGISTERS
    keys = F.array(*[F.xxhash64(F.lit(band), F.substring("registers", band * width + 1, width))
                     for band in range(REGISTERS // BAND_REGISTERS)])
    banded = classes.select("doc_id", F.explode(keys).alias("key"))
    smallest = banded.groupBy("key").agg(F.min("doc_id").alias("lo"), F.count("*").alias("n")).where("n > 1")
    return banded.join(smallest, "key").where("doc_id > lo").select(F.col("doc_id").alias("hi"), "lo").distinct()


def _dealt(members: DataFrame, seed: int) -> DataFrame:
    """Members (doc_id, root, size, ...) with the block of their group and the task that works on it."""
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("size") / BLOCK_DOCUMENTS))
    return members.withColumn("block", block)


def _by_group(members: DataFrame, tasks: int, seed: int, link: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """(hi, lo) links within each group or block, from ``link``: a group's rows to the smallest linked ids."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby(["root", "block"]):
            if len(group) > 1:
                found.append(pd.DataFrame({"hi": group["doc_id"].to_numpy(), "lo": link(group)}))
        links = pd.concat(found) if found else pd.DataFrame({"hi": [], "lo": []})
        return links[links["hi"] != links["lo"]].astype("int64")

    dealt = _dealt(members, seed)
    task = F.when(F.col("size") > BLOCK_DOCUMENTS, F.xxhash64("root", "block")).otherwise(
        F.pmod(F.xxhash64("root"), F.lit(tasks)))
    return dealt.withColumn("task", task).groupBy("task").applyInPandas(work, GROUP_SCHEMA)


def _plausible(group: pd.DataFrame) -> np.ndarray:
    sketches = np.frombuffer(b"".join(group["registers"]), dtype="<u2").reshape(len(group), -1)
    linked = estimated_similarity(sketches, group["n_shingles"].to_numpy(dtype=float)) >= PLAUSIBLE
    np.fill_diagonal(linked, True)
    return smallest_reachable(group["doc_id"].to_numpy(), linked | linked.T)


def _verified(group: pd.DataFrame) -> np.ndarray:
    sets = list(text_sets(group["text"].tolist()))
    return smallest_reachable(group["doc_id"].to_numpy(), similar(sets, sets))


def _with_size(roots: DataFrame) -> DataFrame:
    sizes = roots.groupBy("root").agg(F.count("*").alias("size"))
    return roots.join(sizes, "root")


def _straggler_links(large: DataFrame, links: DataFrame) -> DataFrame:
    """Links between each large group's largest component and whatever lies outside it, and among the latter."""
    parts = large.join(components(links).withColumnRenamed("root", "part"), F.col("doc_id") == F.col("node"), "left")
    parts = parts.select("doc_id", "root", "size", "text", F.coalesce("part", "doc_id").alias("part"))
    counted = parts.groupBy("root", "part").agg(F.count("*").alias("n"))
    main = counted.groupBy("root").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("all"),
                                       F.max("n").alias("most"))
    outside = _dealt(parts.join(main, "root").where("all > most"), 3).withColumn(
        "alone", F.ceil((F.col("all") - F.col("most")) / BLOCK_DOCUMENTS).cast("int"))
    asked = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.col("alone")).cast("int")
    blocks = F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int")
    columns = ["root", "doc_id", "text"]
    everyone = outside.select(*columns, F.lit(False).alias("asks"), F.col("block").cast("int"),
                              F.explode(F.sequence(F.lit(0), F.col("alone") - 1)).alias("other"))
    askers = outside.where("part <> main").select(*columns, F.lit(True).alias("asks"), F.explode(
        F.sequence(F.lit(0), blocks - 1)).alias("block"), asked.alias("other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asking, others = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(asking) or not len(others):
            return pd.DataFrame({"hi": [], "lo": []}).astype("int64")
        linked = similar(list(text_sets(asking["text"].tolist())), list(text_sets(others["text"].tolist())))
        a, b = (ids["doc_id"].to_numpy()[at] for ids, at in zip((asking, others), np.nonzero(linked), strict=True))
        pairs = pd.DataFrame({"hi": np.maximum(a, b), "lo": np.minimum(a, b)})
        return pairs[pairs["hi"] != pairs["lo"]]

    return everyone.unionByName(askers).groupBy("root", "block", "other").applyInPandas(compare, GROUP_SCHEMA)


def verified_links(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """(hi, lo) links that lead from every class to all classes of its component."""
    spark = documents.sparkSession
    groups = _with_size(components(candidate_links(classes)).withColumnRenamed("node", "doc_id"))
    sketched = groups.join(classes, "doc_id").checkpoint()
    tasks = max(1, sketched.count() // DOCUMENTS_PER_TASK)
    plausible = components(_by_group(sketched.where(F.col("size") <= BLOCK_DOCUMENTS), tasks, 0, _plausible))
    wanted = _with_size(plausible.withColumnRenamed("node", "doc_id")).unionByName(
        sketched.where(F.col("size") > BLOCK_DOCUMENTS).select("root", "doc_id", "size"))
    folder = new_run_folder(spark, "near-duplicate-candidates")
    wanted.join(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id").write.parquet(folder)
    candidates = spark.read.parquet(folder)
    links = _by_group(candidates, tasks, 1, _verified).checkpoint()
    large = candidates.where(F.col("size") > BLOCK_DOCUMENTS)
    if large.isEmpty():
        return links
    links = links.unionByName(_by_group(large, tasks, 2, _verified)).checkpoint()
    return links.unionByName(_straggler_links(large, links))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included, and the document that has it is kept.  Null texts and texts without
    words have no shingles and are linked with nothing.  Rows that repeat an id
    share its component; rows without id stay alone and are kept.
    """
    sketches = sketch_documents(documents)
    folder = new_run_folder(documents.sparkSession, "set-sketches")
    sketches.write.parquet(folder)
    sketches = documents.sparkSession.read.parquet(folder)
    usable = sketches.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    classes = usable.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("one"),
                                            F.count("*").alias("n"))
    links = verified_links(documents, classes.select("one.*"))
    copied = classes.where("n > 1").select("set_key", F.col("one.doc_id").alias("class_id"))
    reached = components(links)
    member = sketches.join(copied, "set_key", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    component = F.coalesce("root", "class_id")
    return member.join(reached, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, columns unchanged.

    Rows are told apart by id and text, so different texts that share an id, or
    have none, are judged each by itself, and of repeated rows one stays.
    """
    key = F.xxhash64("doc_id", "text")
    rows = documents.select(key.alias("key"), "doc_id").distinct()
    groups = near_duplicates(documents.select(key.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    chosen = groups.join(rows, "key").groupBy("component_id").agg(first).select("first.key")
    return keep_chosen(documents, key, chosen)
