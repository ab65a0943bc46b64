"""Hard negatives: rows of another label that an anchor finds almost as near as its positives.

Scores are inner products of integer vectors.  An anchor's positives are its best
rows of the same label; each positive sets a window of scores, and the best rows of
other labels inside it are the negatives.  Ties go to the smaller id.

Rows are dealt to shards of bounded size, and each shard meets all anchors in blocks.
A shard is indexed by a cover tree.  Every vector gets one more component that makes
all norms equal, so that a large inner product is a small distance; the covering
radius of a node then bounds the scores below it.  A search leaves out the nodes
outside its window, visits the most promising leaves first, computes their scores
exactly and stops where no leaf left can improve what it holds.

Rows with a null label, or a null, missing or non-finite component take no part.
Shorter vectors count as followed by zeros.  A repeated row counts once.  An anchor
without positives, or without rows in a window, gives no rows there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
SHARD_ROWS = 8192
BLOCK_ANCHORS = 16_384
LEAF_ROWS = 64
FIRST_LEAVES = 8

FOUND_SCHEMA = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows that take part: ``vec_id``, ``label`` and the vector in whole steps of 1/256."""
    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()
                            & ~F.exists("embedding", broken)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return matrix


def _exact(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products; by floats wherever these hold every partial sum exactly."""
    bound = np.sqrt((left.astype(float) ** 2).sum(1).max(initial=0) * (right.astype(float) ** 2).sum(1).max(initial=0))
    if bound < 2**52:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


@dataclass
class Node:
    centre: int
    radius: float
    children: list[int]
    rows: np.ndarray | None = None


class CoverTree:
    """Nested balls over the rows of a matrix, halving in radius from level to level."""

    def __init__(self, vectors: np.ndarray):
        plain = vectors.astype(float)
        norms = (plain**2).sum(1)
        self.norm = norms.max(initial=0.0)
        self.points = np.column_stack([plain, np.sqrt(np.maximum(self.norm - norms, 0))])
        self.nodes: list[Node] = []
        if len(vectors):
            rows = np.arange(len(vectors))
            self._grow(rows, self._distances(0, rows))

    def _distances(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return np.where(rows == centre, 0, np.sqrt(np.maximum(
            2 * self.norm - 2 * self.points[rows] @ self.points[centre], 0)))

    def _grow(self, rows: np.ndarray, distances: np.ndarray) -> int:
        """Add the node of ``rows`` around the first of them and everything below it."""
        node = Node(int(rows[0]), float(distances.max()), [])
        place = len(self.nodes)
        self.nodes.append(node)
        if len(rows) <= LEAF_ROWS:
            node.rows = rows
            return place
        if node.radius < 1e-3 + 1e-6 * np.sqrt(self.norm):
            # Equal vectors: nothing to separate, so the leaves follow the ids.
            for start in range(0, len(rows), LEAF_ROWS):
                part = slice(start, start + LEAF_ROWS)
                node.children.append(self._grow(rows[part], distances[part]))
            return place
        small = []
        while len(rows):
            near = distances <= node.radius / 2
            if near.sum() > LEAF_ROWS // 4:
                node.children.append(self._grow(rows[near], distances[near]))
            else:
                small.append(rows[near])
            rows = rows[~near]
            if len(rows):
                distances = self._distances(rows[0], rows)
        # Balls of few rows share leaves around the node's own centre.
        small = np.concatenate(small) if small else rows
        for start in range(0, len(small), LEAF_ROWS):
            part = small[start : start + LEAF_ROWS]
            node.children.append(len(self.nodes))
            self.nodes.append(Node(node.centre, float(self._distances(node.centre, part).max()), [], part))
        return place

    def bounds(self, node: Node, queries: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each query can have with a row below ``node``."""
        whole = norms + self.norm
        centre = np.sqrt(np.maximum(whole - 2 * queries @ self.points[node.centre, :-1], 0))
        slack = 1e-6 * whole + 1e-3
        nearest, farthest = np.maximum(centre - node.radius, 0), centre + node.radius
        return (whole - farthest**2) / 2 - slack, (whole - nearest**2) / 2 + slack

    def leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[list[Node], np.ndarray]:
        """Leaves that some window reaches, and the best score inside it that each may hold (-inf: none)."""
        norms = (queries**2).sum(1)
        found, best = [], []
        open_nodes = [(0, np.arange(len(queries)))] if self.nodes else []
        while open_nodes:
            place, asking = open_nodes.pop()
            node = self.nodes[place]
            least, most = self.bounds(node, queries[asking], norms[asking])
            reached = (most >= low[asking]) & (least <= high[asking])
            asking = asking[reached]
            if not len(asking):
                continue
            if node.rows is None:
                open_nodes += [(child, asking) for child in node.children]
                continue
            promise = np.full(len(queries), -np.inf)
            promise[asking] = np.minimum(most[reached], high[asking])
            found.append(node)
            best.append(promise)
        return found, np.array(best).reshape(len(found), len(queries))


@dataclass
class Shard:
    """Candidates in ascending order of id, with their tree."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    tree: CoverTree

    def search(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, same: bool, low: np.ndarray,
               high: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places (-1: none) and scores of the first ``count`` rows in each query's window, best first."""
        places = np.full((len(queries), count), -1)
        scores = np.full((len(queries), count), np.iinfo(np.int64).min)
        leaves, promise = self.tree.leaves(queries.astype(float), low, high)
        if not leaves:
            return places, scores
        # Every query sees its most promising leaves first, and then those that can still improve its worst row.
        ranks = (-promise).argsort(axis=0, kind="stable").argsort(axis=0, kind="stable")
        for wave in (ranks < FIRST_LEAVES, ranks >= FIRST_LEAVES):
            for leaf, able, first in zip(leaves, promise, wave, strict=True):
                asking = np.flatnonzero(first & (able > -np.inf) & (able >= scores[:, -1]))
                if not len(asking):
                    continue
                found = _exact(queries[asking], self.vectors[leaf.rows])
                fits = (self.labels[leaf.rows] == labels[asking, None]) == same
                fits &= (found >= low[asking, None]) & (found <= high[asking, None])
                fits &= self.ids[leaf.rows] != ids[asking, None]
                found = np.where(fits, found, np.iinfo(np.int64).min)
                both = np.hstack([scores[asking], found])
                where = np.hstack([places[asking], np.where(fits, leaf.rows, -1)])
                order = np.lexsort((where, ~both))[:, :count]
                scores[asking] = np.take_along_axis(both, order, 1)
                places[asking] = np.take_along_axis(where, order, 1)
        return places, scores


def _shard(rows: pd.DataFrame, width: int) -> Shard:
    rows = rows.assign(vector=rows.vector.map(tuple)).drop_duplicates(["vec_id", "label", "vector"])
    rows = rows.sort_values(["vec_id", "label", "vector"])
    vectors = _matrix(rows.vector, width)
    return Shard(rows.vec_id.to_numpy(), rows.label.to_numpy(), vectors, CoverTree(vectors))


def _best_in_shard(rows: pd.DataFrame, asked: pd.DataFrame, same: bool, count: int) -> pd.DataFrame:
    """The first ``count`` rows of a shard for each of the ``asked`` windows."""
    columns = [field.split()[0] for field in FOUND_SCHEMA.split(", ")]
    if not len(rows) or not len(asked):
        return pd.DataFrame([], columns=columns)
    width = max(rows.vector.map(len).max(), asked.vector.map(len).max())
    shard = _shard(rows, width)
    places, scores = shard.search(_matrix(asked.vector, width), asked.vec_id.to_numpy(), asked.label.to_numpy(), same,
                                  asked.low.to_numpy(), asked.high.to_numpy(), count)
    query, rank = np.nonzero(places >= 0)
    return pd.DataFrame({"anchor_id": asked.vec_id.to_numpy()[query], "positive_id": asked.positive_id.to_numpy()[query],
                         "positive_score": asked.positive_score.to_numpy()[query],
                         "found_id": shard.ids[places[query, rank]], "score": scores[query, rank]})


def _best(rows: DataFrame, asked: DataFrame, shards: int, blocks: int, same: bool, count: int) -> DataFrame:
    """The first ``count`` rows of the whole table for each of the ``asked`` windows."""
    def all_of(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    own = F.xxhash64("vec_id")
    candidates = rows.select("*", F.pmod(own, F.lit(shards)).cast("int").alias("shard"), all_of(blocks).alias("block"))
    anchors = asked.select("*", all_of(shards).alias("shard"), F.pmod(own, F.lit(blocks)).cast("int").alias("block"))
    found = candidates.groupBy("shard", "block").cogroup(anchors.groupBy("shard", "block")).applyInPandas(
        lambda near, asking: _best_in_shard(near, asking, same, count), FOUND_SCHEMA)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """The hard negatives of every anchor and positive, by rank.

    ``embeddings`` holds ``vec_id``, ``label`` and ``embedding``.  A negative's score lies
    between the two percentages of the positive's.
    """
    rows = usable(embeddings)
    anchors = rows.where(is_anchor).distinct().toDF("vec_id", "label", "vector")
    counts = embeddings.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    shards, blocks = 1 + counts["rows"] // SHARD_ROWS, 1 + counts["anchors"] // BLOCK_ANCHORS
    # No score reaches these bounds, as every vector's components are far smaller.
    unbounded = anchors.select("*", F.lit(None).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"),
                               F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high"))
    nearest = _best(rows, unbounded, shards, blocks, True, positives).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    windows = anchors.join(nearest, anchors.vec_id == nearest.anchor_id).select(
        "vec_id", "label", "vector", "positive_id", "positive_score",
        F.ceil(score * low_percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low"),
        F.floor(score * high_percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high"))
    return _best(rows, windows, shards, blocks, False, negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
