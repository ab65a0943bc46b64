"""Hard negatives against brute force over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chuvisco.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, shard string, rank long"


def rows_of(count, width, copies):
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(6, width))
    vectors = (centres[random_.integers(0, 6, count)] + random_.normal(size=(count, width)) * 0.4) / 3
    vectors[count - copies :] = vectors[0]
    return [(i, [float(np.float32(x)) for x in v], int(random_.integers(0, 4)), "x", 0) for i, v in enumerate(vectors)]


def brute_force(rows, every):
    found = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, *_ in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    want = set()
    for anchor in (i for i in found if i % every == 0):
        label, vector = found[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in found.items() if i != anchor)
        for score, positive in [s for s in scores if found[s[1]][0] == label][:5]:
            inside = [s for s in scores if found[s[1]][0] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            want |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(inside, 1)}
    return want


@pytest.mark.parametrize("shard_rows", [8192, 300])
def test_negatives_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard_rows)
    rows = rows_of(1500, 12, 400)
    rows += [(2000, None, 1, "x", 0), (2020, [1.0] * 12, None, "x", 0), (2040, [None] * 12, 1, "x", 0),
             (2060, [math.inf] * 12, 1, "x", 0), (2080, [math.nan] * 12, 1, "x", 0), (2100, [0.0] * 12, 2, "x", 0),
             (2120, [0.5] * 5, 3, "x", 0), (2140, [], 3, "x", 0), (2160, [-9.5] * 12, 9, "x", 0)]
    table = spark.createDataFrame([*rows, rows[20], rows[7]], SCHEMA)
    got = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows, 20)


def test_tree_covers_every_row_and_bounds_its_scores():
    vectors = np.array([v for _, v, *_ in rows_of(3000, 16, 700)])
    vectors = np.floor(vectors * 256).astype(int)
    tree = negatives.CoverTree(vectors)
    leaves = [node for node in tree.nodes if node.rows is not None]
    assert sorted(np.concatenate([leaf.rows for leaf in leaves])) == list(range(3000))
    queries = vectors[:50].astype(float)
    for leaf in leaves:
        low, high = tree.bounds(leaf, queries, (queries**2).sum(1))
        scores = queries @ vectors[leaf.rows].T
        assert (scores.min(1) >= low).all() and (scores.max(1) <= high).all() and len(leaf.rows) <= negatives.LEAF_ROWS


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).count() == 0
