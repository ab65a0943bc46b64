"""The manifest against a plain recursive hash tree; all rows are made up."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chuvisco.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)]
    return digest(*fields)


def tree(nodes):
    """The root, and for every node the digests beside its path."""
    beside = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for node, place in enumerate(places):
            first = place - place % 3
            beside[node].append((nodes[first:place], nodes[place + 1 : first + 3]))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], beside


def fold(start, beside):
    for left, right in beside:
        start = digest(*left, start, *right)
    return start


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 1, "": 2, "a": 31, "é": 10, "b": 3, "B": 9}
    return [(i * 7 % 101 + 1000 * s, source, "en" if i % 3 else None, i if i % 5 else None,
             None if i % 11 == 5 else f"líne {i}\nnext\n", "x")
            for s, (source, count) in enumerate(sizes.items()) for i in range(count)]


def expected(rows):
    """doc_id to (leaf, subroot, root, proof, folded root) with line breaks lost from even ids."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [list(found) for _, found in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf(row, row[4]) for row in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    want = {}
    for group, (subroot, beside), higher in zip(groups, trees, above, strict=True):
        for row, own in zip(group, beside, strict=True):
            path = own + higher
            text = row[4].replace("\n", "") if row[4] and row[0] % 2 == 0 else row[4]
            want[row[0]] = (leaf(row, row[4]), subroot, root, digest(*[d for pair in path for side in pair for d in side]),
                            fold(leaf(row, text), path))
    return want


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_a_plain_tree(spark, rows, levels):
    documents = spark.createDataFrame(rows, SCHEMA)
    text = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", merkle.leaf_digest().alias("leaf"),
                              merkle.leaf_digest(text=text).alias("claimed"))
    got = merkle.prove_rows(leaves, levels).collect()
    want = expected(rows)
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want and len(got) == len(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert {r.verified for r in got} == {True, False}


def test_single_empty_and_repeated_rows(spark, rows):
    one = merkle.manifest(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root and one.proof_sha256 == digest()
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = merkle.manifest(spark.createDataFrame([rows[0], rows[5], rows[5], (None, "a", None, None, None, None)], SCHEMA))
    assert twice.count() == 4 and twice.select("root").distinct().count() == 1
