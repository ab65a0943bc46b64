"""A manifest of a dataset as a hash tree, and proofs that a row belongs to it.

Every row is a leaf, the SHA-256 of its fields.  The leaves of a source ascend by
id; each run of three nodes has a parent, the hash of their digests, until one
node is left: the source's subroot.  Subroots, ordered by source, form a tree of
the same kind under the root.

Trees are built in blocks of 3**8 neighbouring nodes, one task each.  A parent
keeps a copy of its hash state before each child slot, so that a changed child is
folded in by resuming that state with the new digest and the siblings to its
right.  Block tops form the next, much smaller table; once the root is known, the
siblings above each block are handed back down to it.

Repeated rows are leaves of their own.  Rows without source or id come first.  An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chuvisco.operators.ordering import number_rows
from chuvisco.session import new_run_folder

ARITY = 3
BLOCK_LEVELS = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

NODE_COLUMNS = ["tree", "position", "total", "digest"]
NODE_SCHEMA = "tree long, position long, total long, digest string"
PATH_SCHEMA = "tree long, position long, subroot string, root string, lefts array<string>, rights array<string>"
PROOF_SCHEMA = ("doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
                "folded_root string, verified boolean")


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 of a row's fields, each ``-`` if null, else its byte count, a colon and its text."""
    parts = []
    for name in FIELDS:
        text = replaced.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Block:
    """Neighbouring nodes and their ancestors, with the hash state before each child slot."""

    def __init__(self, digests: list[str], total: int, levels: int):
        self.levels = [[digest.encode() for digest in digests]]
        self.states: list[list] = []
        whole = total <= ARITY**levels  # the block is the rest of its tree, which ends at one node
        while len(self.levels[-1]) > 1 if whole else len(self.states) < levels:
            below, above, states = self.levels[-1], [], []
            for first in range(0, len(below), ARITY):
                state = hashlib.sha256()
                for child in below[first : first + ARITY]:
                    states.append(state.copy())
                    state.update(child)
                above.append(state.hexdigest().encode())
            self.levels.append(above)
            self.states.append(states)

    def top(self) -> bytes:
        return self.levels[-1][0]

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """Digests left and right of the node's path, from its own level to the top."""
        found = []
        for nodes in self.levels[:-1]:
            first = place - place % ARITY
            found.append((b"".join(nodes[first:place]), b"".join(nodes[place + 1 : first + ARITY])))
            place //= ARITY
        return found

    def fold(self, place: int, digest: bytes, siblings: list[tuple[bytes, bytes]]) -> bytes:
        """The top if the node at ``place`` were ``digest``."""
        for states, (_, right) in zip(self.states, siblings, strict=True):
            digest = resume(states[place], digest, right)
            place //= ARITY
        return digest


def resume(state, digest: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(digest + right)
    return state.hexdigest().encode()


def _climb(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """A block's top as a node of the next table."""
    nodes = nodes.sort_values("position")
    tree, position, total = (int(nodes[c].iloc[0]) for c in ("tree", "position", "total"))
    top = Block(nodes.digest.tolist(), total, levels).top().decode()
    return pd.DataFrame([(tree, position // ARITY**levels, -(-total // ARITY**levels), top)],
                        columns=["tree", "position", "total", "digest"])


def _hand_down(nodes: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The siblings of every node up to the root, given those above its block."""
    nodes, upper = nodes.sort_values("position"), above.iloc[0]
    block = Block(nodes.digest.tolist(), int(nodes.total.iloc[0]), levels)
    rows = []
    for place, node in enumerate(nodes.itertuples()):
        own = block.siblings(place)
        rows.append((node.tree, node.position, upper.subroot, upper.root,
                     [left.decode() for left, _ in own] + list(upper.lefts),
                     [right.decode() for _, right in own] + list(upper.rights)))
    return pd.DataFrame(rows, columns=["tree", "position", "subroot", "root", "lefts", "rights"])


def _prove(leaves: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The proof of every leaf, and the root that its claimed digest leads to."""
    leaves, upper = leaves.sort_values("position"), above.iloc[0]
    block = Block(leaves.digest.tolist(), int(leaves.total.iloc[0]), levels)
    rest = "".join(left + right for left, right in zip(upper.lefts, upper.rights, strict=True)).encode()
    higher = [(hashlib.sha256(left.encode()), right.encode())
              for left, right in zip(upper.lefts, upper.rights, strict=True)]
    proofs, folded = [], []
    for place, claimed in enumerate(leaves.claimed):
        own = block.siblings(place)
        proofs.append(hashlib.sha256(b"".join(left + right for left, right in own) + rest).hexdigest())
        digest = block.fold(place, claimed.encode(), own)
        for state, right in higher:
            digest = resume(state, digest, right)
        folded.append(digest.decode())
    return pd.DataFrame({"doc_id": leaves.doc_id, "leaf": leaves.digest, "subroot": upper.subroot, "root": upper.root,
                         "proof_sha256": proofs, "folded_root": folded,
                         "verified": [root == upper.root for root in folded]})


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("position") / ARITY**levels).cast("long").alias("block"))


def _tables_to_top(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, then the stored tables of block tops, the last of them with one node per tree."""
    tables = [nodes]
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        folder = new_run_folder(nodes.sparkSession, "manifest")
        _blocks(tables[-1].select(*NODE_COLUMNS), levels).applyInPandas(
            lambda block: _climb(block, levels), NODE_SCHEMA).write.parquet(folder)
        tables.append(nodes.sparkSession.read.parquet(folder))
        largest = -(-largest // ARITY**levels)
    return tables


def _paths(tables: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """Siblings above every node of the first table, from those above the last."""
    for nodes in reversed(tables):
        top = _blocks(nodes.select(*NODE_COLUMNS), levels).cogroup(top.groupBy("tree", "position")).applyInPandas(
            lambda block, above: _hand_down(block, above, levels), PATH_SCHEMA)
    return top


def prove_rows(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every leaf's digests up to the root, its proof, and whether its claimed digest leads there.

    ``leaves`` holds ``doc_id``, ``source``, ``leaf`` (the digest the manifest was built
    from) and ``claimed`` (the digest of the row as it is now).
    """
    leaves = leaves.select("source", "doc_id", "leaf", "claimed")
    numbered = number_rows(leaves, [F.col(c).asc_nulls_first() for c in leaves.columns])
    sources = numbered.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("total"))
    trees = number_rows(sources, [F.col("first")], "tree").select(
        F.col("source").alias("tree_source"), "first", "total", "tree")
    placed = numbered.join(trees, F.col("source").eqNullSafe(F.col("tree_source"))).select(
        "tree", (F.col("number") - F.col("first")).alias("position"), "total", F.col("leaf").alias("digest"),
        F.col("doc_id").cast("string").alias("doc_id"), "claimed")
    tables = _tables_to_top(placed, block_levels)
    # The subroots are the nodes of one more tree, whose positions follow the sources.
    one_tree = F.lit(0).cast("long").alias("tree")
    subroots = tables[-1].select(one_tree, F.col("tree").alias("position"),
                                 F.lit(trees.count()).cast("long").alias("total"), "digest")
    upper = _tables_to_top(subroots, block_levels)
    nothing = F.array().cast("array<string>")
    root = upper[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"),
                            F.col("digest").alias("root"), nothing.alias("lefts"), nothing.alias("rights"))
    above = _paths(upper[:-1], root, block_levels).select("position", "root", "lefts", "rights").join(
        subroots.select("position", "digest"), "position").select(
        F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"),
        "root", "lefts", "rights")
    over_blocks = _paths(tables[1:-1], above, block_levels).groupBy("tree", "position")
    proofs = _blocks(placed, block_levels).cogroup(over_blocks).applyInPandas(
        lambda block, above: _prove(block, above, block_levels), PROOF_SCHEMA)
    return proofs.withColumn("doc_id", F.col("doc_id").cast("long"))


def manifest(documents: DataFrame) -> DataFrame:
    """Leaf, subroot, root and proof of every document as it stands."""
    leaf = leaf_digest()
    return prove_rows(documents.select("doc_id", "source", leaf.alias("leaf"), leaf.alias("claimed"))).drop(
        "folded_root", "verified")
