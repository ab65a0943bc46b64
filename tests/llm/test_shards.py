"""Sharding keeps sizes equal, copies together and slots gapless; all rows are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from chuvisco.llm import shards

SCHEMA = "doc_id long, source string, lang string, text string, shard string, point long"


def documents(spark, count, copies=0):
    random_ = random.Random(3)
    texts = ["".join(random_.choices("abc é", k=random_.randint(0, 300))) for _ in range(count // 2)]
    rows = [(i, random_.choice(["hot", "hot", None, "b", "c"]), random_.choice(["pt", "en", None]),
             random_.choice([*texts, None]), "x", i) for i in range(count)]
    rows += [(count + i, f"s{i % 7}", None, "copied text " * 20, "x", i) for i in range(copies)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_sizes_slots_and_groups(spark):
    rows, table = documents(spark, 3000, copies=1500)
    got = shards.divide(table, 6).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    texts = {r[0]: r[3] for r in rows}
    held, placed = defaultdict(list), defaultdict(set)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        held[r.shard].append(r)
        placed[texts[r.doc_id]].add(r.shard)
    assert sorted(held) == list(range(6))
    mean = sum(r.size for r in got) / 6
    assert all(abs(sum(r.size for r in found) - mean) < 0.02 * mean for found in held.values())
    assert all(sorted(r.slot for r in found) == list(range(len(found))) for found in held.values())
    # Only the text whose copies hold more than a sixteenth of a shard is spread.
    assert {text for text, found in placed.items() if len(found) > 1} == {"copied text " * 20}


def test_target_bytes_and_small_tables(spark):
    _, table = documents(spark, 400)
    got = shards.divide(table, target_bytes=10_000)
    size = got.agg({"size": "sum"}).first()[0]
    assert got.select("shard").distinct().count() == -(-size // 10_000)
    assert shards.divide(table.limit(0), 4).count() == 0
    odd = shards.divide(spark.createDataFrame([(None, None, None, None, None, None), (7, "a", "a", "x", "x", 1),
                                               (7, "a", "a", "x", "x", 1)], SCHEMA), 4)
    assert odd.count() == 3
