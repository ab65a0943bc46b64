"""Chat windows keep to their budget and repeat history; all turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from chuvisco.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, window string, tokens long"


def test_windows_keep_to_their_budget(spark):
    random_ = random.Random(6)
    roles = ["system", "user", "assistant"]
    rows = [(c, t, roles[min(t, 1 + t % 2)], "word " * random_.choice([1, 5, 20, 40, 90, 97, 250]), "x", t)
            for c in range(30) for t in range(random_.randint(1, 25))]
    rows += [(None, None, None, None, None, None), (99, 1, "user", "hi", "x", 0), (99, 1, "user", "hi", "x", 0)]
    windows = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), 100, 45)
    turns = defaultdict(list)
    for r in windows.withColumn("read", chat.read_turns(F.col("formatted"))).orderBy("conv_id", "window").collect():
        sizes = [len(t.text.split()) + 3 for t in r.read]
        own, before = sizes[r.repeated_turns :], turns[r.conv_id]
        assert own and (sum(own) <= 100 or len(own) == 1)
        history = [t for t in r.read[: r.repeated_turns]]
        if before and before[0].role == "system":
            assert history[0] == before[0]
        # As much history as fits, and no more.
        fitting = 0
        while fitting < len(before) and sum(len(t.text.split()) + 3 for t in before[len(before) - fitting - 1 :]) <= 45:
            fitting += 1
        assert history[len(history) - fitting :] == before[len(before) - fitting :]
        assert len(history) - fitting == (bool(before) and before[0].role == "system" and fitting < len(before))
        before += r.read[r.repeated_turns :]
    want = defaultdict(list)
    for c, t, role, text, *_ in sorted(rows, key=lambda r: (r[0] or -1, r[1] or -1)):
        want[c].append((role or "", text or ""))
    assert {c: [tuple(t) for t in found] for c, found in turns.items()} == want


def test_empty_table(spark):
    assert chat.conversation_digests(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
