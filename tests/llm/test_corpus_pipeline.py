"""The stages of the corpus pipeline keep what is good and every column; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from chuvisco.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, cleaned string, spans long"


@pytest.fixture(scope="module")
def texts():
    random_ = random.Random(8)
    vocabulary = ["".join(random_.choices("abcdefghij", k=random_.randint(2, 7))) for _ in range(400)]
    good = [" ".join(random_.choices(vocabulary, k=100)) for _ in range(60)]
    passage = " ".join(random_.choices(vocabulary, k=50))
    near = good[3].rsplit(" ", 1)[0]
    return [*good, good[0].replace(" ", "\n"), near, f"{good[4][:200]} {passage}", f"{passage} {good[5][:200]}",
            "word!!! " * 60, "<|endoftext|>", "", None]


def test_stages_keep_good_text_and_all_columns(spark, texts, tmp_path):
    rows = [(i, t, "en", "x", len(t or ""), f"key {i}", "mine", i) for i, t in enumerate(texts)]
    # A row that was loaded twice, and one without id.
    rows += [rows[1], (None, "a text that has no id", None, None, 21, "key", "mine", -1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")], name
        found = docs.collect()
        assert all(r.cleaned == "mine" and r.row_key == (f"key {r.doc_id}" if r.doc_id is not None else "key")
                   and r.spans == (-1 if r.doc_id is None else r.doc_id) for r in found), name
        kept.append({r.doc_id: r.text for r in found})
    rejected, exact, near, passages = 64, 60, 61, (62, 63)
    assert rejected not in kept[0] and set(range(64)) <= set(kept[0])
    assert exact not in kept[1] and set(range(60)) <= set(kept[1])
    assert near not in kept[2] and set(range(60)) <= set(kept[2])
    assert all(len(kept[3][i].split()) < len(texts[i].split()) - 45 for i in passages)
    assert all(kept[3][i] == texts[i] for i in range(60) if i not in (4, 5))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept[3])
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS


def test_ids_equal_the_tokenizer_file(spark):
    import os

    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    texts = ["a<|endoftext|>b", "<|endoftext|><|endoftext|> é\n", "<|endoftext", " it's  12 ü\t\n x ", ""]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder,
                                  with_ids=True).collect()
    got = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in rows}
    assert got == {i: [*whole.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
