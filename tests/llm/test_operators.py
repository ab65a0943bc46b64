"""The corpus operators against brute force, exact round trips and odd rows; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chuvisco.llm import (chat, exact_dedup, html_text, language_id, near_dedup, packing, page_layouts, pieces,
                          quality_lm, sketches, substrings)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, shard string, spans long"


def sentence(random_, count):
    return " ".join("".join(random_.choices("abcdefgh", k=random_.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short and long texts, copies, near copies and a shared passage."""
    random_ = random.Random(5)
    passage, long = sentence(random_, 60), sentence(random_, 3000)
    near = sentence(random_, 120).split()
    found = [None, "", " \n ", "one", "Two words", long, long + " end", "the " * 200, "é　ü ▁x  y\n"]
    found += [" ".join([*near[:i], "changed", *near[i + 1 :]]) for i in (3, 50, 51, 117)]
    found += [f"{sentence(random_, 20)} {passage} {sentence(random_, 30)}" for _ in range(4)]
    found += ["Two  words", "two words", "one"]
    return found + [sentence(random_, random_.randint(1, 80)) for _ in range(30)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "x", i) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(documents, empty, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_dedup.duplicate_groups(documents).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    assert exact_dedup.drop_duplicates(documents).columns == documents.columns
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_cuckoo_shard_grows_and_deletes():
    shard = exact_dedup.Shard()
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        shard.insert(digest, i, 1)
    shard.insert(digests[7], 2, 4)
    assert shard.stored[digests[7]] == [2, 5] and len(shard.stored) == 3000
    for digest in digests[::2]:
        shard.delete(digest)
    assert all(shard.filter.contains(d) for d in digests[1::2])
    assert sum(shard.filter.contains(d) for d in digests[::2]) < 20 and len(shard.stored) == 1500


def test_index_inserts_and_deletes_batches(documents):
    digests = exact_dedup.text_digests(documents)
    index = exact_dedup.CuckooIndex(3).insert(digests.where("doc_id < 20")).insert(digests.where("doc_id >= 20"))
    sizes = {r.text_sha256: r.group_size for r in index.entries().collect()}
    assert sizes == Counter(r.text_sha256 for r in digests.collect())
    left = index.delete(digests.where("doc_id % 2 = 0")).entries().count()
    assert left == len(set(sizes) - {r.text_sha256 for r in digests.where("doc_id % 2 = 0").collect()})


def test_index_takes_one_python_step_in_a_stage(spark, documents):
    """The tasks that build the shards also unpack them, so a second Python step there would need workers of its own."""
    index = exact_dedup.CuckooIndex(3).insert(exact_dedup.text_digests(documents))
    plan = index.entries()._jdf.queryExecution().sparkPlan().toString()
    assert re.findall(r"\w*InPandas", plan) == ["FlatMapGroupsInPandas", "MapInPandas"]


def test_near_duplicates(documents, empty, texts, monkeypatch):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    reached = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    reached[i] = min(reached[i], reached[j])
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 2)  # also the way for groups beyond one block
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(documents).collect()}
    assert got == {i: (len(s), reached[i]) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_a_full_block_is_compared_in_little_memory():
    """Sets are compared some columns at a time, in far less memory than a table of all their shingles takes."""
    numbers = np.random.default_rng(1)
    known = numbers.integers(0, 2**63, 40_000, dtype=np.uint64)
    sets = [np.unique(np.append(known[: 10 * (i % 7)], numbers.choice(known, 60)))
            for i in range(near_dedup.BLOCK_DOCUMENTS)]
    tracemalloc.start()
    try:
        both = near_dedup.common_shingles(sets, sets)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert all(both[i, j] == len(np.intersect1d(sets[i], sets[j])) for i, j in ((0, 0), (6, 13), (5, 999), (998, 3)))
    assert peak < 50e6


def test_repeated_rows_and_shared_ids(spark):
    """Each text stays once, whatever rows repeat it and whichever texts share its id."""
    random_ = random.Random(11)
    a, b, c, d, e = (sentence(random_, 80) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, a), (4, e), (5, e + " end"), (5, "one")]
    documents = spark.createDataFrame([(i, t, "en", "x", 0) for i, t in rows], SCHEMA)
    exact = exact_dedup.drop_duplicates(documents)
    want = [(1, a), (2, b), (3, c), (None, d), (4, e), (5, "one")]
    assert Counter((r.doc_id, r.text) for r in exact.collect()) == Counter([*want, (5, e + " end")])
    for left in (exact, documents):
        near = near_dedup.keep_one_of_each(left)
        assert near.columns == documents.columns
        assert Counter((r.doc_id, r.text) for r in near.collect()) == Counter(want)
    cleaned = substrings.without_repeats(near_dedup.keep_one_of_each(exact))
    assert Counter((r.doc_id, r.text) for r in cleaned.collect()) == Counter(want)


def without_repeated_windows(texts):
    """(words, removed words, kept text) of each text, by counting every window of all texts."""
    words = [WORD.findall(text or "") for text in texts]
    size = substrings.WINDOW_WORDS
    times = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    want = {}
    for number, w in enumerate(words):
        gone = {j for i in range(len(w) - size + 1) if times[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        want[number] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return want


def test_repeated_windows(documents, empty, texts):
    want = without_repeated_windows(texts)
    got = substrings.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    same = {r.doc_id: r.text for r in substrings.without_repeats(documents).collect()}
    assert all(same[i] == texts[i] for i, row in want.items() if not row[1])
    assert substrings.remove_repeats(empty).count() == 0


def test_repeats_in_rows_without_id(spark):
    random_ = random.Random(13)
    passage = sentence(random_, 40)
    texts = [f"{sentence(random_, 5)} {passage}", f"{passage} {sentence(random_, 6)}", sentence(random_, 50)]
    documents = spark.createDataFrame([(i, t, "en", "x", 0) for i, t in zip((None, 1, None), texts)], SCHEMA)
    got = {(r.doc_id, r.n_words, r.n_removed) for r in substrings.remove_repeats(documents).collect()}
    assert got == {(None, 45, 40), (1, 46, 40), (None, 50, 0)}


def test_passage_with_many_continuations(spark, monkeypatch):
    """However many texts go on differently after a passage, no task gets more than a few shards' worth of them."""
    random_ = random.Random(12)
    passage, limit = sentence(random_, 50), 20
    texts = [f"{passage} {sentence(random_, 40)}" for _ in range(300)]
    texts += [f"{sentence(random_, 9)} {texts[7]}", f"{texts[8]} {texts[8]}", "same " * 90]
    match = substrings._repeated_in_shard

    def bounded(rows):
        assert len(rows) <= 5 * limit
        return match(rows)

    monkeypatch.setattr(substrings, "SEGMENTS_PER_SHARD", limit)
    monkeypatch.setattr(substrings, "_repeated_in_shard", bounded)
    documents = spark.createDataFrame([(i, t, "en", "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = substrings.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == without_repeated_windows(texts)


def test_bitmap_is_read_packed():
    """Looking anchors up takes memory for the anchors, not for every slot of the bitmap."""
    slots = 1 << substrings.BITMAP_BITS
    bits = np.zeros(slots // 64, dtype=np.int64)
    bits[[0, 5, -1]] = [1, -1, np.int64(-1) << np.int64(63)]
    bitmap = bits.tobytes()
    places = np.array([0, 1, 5 * 64, 5 * 64 + 63, 6 * 64, slots - 2, slots - 1], dtype=np.uint64)
    tracemalloc.start()
    try:
        got = substrings._marked(bitmap, (places << np.uint64(64 - substrings.BITMAP_BITS)).view(np.int64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert got.tolist() == [True, False, True, True, False, False, True]
    assert peak < 1 << 20


def test_sketches(documents, texts):
    sketched = documents.select("doc_id", sketches.sketch(F.col("text")).alias("s"))
    pair = sketched.alias("a").join(sketched.alias("b"), F.expr("b.doc_id = a.doc_id + 1"))
    for row in pair.select("a.doc_id", sketches.likeness(F.col("a.s"), F.col("b.s")).alias("near"),
                           sketches.containment(F.col("a.s"), F.col("b.s")).alias("inside")).collect():
        a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
                for w in (WORD.findall(t or "") for t in texts[row.doc_id : row.doc_id + 2]))
        assert row.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
        assert row.inside == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.15)


def test_pieces_equal_the_library(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    got = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(texts)]
    assert got == encoder.processor.encode([t or "" for t in texts], add_bos=True, add_eos=True)


def test_packing(documents, empty, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(documents, folder, 256, with_ids=True).collect()
    ids = defaultdict(bytes)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids[row.doc_id] += row.ids
    assert {i: np.frombuffer(x, dtype="<u4").tolist() for i, x in ids.items()} == {
        i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    filled = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 2
    assert packing.pack_documents(empty, folder).count() == 0


def test_chat_round_trip(spark):
    marks = ["<|end|>", "\\<|x|>", "a <\\| b |\\>", "", None, "word " * 2000, "<|>", "\\\\"]
    rows = [(c, t, role, marks[(c + t) % len(marks)]) for c in range(8)
            for t, role in enumerate(["system", "user", "assistant", "user|>", "assistant", None])]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert windows.where("repeated_turns > 0").count() > 0
    for row in chat.conversation_digests(windows).collect():
        turns = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (6, len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_main_text():
    pages = [html_text.page_blocks(page) for page in page_layouts.labelled_pages(200)]
    tagger = html_text.BlockTagger.train(pages[:150], steps=100)
    blocks = [(a, b.label or 0) for page in pages[150:] for a, b in zip(tagger.decode(page), page, strict=True)]
    assert np.mean([a == b for a, b in blocks]) > 0.98
    page = "<nav><li><a>Home</a></nav><article><h1>A &amp; b</h1><p>One<br>two.<p>Three</article><footer>c</footer>"
    assert html_text.main_text(page, tagger) == "A & b\n\nOne two.\n\nThree"
    assert html_text.main_text(None, tagger) == html_text.main_text("", tagger) == ""


def test_languages():
    random_ = random.Random(2)
    letters = {"aa": "abcde", "bb": "cdefg"}
    texts = [(name, " ".join("".join(random_.choices(x, k=5)) for _ in range(30))) for name, x in letters.items()
             for _ in range(40)]
    model = language_id.KernelClassifier.fit([t for _, t in texts[::2]], [n for n, _ in texts[::2]])
    names, scores = model.predict([t for _, t in texts[1::2]] + [None, "", "12 !"])
    assert names == [n for n, _ in texts[1::2]] + ["und"] * 3 and all(0 <= s <= 1 for s in scores)


def test_quality(spark, empty):
    random_ = random.Random(3)
    rows = [(i, sentence(random_, 60), "en", "x", 0) for i in range(80)]
    bad = [(100, "word!!! " * 50, "en", "x", 0), (101, "A | B | " * 40, None, "x", 0), (102, None, None, "x", 0)]
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    documents = spark.createDataFrame(rows + bad, SCHEMA)
    kept = {r.doc_id for r in quality_lm.rate_documents(documents, labels).where("kept").collect()}
    assert kept == {r.doc_id for r in quality_lm.keep_good(documents, labels).collect()} == {*range(80), 102}
    assert quality_lm.rate_documents(empty, labels).count() == 0


def test_quality_tells_letters_and_digits_apart(spark):
    """Random letters of a script and random numbers are rejected next to good text with the same word lengths."""
    random_ = random.Random(4)
    vocabulary = ["".join(random_.choices("αβγδεζηθικλμνοπρστυφχψω", k=random_.randint(3, 8))) for _ in range(60)]
    good = [" ".join(random_.choices(vocabulary, k=80)) + " 1999 2004" for _ in range(80)]
    junk = [re.sub(r"\w", lambda _: random_.choice(letters), good[0])
            for letters in ("αβγδεζηθικλμνοπρστυφχψω", "0123456789", "的一是不了人我在有他")]
    documents = spark.createDataFrame([(i, t, "el", "x", 0) for i, t in enumerate(good + junk)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    assert {r.doc_id for r in quality_lm.keep_good(documents, labels).collect()} == set(range(80))
