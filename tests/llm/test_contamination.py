"""Benchmark search against plain Python on small rows made up for the tests."""

import random
import re

import pytest

from rxlens.llm import contamination as con

ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog near a quiet river bank"), (2, "Short item!"), (3, "solo"), (4, None), (5, "--"),
    (6, "a b a b a b a b a b a b"), (10, "été über 東京 one two three four five six seven"), (None, "item without an id"), (1, "quick brown repeated id"),
]
SCHEMA = "doc_id long, text string, hits string, found string"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    w, hit, ids = words(text), set(), set()
    for item_id, item in items:
        p = words(item)
        k = min(10, len(p))
        for window in {tuple(p[i : i + k]) for i in range(len(p) - k + 1)} if p else ():
            for at in range(len(w) - k + 1):
                if tuple(w[at : at + k]) == window:
                    hit |= set(range(at, at + k))
                    ids.add("" if item_id is None else str(item_id))
    return len(w), len(hit), sorted(ids)


def documents():
    rng = random.Random(2)
    texts = [None, "", "nothing here", "SOLO", "x short ITEM, y", ITEMS[0][1], "b " + "a b " * 30, "item without an id"]
    vocabulary = words(" ".join(t or "" for _, t in ITEMS)) + ["zz"]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(200)) for _ in range(20)]
    base = ITEMS[0][1].split()
    texts += [" . ".join(["pad"] * k + base[k:] + ["pad"] * k) for k in range(8)] + ["pad " * 50000 + ITEMS[6][1]]
    return list(enumerate(texts))


@pytest.mark.parametrize("block_bytes", [64_000_000, 100])
def test_hits_match_plain_python(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(con, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in documents()], SCHEMA).repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    out = con.contamination(docs, items).selectExpr("document.doc_id i", "n_words", "n_hit", "item_ids").collect()
    got = {r.i: (r.n_words, r.n_hit, r.item_ids) for r in out}
    assert got == {i: expected(t, ITEMS) for i, t in documents()}


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in documents()], SCHEMA)
    items = spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    kept = con.without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in documents() if not expected(t, ITEMS[:2])[1]}
    assert con.without_benchmark(docs, items.limit(0)).count() == docs.count()
