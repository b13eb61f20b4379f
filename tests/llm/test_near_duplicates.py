"""Near-duplicate classes against brute force on small rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from rxlens.llm import near_duplicates as nd
from rxlens.llm import shingles
from rxlens.llm.common import words_of

SCHEMA = "doc_id long, text string, node string, component string"


def bag(text):
    w = words_of((text or "").encode())
    k = min(5, len(w))
    return Counter(tuple(w[i : i + k]) for i in range(len(w) - k + 1)) if w else Counter()


def jaccard(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def brute_classes(rows):
    bags = [bag(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (not bags[i] and not bags[j]) or jaccard(bags[i], bags[j]) >= 0.8:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {i: min(k for (k, _), g in zip(rows, group, strict=True) if g == group[n]) for n, (i, _) in enumerate(rows)}


def variants(rng, base, changes):
    words = list(base)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{rng.random()}"
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 300]))) for _ in range(60)]
    for size in (12, 60, 200):
        base = [f"b{size}x{rng.randrange(300)}" for _ in range(size)]
        texts += [variants(rng, base, c) for c in (0, 0, 1, 1, 2, 3, 4, 5, 6, 8) if c < size] * 2
    texts += [None, "", "...", "one", "One!", "one two", "rep " * 30, "rep " * 33, "rep " * 80]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("block", [1024, 4])
def test_classes_match_brute_force(spark, monkeypatch, block):
    rows = corpus()
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block)
    df = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA).repartition(4)
    out = nd.near_duplicates(df).collect()
    assert {r.doc_id: r.class_id for r in out} == brute_classes(rows) and len(out) == len(rows)
    assert sum(r.representative for r in out) == len({r.class_id for r in out})


def test_one_row_of_each_class_stays(spark):
    rows = [(1, "a b c d e f", "x", None), (1, "a b c d e f", "x", None), (None, "a b c d e f", "y", None), (None, "other text here", "z", None)]
    kept = nd.one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node", "component"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "other text here"), (1, "a b c d e f")]
    assert nd.one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signature_agreement_estimates_multiset_similarity():
    rng = np.random.default_rng(3)
    for shift in (0, 40, 150):
        h = rng.integers(1, 2**63, 300 + shift, dtype=np.int64).astype(np.uint64)
        a = (np.sort(h[:300]), rng.integers(1, 9, 300))
        b = (np.sort(h[shift:]), rng.integers(1, 9, 300))
        true = shingles.similarity(a, b)
        sig = shingles.signatures([a, b], 4096)
        assert abs((sig[0] == sig[1]).mean() - true) < 0.03
