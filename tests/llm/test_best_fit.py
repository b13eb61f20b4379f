"""Packing whole documents: plans against their bounds, and an exact round trip on rows made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxlens.llm import best_fit


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequences(places):
    """Contents of each planned sequence, after checking that ranks are used once and offsets leave no gap."""
    inside, ranks = defaultdict(list), defaultdict(list)
    for length, rank, n, sequence, offset in places:
        for i in range(n):
            inside[sequence + i].append((offset, length))
            ranks[length].append(rank + i)
    for found in inside.values():
        found.sort()
        assert [o for o, _ in found] == [0, *np.cumsum([n for _, n in found])[:-1]]
    assert all(sorted(r) == list(range(len(r))) for r in ranks.values())
    return inside, Counter({length: len(r) for length, r in ranks.items()})


@pytest.mark.parametrize("docs", [0, 1, 2, 50, 5000])
def test_plan_places_each_piece_once_and_wastes_little(docs):
    rng = random.Random(docs)
    histogram = Counter(min(255, int(rng.lognormvariate(3.5, 1)) + 1) for _ in range(docs))
    inside, placed = sequences(best_fit.plan(dict(histogram), 256))
    assert placed == histogram
    filled = [sum(n for _, n in found) for found in inside.values()]
    assert max(filled, default=0) <= 256
    least = max(-(-sum(k * n for k, n in histogram.items()) // 256), sum(n for k, n in histogram.items() if k > 128))
    assert len(filled) <= least + (docs >= 50)


def test_gaps_are_filled_by_one_two_and_three_lengths():
    for others in ((40,), (25, 15), (21, 12, 7), (10, 15, 15), (20, 20)):
        counts = np.zeros(101, np.int64)
        for length, n in Counter(others).items():
            counts[length] = 7 * n
        counts[60] = 7
        patterns = best_fit.exact_patterns(counts, 100)
        assert [(sorted(lengths), n) for lengths, n in patterns] == [(sorted((60, *others)), 7)] and not counts.any()


def test_pieces_hold_exactly_the_documents(spark, vocabulary):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "It's Á café <|endoftext|> 12.5% ok", "x" * 5000, "é ́a", "क़लम ज़रा", "ΣΑΣ İ"]
    texts += [" ".join(rng.choice(["one", "Zwei", "trois,", "東京", "4"]) for _ in range(rng.randrange(900))) for _ in range(80)]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(5, "twice", "a", "b"), (None, "no id", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, piece string").repartition(4)
    tokenizer = Tokenizer.from_file(vocabulary)
    want = Counter()
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.update((i, k // 256, k, tuple(ids[k : k + 256])) for k in range(0, len(ids), 256))
    found = best_fit.pack_whole(docs, vocabulary, 256).collect()
    ids = [tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert Counter((r.doc_id, r.piece, r.start, x) for r, x in zip(found, ids, strict=True)) == want
    filled = defaultdict(list)
    for r in found:
        assert r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]] and sum(n for _, n in pieces) <= 256


def test_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack_whole(docs, vocabulary).count() == 0
