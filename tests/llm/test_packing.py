"""Packing as an exact round trip on small rows made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxlens.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_sequences(pieces, capacity):
    ends = defaultdict(int)
    for sequence, offset, length in sorted(pieces):
        assert offset == ends[sequence] and length > 0
        ends[sequence] += length
    padding = [0 if n == capacity or n & (n - 1) == 0 else capacity - n for n in ends.values()]
    assert max(ends.values(), default=0) <= capacity and sum(padding) == 0


@pytest.mark.parametrize("docs", [0, 1, 40, 3000])
def test_plan_places_every_token_once(docs):
    rng = random.Random(docs)
    histogram = defaultdict(int)
    for _ in range(docs):
        histogram[rng.choice([1, 63, rng.randrange(1, 64)])] += 1
    rests, pieces = defaultdict(list), []
    for p in packing.plan(dict(histogram), 64):
        for i in range(p.n):
            rests[p.rest, p.rank + i].append((p.start, p.length))
            pieces.append((p.sequence + i, p.offset, p.length))
    assert set(rests) == {(rest, i) for rest, n in histogram.items() for i in range(n)}
    for (rest, _), parts in rests.items():
        assert [s for s, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
        assert sum(n for _, n in parts) == rest
    check_sequences(pieces, 64)


def test_pieces_hold_exactly_the_documents(spark, vocabulary):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "It's Á café <|endoftext|> 12.5% ok", "x" * 5000, "é ́a"]
    texts += [" ".join(rng.choice(["one", "Zwei", "trois,", "東京", "4"]) for _ in range(rng.randrange(900))) for _ in range(80)]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, rest string").repartition(4)
    tokenizer = Tokenizer.from_file(vocabulary)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}
    got, pieces = defaultdict(list), []
    for r in packing.pack(docs, vocabulary, 256).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id].append((r.start, ids))
        pieces.append((r.sequence_id, r.offset, r.length))
    for i, ids in want.items():
        assert sum((part for _, part in sorted(got[i])), []) == ids
        assert [s for s, _ in sorted(got[i])] == [0, *np.cumsum([len(p) for _, p in sorted(got[i])])[:-1]]
    check_sequences(pieces, 256)
    digest = packing.pack_documents(docs.where("doc_id = 3"), vocabulary).collect()
    checks = {r.start: r.ids_crc32 for r in digest}
    assert checks == {r.start: zlib.crc32(np.array(want[3][r.start : r.start + r.length], "<u4").tobytes()) for r in digest}


def test_repeated_rows_and_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], "doc_id long, text string")
    rows = packing.pack(docs, vocabulary).collect()
    assert sum(r.length for r in rows) == 6 and len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert packing.pack(docs.limit(0), vocabulary).count() == 0
