"""Language identification: exact marginals, and held-out accuracy on the documents table."""

import itertools
import math

import numpy as np

from rxlens.llm import language


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    emission, transition, lengths = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 2])
    got = language.marginals(emission, transition, lengths)
    for n, length in enumerate(lengths):
        want = np.zeros((length, 3))
        for path in itertools.product(range(3), repeat=int(length)):
            score = sum(emission[n, t, y] for t, y in enumerate(path)) + sum(transition[a, b] for a, b in itertools.pairwise(path))
            for t, y in enumerate(path):
                want[t, y] += math.exp(score)
        assert np.allclose(got[n, :length], want / want.sum(axis=1, keepdims=True))


def test_long_runs_of_letters_are_read_to_their_end():
    run = "".join(chr(0x4E00 + i) for i in range(100))
    assert language.words(f"a {run} b") == ["a", run[:40], run[40:80], run[80:], "b"]


def test_held_out_accuracy_and_switching(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = language.identify_documents(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(out) > 100 and sum(r.lang_pred == r.lang for r in out) / len(out) > 0.95
    assert all(0 <= r.score <= 1 for r in out)


def test_odd_texts_have_a_defined_language(spark):
    # Sentences made up for the test.
    rows = [(i, "the cat and the dog are here with them", "en") for i in range(20)] + [(50 + i, "der hund und die katze sind hier", "de") for i in range(20)]
    rows += [(100, None, "en"), (101, "12 ... 7", "de"), (102, "", None), (103, "die katze und der hund " * 9000, None), (None, "the dog", None)]
    schema = "doc_id long, text string, lang string"
    got = {r.doc_id: r for r in language.identify_documents(spark.createDataFrame(rows, schema)).collect()}
    assert [got[i].lang_pred for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "de", "en"]
    assert got[100].score == 0 and not got[None].held_out
    unlabelled = spark.createDataFrame([(1, "text", None)], schema)
    assert language.identify_documents(unlabelled).first().lang_pred == "und"
    assert language.identify_documents(unlabelled.limit(0)).count() == 0
