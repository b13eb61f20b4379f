"""The whole chain of stages on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, word string, path string, n long"


def sentences(seed, n):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(3, 9))) for _ in range(4000)]
    return [" ".join(draw.choices(words, k=14)) + "." for _ in range(n)]


@pytest.fixture
def folder(spark, tmp_path):
    def lay_out(docs, benchmark):
        spark.createDataFrame([(i, t, "en", None, "w", "p", 1) for i, t in docs], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return lay_out


def stage(spark, folder, number):
    name = corpus_pipeline.STAGES[number - 1][0]
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/out/{number}_{name}").collect()}


def test_stages_take_effect_and_clean_documents_stay(spark, folder):
    clean = {i: "\n".join(sentences(i, 6)) for i in range(20)}
    copied = "\n".join(sentences(100, 12))
    near = copied.replace(copied.split()[3], "altered", 1)
    item = sentences(200, 1)[0]
    leaked = "\n".join([*sentences(201, 5), item])
    docs = [*clean.items(), *[(100 + i, copied) for i in range(12)], (150, near), (200, leaked), (300, None), (301, ""), (302, "too short")]
    path = folder(docs, [("one", item), ("two", None)])
    packed = corpus_pipeline.run(spark, path, f"{path}/out")

    good = stage(spark, path, 1)
    assert set(good) == {i for i, _ in docs} - {300, 301, 302}
    distinct = stage(spark, path, 3)
    assert {i: distinct.get(i) for i in clean} == clean
    kept = [t for i, t in distinct.items() if 100 <= i < 151 and t.strip()]
    assert copied in kept  # one copy stays, and whole
    assert set(stage(spark, path, 4)) == set(distinct) - {200}
    lengths = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in lengths} == set(distinct) - {200} and all(r.n == r["all"] for r in lengths)
    for number in range(1, 5):
        name = corpus_pipeline.STAGES[number - 1][0]
        assert spark.read.parquet(f"{path}/out/{number}_{name}").columns == [c.split()[0] for c in DOCUMENTS.split(", ")]


def test_empty_tables_pass_through(spark, folder):
    path = folder([], [])
    assert corpus_pipeline.run(spark, path, f"{path}/out").count() == 0
