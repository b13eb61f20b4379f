"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the
last return the columns of ``documents``, so the output of each can be written,
inspected and used to restart from there.

``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`` writes every stage.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from rxlens import workspace
from rxlens.llm import common, contamination, lines, near_duplicates, packing, quality


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the latest version of the quality rules."""
    return quality.keep_good_documents(docs)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that at least ten of them share, which stay in the first that holds them."""
    return lines.without_common_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate class."""
    return near_duplicates.one_of_each(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten-word window of the benchmark."""
    return contamination.without_benchmark(docs, common.table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, packed into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", own_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_of_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, each reading what its predecessor wrote.

    The stages are written below ``output_dir``, or else in the shared work folder.
    """
    target = output_dir or workspace.run_folder(spark, "corpus_pipeline")
    docs = common.table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{target}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1], sys.argv[2])
