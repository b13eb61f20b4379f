"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark items;
an item of fewer words is one pattern.  For the patterns of one length, a table
says for each block of two words how far the search may jump when it stands on
that block: most blocks of a text are in no pattern and are jumped over by nearly
a whole window.  Only where the jump is zero are the patterns that end in that
block compared with the text (Wu and Manber, "A fast algorithm for
multi-pattern searching", 1994).

The pattern tables go to every task, so their size is checked: a benchmark
beyond ``BLOCK_BYTES`` is searched in several passes over the documents.

Null and empty texts have no words.  Repeated documents are judged alike.
Items that repeat an id count once, and an item without id counts as ''.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.common import table, words_of, written

WINDOW = 10
BLOCK_BYTES = 64_000_000

FOUND = "n_words long, hits array<struct<first: int, last: int>>, item_ids array<string>"


class Patterns:
    """Search tables for patterns of ``length`` words each."""

    def __init__(self, length: int, items: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for pattern, ids in items.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.jump[block] = min(length - end, self.jump.get(block, length))
            self.ending.setdefault(pattern[-self.block :], {})[pattern] = ids

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(position of the last word, items) of every occurrence, in order."""
        jump, size, length = self.jump.get, self.block, self.length
        far = length - size + 1
        at = length
        while at <= len(words):
            block = tuple(words[at - size : at])
            step = jump(block, far)
            if not step:
                ids = self.ending[block].get(tuple(words[at - length : at]))
                if ids:
                    yield at - 1, ids
                step = 1
            at += step


def patterns_of(items: list[tuple[str, bytes | None]]) -> list[Patterns]:
    """Search tables of all items' windows, one per pattern length."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set()).add(item_id)
    return [Patterns(length, found) for length, found in sorted(by_length.items())]


def occurrences(words: list[bytes], patterns: list[Patterns]) -> tuple[list[tuple[int, int]], set[str]]:
    """Disjoint ranges (first, last) of words inside an occurrence, and the items that occur."""
    spans, items = [], set()
    for group in patterns:
        for last, ids in group.search(words):
            spans.append((last - group.length + 1, last))
            items |= ids
    return joined(spans), items


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as ranges that don't overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _search(text: Column, patterns: list[Patterns], known: Column | None) -> Column:
    """Struct FOUND of each text, with what an earlier pass found (``known``) joined in."""

    def found(texts: pd.Series, before: pd.DataFrame | None = None) -> pd.DataFrame:
        rows = []
        for n, text in enumerate(texts):
            words = words_of(text)
            spans, items = occurrences(words, patterns)
            if before is not None:
                spans = joined(spans + [(h["first"], h["last"]) for h in before["hits"].iloc[n]])
                items |= set(before["item_ids"].iloc[n])
            rows.append((len(words), [{"first": a, "last": b} for a, b in spans], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "item_ids"])

    if known is None:

        def first(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            return map(found, batches)

        first.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
        return F.pandas_udf(first, FOUND).asNondeterministic()(text)

    def later(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        return (found(*batch) for batch in batches)

    later.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.DataFrame]], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(later, FOUND).asNondeterministic()(text, known)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(document, n_words, n_hit, hits, item_ids) of every row of ``docs``.

    ``hits`` are ranges of word positions that lie in a benchmark window.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / BLOCK_BYTES))
    rows = docs.select(F.struct("*").alias("document"))
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        patterns = patterns_of([(r.item_id, r.text) for r in part.toLocalIterator()])
        text = F.col("document.text").cast("binary")
        rows = rows.select("document", _search(text, patterns, F.col("found") if n else None).alias("found"))
        if n + 1 < passes:
            rows = written(rows, "contamination")
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, h: total + h["last"] - h["first"] + 1)
    return rows.select("document", "found.n_words", n_hit.alias("n_hit"), "found.hits", "found.item_ids")


def benchmark_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no window of the benchmark, with their columns unchanged."""
    return contamination(docs, benchmark).where("n_hit = 0").select("document.*")
