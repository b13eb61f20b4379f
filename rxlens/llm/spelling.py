"""Spelling variants: words one edit apart, grouped under the most common spelling.

The words of all texts are counted by Spark.  Pairs that differ by exactly one
inserted, deleted or replaced character come from an index of variable-length
grams (after Li, Wang and Yang, "VGRAM: Improving Performance of Approximate
Queries on String Collections Using Variable-Length Grams", VLDB 2007):

1. Grams that many words hold are kept in a dictionary of bounded size; the rest
   is pruned.
2. At each position of a word a gram grows from two characters until it is rare,
   or as long as half the word.  Whether it grows on depends on nothing outside it.
3. An edit therefore affects the grams that contain its place and no others.  For
   every place of a word, the unaffected grams must be shared by any word that
   differs there.  The index has a list for each combination of a place and its
   rarest unaffected grams (two at most on either side), which merges the lists of
   the single grams.  Every place leaves one such gram at least.
4. Words that meet in a list are compared; a pair counts only at the place where
   its words first differ, so it is found once.

Words of more than 32 characters have their places taken together in 32 ranges.
A null text has no words.  Rows that repeat a doc_id count like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.common import lower_ascii, table, written

LEAST_LENGTH = 6  # shorter words could lose all their grams to one edit
LEAST_COUNT = 5
DOMINANCE = 5  # how many times as common as a word its form must be
LONGEST_GRAM = 6
FREQUENT_GRAMS = 20_000  # of each length, at most
PLACES = 32


def word_counts(docs: DataFrame, slip_modulus: int | None = None) -> DataFrame:
    """(word, n) of all words of at least six characters that occur five times or more.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z
    lower-cased.  With ``slip_modulus`` about one in so many occurrences loses a
    character, chosen by the checksum of ``<doc_id>:<word>``, as a typing slip
    would take it.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    if slip_modulus:
        checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        words = words.withColumn("h", checksum)
        at = (F.col("h") % F.length("word")).cast("int")
        slipped = F.concat(F.substring("word", 1, at), F.substring("word", at + 2, F.length("word")))
        words = words.withColumn("word", F.when(F.col("h") % slip_modulus == 0, slipped).otherwise(F.col("word")))
    counts = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Number of words' places that hold each frequent gram of two characters or more."""

    def grams(length: int):
        starts = F.sequence(F.lit(1), F.length("word") - (length - 1))
        return F.transform(starts, lambda p: F.substring("word", p, F.lit(length)))

    places = words.agg(F.sum(F.length("word") - 1).alias("n")).first().n or 0
    every = words.select(F.explode(F.concat(*[grams(q) for q in range(2, LONGEST_GRAM)])).alias("gram"))
    counts = every.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > places // FREQUENT_GRAMS)
    return {r.gram: r.n for r in counts.toLocalIterator()}


def _two_rarest(best: list[tuple], gram: tuple) -> list[tuple]:
    return sorted([*best, gram])[:2]


def index_keys(word: str, longer: bool, frequent: dict[str, int]) -> Iterator[tuple[int, int, int]]:
    """(key, low, high) for each range of places [low, high) where another word may differ.

    With ``longer`` the word is compared with words of its own length or one
    character less, else with words of one character more.  Places are counted in
    the longer word of the pair.
    """
    shift = 0 if longer else 1
    size = len(word) + shift
    most = min(size // 2, LONGEST_GRAM)
    grams = []  # rarest first when sorted: how often, length, where, text
    for start in range(len(word) - 1):
        end = start + 2
        while (n := frequent.get(word[start:end], 0)) and end - start < most and end < len(word):
            end += 1
        cut_off = end == len(word) and n and end - start < most  # would have grown in a longer word
        grams.append((start, end, n, cut_off))

    width = -(-size // PLACES)
    ranges = [(low, min(low + width, size)) for low in range(0, size, width)]
    after: list[list[tuple]] = []  # the rarest grams behind each range
    best, k = [], len(grams) - 1
    for _, high in reversed(ranges):
        while k >= 0 and grams[k][0] + shift >= high:
            start, end, n, _ = grams[k]
            best = _two_rarest(best, (n, start - end, start + shift, word[start:end]))
            k -= 1
        after.append(best)
    best, by_end, k = [], sorted((g for g in grams if not g[3]), key=lambda g: g[1]), 0
    for (low, high), behind in zip(ranges, reversed(after), strict=True):
        while k < len(by_end) and by_end[k][1] <= low:
            start, end, n, _ = by_end[k]
            best = _two_rarest(best, (n, start - end, start, word[start:end]))
            k += 1
        shared = "|".join([f"{g[2]}{g[3]}" for g in best + behind])
        yield (size * PLACES + low // width) << 32 | crc32(shared.encode()), low, high


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two of the given (word, n) that are one edit apart, in both directions."""
    frequent = frequent_grams(words)
    names = ["key", "low", "high", "longer", "word", "n"]

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 5000):
                rows = batch.slice(at, 5000).to_pydict()
                out = [
                    (*found, longer, word, n)
                    for word, n in zip(rows["word"], rows["n"], strict=True)
                    for longer in (True, False)
                    for found in index_keys(word, longer, frequent)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=names)

    schema = "key long, low long, high long, longer boolean, word string, n long"
    rows = written(words.select("word", "n").mapInArrow(indexed, schema), "gram_index")
    a = rows.where("longer").select("key", "low", "high", "word", "n")
    b = rows.select("key", "longer", F.col("word").alias("other"), F.col("n").alias("other_n"))
    same_start = F.substring("word", F.lit(1), F.col("low")) == F.substring("other", F.lit(1), F.col("low"))
    differ_here = F.substring("word", F.lit(1), F.col("high")) != F.substring("other", F.lit(1), F.col("high"))
    pairs = a.join(b, "key").where(same_start & differ_here & (F.levenshtein("word", "other", 1) == 1))
    there = F.struct("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Words of equal length meet in both orders already.
    return pairs.select(F.inline(F.when(F.col("longer"), F.array(there)).otherwise(F.array(there, back))))


def spelling_forms(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of given (word, n).

    ``form`` is the most common near word (ties: the first in code-point order) if
    it is at least five times as common, else null.  ``root`` is where the forms
    lead, the word itself if it has none.
    """
    alone = words.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    first = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("less"), "other")))
    found = alone.unionByName(near_words(words)).groupBy("word", "n").agg(F.count("other").alias("n_near"), first.alias("first"))
    common = -F.col("first.less") >= DOMINANCE * F.col("n")
    forms = written(
        found.select(
            "word", F.when(common, F.col("first.other")).alias("form"), "n", "n_near", F.when(common, -F.col("first.less")).alias("form_n")
        ),
        "spelling_forms",
    )
    # Counts grow fivefold with each step, so few steps lead to any root; each round doubles how far a word sees.
    most = forms.agg(F.max("n").alias("n")).first().n or 1
    steps = 1 + int(math.log(most, DOMINANCE))
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling forms of the documents' words, with about one occurrence in 199 losing a character."""
    return spelling_forms(written(word_counts(table(spark, data_dir, "documents"), slip_modulus=199), "words"))
