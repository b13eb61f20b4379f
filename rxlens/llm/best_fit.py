"""Packing of whole documents into few sequences, by exact complements and best fit.

1. Every document is tokenised once and closed by an end token.  Only one longer
   than a sequence is cut, into full sequences and a rest.
2. Only the number of pieces of each length matters from here on, so the plan is
   made on a table with fewer entries than a sequence has tokens, however many
   documents there are.
3. From the longest length down, a sequence's gap is looked up among the sums of
   one, two and three lengths.  A combination that fills the gap exactly is used
   for as many sequences as the counts of its lengths allow.
4. What finds no exact complement goes, longest first, where it leaves the least
   room (best fit).
5. Each piece takes its place by its rank among those of equal length.

A null text is empty.  Every document ends in an end token, so none is lost.
Rows that repeat a doc_id are packed like any others, and no rows give none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlens.llm.common import table, written
from rxlens.llm.tokens import Encoder, running_numbers, text_blocks

CAPACITY = 2048
END_ID = 0

Pattern = tuple[tuple[int, ...], int]  # lengths side by side, and the number of such sequences


class Complements:
    """Finds one to three available lengths with a given sum.

    ``pairs[s]`` is the larger length of a pair that adds up to s.  It is checked
    when used and looked up again once one of the two has run out; 0 means that
    there is none, which stays true, as counts only fall.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.pairs = np.full(len(counts), -1)

    def _enough(self, lengths: tuple[int, ...]) -> bool:
        return all(self.counts[x] >= n for x, n in Counter(lengths).items())

    def pair(self, total: int) -> tuple[int, ...] | None:
        larger = int(self.pairs[total])
        if larger and not (larger > 0 and self._enough((larger, total - larger))):
            least = (total + 1) // 2
            both = (self.counts[least:total] > 0) & (self.counts[total - least : 0 : -1] > 0)
            if total % 2 == 0 and len(both):
                both[0] = self.counts[least] > 1
            found = np.flatnonzero(both)
            larger = self.pairs[total] = least + int(found[-1]) if len(found) else 0
        return (larger, total - larger) if larger else None

    def find(self, gap: int) -> tuple[int, ...] | None:
        if self.counts[gap]:
            return (gap,)
        if pair := self.pair(gap):
            return pair
        for first in np.flatnonzero(self.counts[:gap])[::-1].tolist():
            if 3 * first < gap:
                break  # the longest of three is at least a third
            if self.pairs[gap - first] and (pair := self.pair(gap - first)) and self._enough((first, *pair)):
                return (first, *pair)
        return None


def exact_patterns(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Sequences filled to the last token; takes what they use from ``counts``."""
    sums, patterns = Complements(counts), []
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1  # the one whose complement is sought
            others = sums.find(capacity - length)
            counts[length] += 1
            if others is None:
                break
            lengths = (length, *others)
            each = Counter(lengths)
            n = min(int(counts[x]) // k for x, k in each.items())
            for x, k in each.items():
                counts[x] -= n * k
            patterns.append((lengths, n))
    return patterns


def best_fit_patterns(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Sequences for what is left, each length going where it leaves the least room."""
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if by_room[r]), capacity)
            copies = min(room // length, left)
            inside, n = by_room[room].pop() if room < capacity else ((), left // copies)
            used = min(n, left // copies)
            if n > used:
                by_room[room].append((inside, n - used))
            by_room[room - copies * length].append((inside + (length,) * copies, used))
            left -= used * copies
    return [pattern for patterns in by_room for pattern in patterns]


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """(length, rank, n, sequence, offset): pieces of a length with ranks [rank, rank + n) start there in sequences [sequence, sequence + n)."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    places, taken, sequence = [], Counter(), 0
    for lengths, n in exact_patterns(counts, capacity) + best_fit_patterns(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return places


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Stored rows (doc_id, piece, start, length, part, slot, ids).

    ``slot`` numbers the pieces of equal length within a part.
    """
    model = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, part int, slot long, ids binary"
    names = ["doc_id", "piece", "start", "length", "part", "slot", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = Encoder(model), np.array([END_ID], "<u4").tobytes()
        part, slots = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for doc_ids, texts in text_blocks(batches):
            ids = [x + end for x in encoder.encode(texts)]
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            pieces = -(-tokens // capacity)
            owner = np.repeat(np.arange(len(ids)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(tokens[owner] - start, capacity)
            cut = [ids[i][4 * a : 4 * (a + n)] for i, a, n in zip(owner.tolist(), start.tolist(), length.tolist(), strict=True)]
            columns = [doc_ids.take(pa.array(owner)), piece.astype(np.int32), start, length,
                       np.full(len(owner), part, np.int32), running_numbers(length, slots), pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return written(docs.select("doc_id", "text").mapInArrow(encode, schema), "token_pieces")


def pack_whole(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids) of every piece.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers and
    ``ids_crc32`` their checksum.  The pieces of a sequence, in order of ``offset``,
    are its tokens; what is missing to ``capacity`` is padding.
    """
    spark = docs.sparkSession
    # The checksum is taken before the joins, so a reader that needs no ids moves none.
    stored = tokenised_pieces(docs, tokenizer_path, capacity).withColumn("ids_crc32", F.crc32("ids"))
    result = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"]
    # Full pieces are sequences of their own, numbered by part, far above the planned ones.
    own = (F.col("part").cast("long") + 1) * (1 << 40) + F.col("slot")
    full = stored.where(F.col("length") == capacity).withColumn("sequence_id", own).withColumn("offset", F.lit(0).cast("long"))

    shorter = stored.where(F.col("length") < capacity)
    counts = shorter.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # under `capacity` rows
    places = spark.createDataFrame(
        plan(histogram, capacity), "place_length long, first long, n long, first_sequence long, offset long"
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = shorter.join(ranks, ["part", "length"]).withColumn("rank", F.col("before") + F.col("slot"))
    beyond = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("place_length")) & (beyond >= 0) & (beyond < F.col("n")))
    return full.select(*result).unionByName(placed.withColumn("sequence_id", F.col("first_sequence") + beyond).select(*result))


def pack_whole_documents_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents, uncut where they fit, in few sequences of 2048 tokens; the vocabulary is by default the one in TOKENIZER_DIR."""
    import os

    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_whole(table(spark, data_dir, "documents"), path).drop("ids")
