"""Packing of tokenised documents into training sequences of a fixed length.

1. Every document is tokenised once; its ids are stored.  Whole multiples of the
   sequence length fill sequences of their own, which leaves a rest shorter than
   a sequence.
2. The rests' lengths are counted.  Shortest-pack-first over this histogram
   (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021)
   places the longest first, each into the emptiest sequence that has room, for
   all documents of one length at a time.  The histogram has fewer entries than
   a sequence has tokens, however many documents there are.
3. A small share of the documents is held back and cut to fill the gaps that
   remain.  What is left of it makes sequences whose lengths are powers of two,
   so that no sequence needs padding.
4. Each document takes its place by its rank among those of equal length.

A null text is empty.  Every document ends in an end token, so none is lost.
Rows that repeat a doc_id are packed like any others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlens.llm.common import table, written
from rxlens.llm.tokens import Encoder, running_numbers, text_blocks

CAPACITY = 2048
END_ID = 1


class Place(NamedTuple):
    """Where documents of one rest length go: ranks [rank, rank + n) into sequences [sequence, sequence + n)."""

    rest: int
    rank: int
    n: int
    start: int
    length: int
    sequence: int
    offset: int


class Gap(NamedTuple):
    """Sequences [sequence, sequence + n) that have room for ``room`` tokens at ``offset``."""

    room: int
    n: int
    sequence: int
    offset: int


def _pack(histogram: dict[int, int], capacity: int) -> tuple[list[Place], list[Gap], int]:
    """Places for whole rests, the gaps left and the number of sequences."""
    places: list[Place] = []
    heap: list[tuple[int, Gap]] = []  # emptiest first
    sequences = 0
    for rest in sorted(histogram, reverse=True):
        rank, left = 0, histogram[rest]
        while left:
            if heap and heap[0][1].room >= rest:
                gap = heapq.heappop(heap)[1]
            else:
                # New sequences, each to be filled with as many rests of this length as fit.
                gap = Gap(capacity, -(-left // (capacity // rest)), sequences, 0)
                sequences += gap.n
            n = min(left, gap.n)
            copies = max(1, min(gap.room // rest, left // n))
            for k in range(copies):
                places.append(Place(rest, rank + k * n, n, 0, rest, gap.sequence, gap.offset + k * rest))
            if gap.n > n:
                heapq.heappush(heap, (-gap.room, Gap(gap.room, gap.n - n, gap.sequence + n, gap.offset)))
            used = copies * rest
            if gap.room > used:
                heapq.heappush(heap, (used - gap.room, Gap(gap.room - used, n, gap.sequence, gap.offset + used)))
            rank, left = rank + copies * n, left - copies * n
    return places, [g for _, g in heap], sequences


def _fill(gaps: list[Gap], held: list[tuple[int, int, int]]) -> list[Place]:
    """Places for held-back rests (rest, rank, n), cut so that they fill the gaps exactly.

    The largest batches on both sides are matched first, which keeps the places few.
    """
    free = [(-g.n, g) for g in gaps]
    cut = [(-n, rest, rank, 0) for rest, rank, n in held]
    heapq.heapify(free)
    heapq.heapify(cut)
    places = []
    while cut:
        minus, rest, rank, start = heapq.heappop(cut)
        gap = heapq.heappop(free)[1]
        n, length = min(-minus, gap.n), min(rest - start, gap.room)
        places.append(Place(rest, rank, n, start, length, gap.sequence, gap.offset))
        if -minus > n:
            heapq.heappush(cut, (minus + n, rest, rank + n, start))
        if rest - start > length:
            heapq.heappush(cut, (-n, rest, rank, start + length))
        if gap.n > n:
            heapq.heappush(free, (n - gap.n, Gap(gap.room, gap.n - n, gap.sequence + n, gap.offset)))
        if gap.room > length:
            heapq.heappush(free, (-n, Gap(gap.room - length, n, gap.sequence, gap.offset + length)))
    return places


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Place]:
    """Places for every rest of the histogram (length -> documents)."""
    for percent in (2, 5, 10, 25, 50, 100):
        held = {rest: -(-n * percent // 100) if percent < 100 else n for rest, n in histogram.items()}
        whole = {rest: n - held[rest] for rest, n in histogram.items() if n > held[rest]}
        places, gaps, sequences = _pack(whole, capacity)
        spare = sum(rest * n for rest, n in held.items()) - sum(g.room * g.n for g in gaps)
        if spare >= 0:
            break
    if spare >= capacity:
        gaps.append(Gap(capacity, spare // capacity, sequences, 0))
        sequences += spare // capacity
    for bit in range(capacity.bit_length()):
        if spare % capacity >> bit & 1:
            gaps.append(Gap(1 << bit, 1, sequences, 0))
            sequences += 1
    return places + _fill(gaps, [(rest, histogram[rest] - n, n) for rest, n in held.items() if n])


def tokenised(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Stored rows (doc_id, part, slot, full, doc_tokens, rest, ids).

    ``slot`` numbers the rows of equal ``rest`` within a part, ``full`` the
    whole sequences that come before the row's own in its part.
    """
    model = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, slot long, full long, doc_tokens long, rest long, ids binary"
    names = ["doc_id", "part", "slot", "full", "doc_tokens", "rest", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = Encoder(model), np.array([END_ID], "<u4").tobytes()
        part, slots, full = TaskContext.get().partitionId(), np.zeros(capacity, np.int64), 0
        for doc_ids, texts in text_blocks(batches):
            ids = [x + end for x in encoder.encode(texts)]
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            rest, whole = tokens % capacity, tokens // capacity
            slot = running_numbers(rest, slots)
            before = full + np.cumsum(whole) - whole
            full += int(whole.sum())
            columns = [doc_ids, np.full(len(ids), part, np.int32), slot, before, tokens, rest, pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return written(docs.select("doc_id", "text").mapInArrow(encode, schema), "token_ids")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids) of every piece.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers;
    the pieces of a sequence, in order of ``offset``, are its tokens.
    """
    spark = docs.sparkSession
    stored = tokenised(docs, tokenizer_path, capacity)
    counts = stored.where("rest > 0").groupBy("part", "rest").agg(F.count("*").alias("n"))
    histogram = {r.rest: r.n for r in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect()}  # under `capacity` rows
    places = spark.createDataFrame(
        plan(histogram, capacity) if histogram else [],
        "place_rest long, rank long, n long, start long, length long, sequence_id long, offset long",
    )
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "rest", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    # Whole sequences: numbered by part, far above the planned ones.
    blocks = F.sequence(F.lit(0).cast("long"), F.floor(F.col("doc_tokens") / capacity) - 1)
    whole = stored.where(F.col("doc_tokens") >= capacity).withColumn("block", F.explode(blocks)).select(
        "doc_id",
        (F.col("block") * capacity).alias("start"),
        F.lit(capacity).cast("long").alias("length"),
        "doc_tokens",
        ((F.col("part").cast("long") + 1) * (1 << 40) + F.col("full") + F.col("block")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )
    ranked = stored.where("rest > 0").join(ranks, ["part", "rest"]).withColumn("own_rank", F.col("base") + F.col("slot"))
    fits = (F.col("rest") == F.col("place_rest")) & (F.col("own_rank") >= F.col("rank")) & (F.col("own_rank") < F.col("rank") + F.col("n"))
    rests = ranked.join(F.broadcast(places), fits).select(
        "doc_id",
        (F.col("doc_tokens") - F.col("rest") + F.col("start")).alias("start"),
        "length",
        "doc_tokens",
        (F.col("sequence_id") + F.col("own_rank") - F.col("rank")).alias("sequence_id"),
        "offset",
        "ids",
    )
    piece = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return whole.unionByName(rests).withColumn("ids", piece)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digest of every piece: its place in the document and in its sequence, and a checksum of its ids."""
    return pack(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; the vocabulary is by default the one in TOKENIZER_DIR."""
    import os

    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, data_dir, "documents"), path)
