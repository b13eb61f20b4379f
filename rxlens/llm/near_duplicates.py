"""Near-duplicate documents by weighted MinHash, banding and exact verification.

Two documents belong to one class when a chain of pairs with at least 0.8 of
their five-word shingle occurrences in common connects them.

1. Every text gets a content hash and a BagMinHash signature cut into bands.
2. Texts with the same words are represented by one row, so a text copied a
   million times costs no more than a single one.
3. Texts that agree in a band are candidates.  Candidates are gathered into
   connected sets, each text once.  A set is compared inside one task, by exact
   multiset overlap; a large set is first cut into blocks, and each pair of
   blocks is a task of its own.  A task returns links that connect the texts it
   found similar, not all similar pairs.
4. The links' connected components are the classes.

With 32 bands of 6 values, a pair at similarity 0.8 shares a band with
probability 0.9999, and a more similar pair with a higher one.

Null and empty texts have no words: they form one class of equal texts.  Rows
that repeat a doc_id are judged by their own text.  A class is named by its
smallest doc_id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm import shingles
from rxlens.llm.common import table, words_of, written
from rxlens.operators.graph import connected_components

BANDS, ROWS = 32, 6
SIMILARITY = 0.8
BLOCK_TEXTS = 1024  # texts a task compares with each other or with as many others
BLOCK_BYTES = 16_000_000
SLICE_BYTES = 3_000_000  # text signed at a time


def _slices(texts: list[bytes | None]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"") + 500
        if size >= SLICE_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from hashlib import md5

    for frame in frames:
        texts = list(frame["text"])
        for part in _slices(texts):
            bags = [shingles.shingle_counts(t) for t in texts[part]]
            keys = shingles.bands(shingles.signatures(bags, BANDS * ROWS), ROWS)
            yield pd.DataFrame({
                "node": frame["node"].iloc[part],
                "doc_id": frame["doc_id"].iloc[part],
                "content": [md5(b" ".join(words_of(t))).digest() for t in texts[part]],
                "bands": [k if len(b[0]) else None for k, b in zip(keys, bags, strict=True)],
            })


def links(texts: list[bytes | None], similarity: float) -> list[tuple[int, int]]:
    """Links (i, j) that connect all texts joined by a chain of similar pairs.

    One text at a time is held against all others through the lists of texts
    that hold each shingle, which gives every overlap exactly.
    """
    bags = [shingles.shingle_counts(t) for t in texts]
    sizes = np.array([c.sum() for _, c in bags])
    owner = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    distinct, shingle = np.unique(np.concatenate([h for h, _ in bags]), return_inverse=True)
    count = np.concatenate([c for _, c in bags])
    order = np.argsort(shingle, kind="stable")
    holder, held = owner[order], count[order]
    ends = np.cumsum(np.bincount(shingle, minlength=len(distinct)))
    starts = np.concatenate(([0], ends[:-1]))
    first = np.concatenate(([0], np.cumsum([len(h) for h, _ in bags])))
    group, found = np.arange(len(bags)), []
    for i in range(len(bags)):
        own = slice(first[i], first[i + 1])
        lengths = (ends - starts)[shingle[own]]
        jumps = np.repeat(starts[shingle[own]] - (np.cumsum(lengths) - lengths), lengths)
        at = jumps + np.arange(len(jumps))
        shared = np.bincount(holder[at], np.minimum(held[at], np.repeat(count[own], lengths)), len(bags))
        for j in np.flatnonzero(shared >= similarity * (sizes + sizes[i] - shared) - 1e-9):
            if group[i] != group[j]:
                found.append((i, int(j)))
                group[group == group[j]] = group[i]
        if (group == group[0]).all():
            break
    return found


def _compared(frame: pd.DataFrame) -> pd.DataFrame:
    nodes = frame["node"].to_numpy()
    pairs = links(list(frame["text"]), SIMILARITY) if len(frame) > 1 else []
    return pd.DataFrame({"src": [nodes[i] for i, _ in pairs], "dst": [nodes[j] for _, j in pairs]}, dtype="int64")


def _sets(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """(a, b, c, node): cells of texts to compare.

    A set of candidates is a connected component of shared bands.  Where one has
    grown beyond a block, its bands are the sets instead, so that a long chain of
    loosely similar texts costs its length and not its square.  What is still
    larger than a block is dealt over blocks, and every two of those are a cell.
    """
    edges = shared.where(F.col("node") != F.col("pivot")).select(F.col("node").alias("src"), F.col("pivot").alias("dst"))
    component = connected_components(edges).join(sizes, "node")
    total = component.groupBy("component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    fits = (F.col("n") <= BLOCK_TEXTS) & (F.col("bytes") <= BLOCK_BYTES)
    member = written(component.join(total.withColumn("fits", fits).select("component", "fits"), "component"), "candidates")
    small = member.where("fits").select(F.lit(0).alias("kind"), F.col("component").alias("unit"), "node", "bytes")
    large = shared.join(member.where("NOT fits"), "node").select(F.lit(1).alias("kind"), F.col("band").alias("unit"), "node", "bytes")
    units = small.unionByName(large)
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int")
    unit_blocks = units.groupBy("kind", "unit").agg(blocks.alias("blocks"))
    dealt = units.join(unit_blocks, ["kind", "unit"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.select("kind", "unit", "own", other.alias("other"), "node").select(
        "kind", "unit", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node"
    )


def _classes(rows: DataFrame) -> DataFrame:
    """(doc_id, node, class_id, representative) of stored rows (node, doc_id, text)."""
    rows = rows.select("node", "doc_id", F.col("text").cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"node long, doc_id {id_type}, content binary, bands array<long>"
    signed = written(rows.mapInPandas(_signed, schema), "signatures")

    contents = signed.groupBy("content").agg(F.min("node").alias("node"))
    exploded = signed.select("node", F.explode("bands").alias("band")).join(contents.select("node"), "node", "left_semi")
    buckets = exploded.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    shared = written(exploded.join(buckets.select("band", "pivot"), "band"), "shared_bands")
    sizes = rows.select("node", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    texts = _sets(shared, sizes).join(rows.select("node", "text"), "node")
    found = texts.groupBy("kind", "unit", "low", "high").applyInPandas(_compared, "src long, dst long")
    component = connected_components(found)

    named = contents.join(component, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    classed = signed.select("node", "doc_id", "content").join(named, "content")
    # The first row in order of doc_id (nulls last) stands for its class.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    classes = classed.groupBy("component").agg(F.min(order).alias("first"))
    return classed.join(classes, "component").select(
        "doc_id", "node", F.col("first.doc_id").alias("class_id"), (F.col("node") == F.col("first.node")).alias("representative")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, representative) of every row; each class has exactly one representative."""
    numbered = written(docs.select(F.monotonically_increasing_id().alias("node"), "doc_id", "text"), "texts")
    return _classes(numbered).select("doc_id", "class_id", "representative")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of every near-duplicate class, with its columns unchanged."""
    numbered = written(docs.select(F.monotonically_increasing_id().alias("node"), F.struct("*").alias("document")), "documents")
    kept = _classes(numbered.select("node", "document.doc_id", "document.text")).where("representative")
    return numbered.join(kept, "node", "left_semi").select("document.*")
