"""Line deduplication that moves hashes and bitmaps instead of text.

Each line's key (white space stripped at both ends, A-Z lower-cased) is hashed
to 128 bits.  The hashes are range-partitioned and sorted by document and
position, so one pass over a partition streams each key's first occurrence and
number of documents.  What comes back to a document is a bitmap with one bit
per line, and only documents that lose a line get one.

A line found in a third of all documents is dealt over many ranges by a salt
taken from its document; the ranges' summaries, one row each, are then added.

Rows with the same doc_id and text count as one document and are treated
alike.  A null text is one empty line.  An empty key is never a duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlens.llm.common import WHITE_SPACE, bind, lower_ascii, table, text_key, written

SALTS = 256
WORD = 64  # bits of a bitmap word


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, at, h1, h2) of every line; h1 is null for an empty key."""
    exploded = docs.select(
        "doc_id", text_key().alias("text_key"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "line")
    )
    key = F.btrim(lower_ascii(F.col("line")), F.lit(WHITE_SPACE))
    keyed = exploded.select("doc_id", "text_key", "at", key.alias("key"))
    filled = F.col("key") != ""
    return keyed.select(
        "doc_id",
        "text_key",
        "at",
        F.when(filled, F.xxhash64("key")).alias("h1"),
        F.when(filled, F.xxhash64(F.lit(1), "key")).alias("h2"),
    )


def _line_groups(lines: DataFrame) -> DataFrame:
    """Per key: documents that hold it and its first occurrence by document and position."""
    salted = (
        lines.where(F.col("h1").isNotNull())
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SALTS)).cast("int"))
        .repartitionByRange("h1", "h2", "salt")
    )
    order = Window.partitionBy("h1", "h2", "salt").orderBy("doc_id", "text_key", "at")
    new_document = F.coalesce(
        ~(F.lag("doc_id").over(order).eqNullSafe(F.col("doc_id")) & (F.lag("text_key").over(order) == F.col("text_key"))),
        F.lit(True),
    )
    streamed = salted.select("h1", "h2", "salt", "doc_id", "text_key", "at", new_document.alias("new_document"))
    return streamed.groupBy("h1", "h2").agg(
        F.sum(F.col("new_document").cast("long")).alias("documents"),
        F.min(F.struct("doc_id", "text_key", "at")).alias("first"),
    )


def drop_bitmaps(docs: DataFrame, min_documents: int = 2, keep_first: bool = True, keep_document: bool = False) -> DataFrame:
    """(doc_id, text_key, n_dropped, words) of every document that loses a line.

    Bit ``at % 64`` of ``words[at / 64]`` is set where line ``at`` is dropped:
    a line whose key ``min_documents`` documents hold, or with ``keep_first``
    every such line but the key's first one.  With ``keep_document`` the key's
    first document keeps all its lines of that key.
    """
    lines = written(_lines(docs), "line_hashes")
    common = _line_groups(lines).where(F.col("documents") >= min_documents)
    flagged = lines.join(common, ["h1", "h2"], "left")
    dropped = F.col("documents").isNotNull()
    if keep_document:
        dropped = dropped & ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
    elif keep_first:
        dropped = dropped & ~F.struct("doc_id", "text_key", "at").eqNullSafe(F.col("first"))
    bit = F.when(dropped, F.expr(f"shiftleft(1L, at % {WORD})")).otherwise(F.lit(0).cast("long"))
    words = flagged.groupBy("doc_id", "text_key", F.floor(F.col("at") / WORD).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    return (
        words.groupBy("doc_id", "text_key")
        .agg(
            F.sum(F.bit_count("bits").cast("long")).alias("n_dropped"),
            F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"),
        )
        .where(F.col("n_dropped") > 0)
    )


def drop_lines(docs: DataFrame, min_documents: int = 2, keep_first: bool = True, keep_document: bool = False) -> DataFrame:
    """(document, n_lines, n_dropped, text): each document's text without its dropped lines."""
    bitmaps = drop_bitmaps(docs, min_documents, keep_first, keep_document).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_dropped", "words"
    )
    rows = docs.select(F.struct("*").alias("document"), text_key().alias("text_key"))
    joined = rows.join(bitmaps, F.col("document.doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    text = F.coalesce(F.col("document.text"), F.lit(""))
    kept = F.array_join(
        F.filter(
            F.split(text, "\n"),
            lambda line, at: F.getbit(F.get("words", F.floor(at / WORD).cast("int")), F.pmod(at, F.lit(WORD))) == 0,
        ),
        "\n",
    )
    return joined.select(
        "document",
        bind(F.split(text, "\n"), F.size).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("words").isNull(), text).otherwise(kept).alias("text"),
    )


def drop_common_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents share, as a digest."""
    out = drop_lines(table(spark, data_dir, "documents"), min_documents=10, keep_first=False)
    return out.select(
        F.col("document.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def without_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """The documents with shared lines removed from all but the first document that holds them.

    So a text with many copies stays whole in the first of them.  ``n_chars``,
    where present, follows the new text.
    """
    out = drop_lines(docs, min_documents, keep_document=True)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in docs.columns])
