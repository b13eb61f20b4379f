"""CSV records that hold line breaks, read by as many tasks as the files have blocks.

Whether a line starts a record depends on the quotes before it in its file.  They
are counted per block first; a running count over the few blocks of a file then
tells how each block begins, so every block finds its own records.  Only the
pieces of records that cross from one block into the next are brought together.

Quotes inside a value are escaped by a backslash or doubled, and a value that is
not quoted holds none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = ["file", "block"]


def _joined(pieces: Column) -> Column:
    """The texts of (.., text) structs in their order, as the lines of one text."""
    return F.array_join(F.transform(F.sort_array(pieces), lambda p: p["text"]), "\n")


def csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file, block, line, record): every record of the files as text, and where it starts; line 1 of block 0 is a header."""
    lines = (
        spark.read.option("lineSep", "\n")
        .text(list(paths))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("text"),
            (F.length(F.regexp_replace("value", r'(?s)\\.|[^"\\]|\\$', "")) % 2).alias("odd"),
        )
    )
    in_block = Window.partitionBy(*BLOCK).orderBy("at")
    before = F.sum("odd").over(in_block) - F.col("odd")

    # How each block ends, and its last line that starts a record if the block begins outside (even) or inside (odd) quotes.
    counted = lines.select(*BLOCK, "odd", F.row_number().over(in_block).alias("line"), (before % 2).alias("inside"))
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = (
        counted.groupBy(*BLOCK)
        .agg(
            F.sum("odd").alias("quotes"),
            F.max(F.when(F.col("inside") == 0, F.col("line"))).alias("even"),
            F.max(F.when(F.col("inside") == 1, F.col("line"))).alias("odd_line"),
        )
        .withColumn("begins", (F.sum("quotes").over(in_file) - F.col("quotes")) % 2)
        .withColumn("last", F.when(F.col("begins") == 0, F.col("even")).otherwise(F.col("odd_line")))
        .withColumn("ends", (F.col("begins") + F.col("quotes")) % 2)
        .withColumn("own", F.when(F.col("last").isNotNull(), F.struct("block", F.col("last").alias("line"))))
        .withColumn("owner", F.last("own", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*BLOCK, "begins", "ends", "last", "owner")
    )

    placed = lines.select(*BLOCK, "text", F.row_number().over(in_block).alias("line"), before.alias("before")).join(blocks, BLOCK)
    starts = F.when((F.col("begins") + F.col("before")) % 2 == 0, F.col("line"))
    pieces = (
        placed.withColumn("start", F.max(starts).over(Window.partitionBy(*BLOCK).orderBy("line")))
        .groupBy(*BLOCK, "start")
        .agg(
            _joined(F.collect_list(F.struct("line", "text"))).alias("text"),
            F.first("owner").alias("owner"),
            F.first((F.col("ends") == 1) & F.col("start").eqNullSafe(F.col("last"))).alias("open"),
        )
    )
    crossing = F.col("start").isNull() | F.col("open")
    whole = pieces.where(~crossing).select(*BLOCK, F.col("start").alias("line"), "text")
    first = F.when(F.col("start").isNull(), F.col("owner")).otherwise(F.struct("block", F.col("start").alias("line")))
    put_together = (
        pieces.where(crossing)
        .select("file", first.alias("first"), F.struct("block", "text").alias("piece"))
        .groupBy("file", "first")
        .agg(_joined(F.collect_list("piece")).alias("text"))
        .select("file", "first.block", "first.line", "text")
    )
    records = whole.unionByName(put_together)
    return records.select(*BLOCK, "line", F.regexp_replace("text", r"\r$", "").alias("record")).where("record != ''")


def multi_line_csv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], options: Mapping[str, str]) -> DataFrame:
    """The rows of CSV files with a header line, as text; values may hold line breaks."""
    schema = ", ".join(f"`{c.replace('`', '``')}` {T.StringType().simpleString()}" for c in columns)
    rows = csv_records(spark, paths).where("block > 0 OR line > 1")
    settings = {**options, "header": "false", "multiLine": "true"}  # keeps line breaks inside values as they are
    return rows.select(F.from_csv("record", schema, settings).alias("row")).select("row.*")
