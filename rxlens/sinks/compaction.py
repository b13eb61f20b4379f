"""Merging the small files that repeated appends leave in a partitioned table.

The rows of a crowded partition are written anew to a folder of their own, and
then the catalog points the partition there.  A reader gets the old files or the
new ones, never both, also after a stop half-way.  The old files stay where they
are for queries that began before; expire them as the store's retention says.
No append to the table may run at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.operators.ranking import join_null_safe
from rxlens.sinks import tables

FILE_BYTES = 128 * 1024 * 1024


@contextmanager
def _open_writers(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task keep up to ``most`` partitions' files open, instead of sorting all its rows by partition first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def partition_files(spark: SparkSession, table: str, column: str) -> DataFrame:
    """(column, row_count, files, bytes) of every partition that holds rows."""
    spark.catalog.refreshTable(table)
    by_file = spark.table(table).groupBy(column, F.col("_metadata.file_path"), F.col("_metadata.file_size").alias("size")).count()
    return by_file.groupBy(column).agg(F.sum("count").alias("row_count"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def _folders(rows: DataFrame, column: str) -> DataFrame:
    """(column as text, folder) of every partition; tasks hold one entry for each, not one a row."""
    return rows.select(F.col(column).cast("string"), F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).distinct()


def compact_table(spark: SparkSession, table: str, column: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge files wherever a partition by ``column`` has more than its size needs; return how many partitions that were."""
    wanted = F.ceil(F.col("bytes") / file_bytes).cast("int")
    crowded = partition_files(spark, table, column).where(F.col("files") > wanted).select(column, wanted.alias("__wanted"))
    values = [row[0] for row in crowded.select(column).collect()]  # one for each partition folder to be switched
    if not values:
        return 0
    folder = f"{tables.table_location(spark, table)}_merged/{uuid.uuid4().hex}"
    rows = spark.table(table)
    slot = F.pmod(F.xxhash64(*[c for c in rows.columns if c != column]), F.col("__wanted"))
    merged = join_null_safe(rows, crowded, [column]).repartition(F.col(column), slot).drop("__wanted")
    with _open_writers(spark, 8):
        merged.write.partitionBy(column).parquet(folder)
    places = dict(_folders(spark.read.parquet(folder), column).collect())
    for value in values:
        spec = "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
        place = unquote(places[None if value is None else str(value)]).replace("'", "\\'")  # Spark gives file paths as URIs
        spark.sql(f"ALTER TABLE {tables.quote(table)} PARTITION (`{column}` = {spec}) SET LOCATION '{place}'")
    spark.catalog.refreshTable(table)
    return len(values)
