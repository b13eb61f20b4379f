"""Joins, side tables and global ordering as named, reusable operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.workspace import run_folder


def join_inner(left: DataFrame, right: DataFrame, key_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner equi-join on (left column, right column) pairs; nulls never match.

    Spark chooses the strategy from the sides' sizes: a broadcast hash join
    when one side is measured small, a sort-merge join (with adaptive skew
    splitting) otherwise.
    """
    cond: Column | None = None
    for lc, rc in key_pairs:
        term = left[lc] == right[rc]
        cond = term if cond is None else cond & term
    return left.join(right, cond, "inner")


def sort_rows(df: DataFrame, cols: Sequence[str], descending: bool = False) -> DataFrame:
    """Global sort, nulls first ascending (last descending), by range partitioning."""
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in cols]
    return df.orderBy(*order)


def stage_side_table(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back, for joins to larger tables.

    Spark knows the size of the files, so it broadcasts a small side by its own
    threshold (``spark.sql.autoBroadcastJoinThreshold``) and shuffles a larger
    one, with adaptive execution or without.
    """
    spark = df.sparkSession
    path = run_folder(spark, "side_table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
