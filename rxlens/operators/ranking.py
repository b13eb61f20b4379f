"""Ranking, numbering and top-k within groups.

Ranking by a single value column is done on the *distinct values* of each
group instead of on the rows: the (group, value) pairs are aggregated with a
map-side combine, ranked in a small window, and joined back to the rows.  The
large side is then never shuffled into one task per group, so a group holding
a third of all rows costs no more than any other.  The join back is left to
Spark's join selection: the ranked side, bounded by the number of distinct
(group, value) pairs, is stored first, so that Spark broadcasts it only if its
known size allows (:func:`rxlens.operators.aggregation.stage_side_table`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.operators.aggregation import stage_side_table
from rxlens.workspace import work_root


def _order(col: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(col)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def join_null_safe(rows: DataFrame, keys: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with null equal to null, keeping one copy of the key columns."""
    renamed = keys
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__k_{c}")
    cond = None
    for c in cols:
        term = rows[c].eqNullSafe(renamed[f"__k_{c}"])
        cond = term if cond is None else cond & term
    joined = rows.join(renamed, cond, how)
    return joined.drop(*[f"__k_{c}" for c in cols])


def rank_by_value(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    method: str = "dense",
    descending: bool = False,
    nulls_first: bool | None = None,
    k: int | None = None,
    rank_col: str = "rn",
) -> DataFrame:
    """Rank every row within its group by one value column.

    ``method`` is ``'dense'`` (ties share a rank, no gaps) or ``'rank'``
    (ties share a rank, gaps after them: 1 + rows ordered strictly before).
    Groups compare exactly and a null group value is a group of its own.
    Nulls sort first ascending and last descending unless ``nulls_first`` says
    otherwise.  With ``k`` only rows of rank ``k`` or less are kept, ties
    included.
    """
    if nulls_first is None:
        nulls_first = not descending
    group_cols = list(group_cols)
    values = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group_cols).orderBy(_order(value_col, descending, nulls_first))
    if method == "dense":
        ranked = values.withColumn(rank_col, F.dense_rank().over(w))
    elif method == "rank":
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        ranked = values.withColumn(rank_col, F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1)
    else:
        raise ValueError(f"unknown rank method: {method}")
    ranked = ranked.withColumn(rank_col, F.col(rank_col).cast(T.IntegerType())).drop("__n")
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return join_null_safe(df, stage_side_table(ranked), group_cols + [value_col])


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    method: str = "dense",
    descending: bool = False,
    rank_col: str = "rn",
) -> DataFrame:
    """Rows whose rank by ``value_col`` within the group is ``k`` or less, ties kept."""
    return rank_by_value(df, group_cols, value_col, method=method, descending=descending, k=k, rank_col=rank_col)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... in order of ``order_cols``.

    Ascending, nulls first.  Unlike a window row number, a large group is not
    sent to a single task: rows are range-partitioned on (group, order) so a
    hot group spreads over many partitions, each partition numbers its own rows
    from a monotonically increasing id, and a small per-(partition, group)
    table of counts supplies each partition's offset within its group.  The
    sorted rows are checkpointed to the shared checkpoint folder so that both
    steps read one materialised copy.
    """
    group_cols = list(group_cols)
    keys = [F.col(c).asc_nulls_first() for c in group_cols + list(order_cols)]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_root(df.sparkSession)
    # Materialised once (reliable checkpoint): the offsets and the numbers must
    # come from the very same partitioning and ids, which two evaluations of
    # the plan would not guarantee.
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Fresh column identities, so the result can be joined back to ``df``.
    ordered = ordered.select(*[F.col(c).alias(c) for c in ordered.columns])
    stats = ordered.groupBy("__pid", *group_cols).agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__cnt")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0))).drop("__cnt")
    # At most (partitions + groups) rows: each partition holds one contiguous key range.
    joined = join_null_safe(ordered, stage_side_table(stats), ["__pid"] + group_cols)
    return joined.withColumn(
        rank_col, (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast(T.IntegerType())
    ).drop("__pid", "__mid", "__first", "__offset")
