"""Connected components on DataFrames.

Groups of nodes that share an attribute are linked as a star to the group's
smallest node, never as all pairs, so a group of a million nodes gives a
million edges rather than half a trillion.  Components are then found with
the alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which need O(log^2 n) rounds.
Every round is a pair of grouped minimums and joins; its edges are
checkpointed to the shared checkpoint folder so lineage stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(members: DataFrame, node: str, group_cols: Sequence[str]) -> DataFrame:
    """Edges (src, dst) linking every node of a group to the group's smallest node."""
    pairs = members.select(F.col(node).alias("src"), *group_cols).distinct()
    roots = pairs.groupBy(*group_cols).agg(F.min("src").alias("dst"))
    return pairs.join(roots, list(group_cols), "inner").where(F.col("src") != F.col("dst")).select("src", "dst")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = both.join(low, "src").where(F.col("dst") > F.col("src"))
    return out.select(F.col("dst").alias("src"), F.col("m").alias("dst")).where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    low = directed.groupBy("u").agg(F.min("v").alias("m"))
    joined = directed.join(low, "u")
    to_min = joined.select(F.col("v").alias("src"), F.col("m").alias("dst"))
    center = low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return to_min.unionByName(center).where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and exact sum of 64-bit row hashes of a set of edges."""
    hashed = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node on an edge; the component is its smallest node.

    Node ids may be of any orderable type; strings compare by code point.
    Raises ``RuntimeError`` if the rounds have not converged after
    ``max_rounds`` (far beyond the logarithmic bound).
    """
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every component is a star around its smallest node.
    both = _both_ways(current)
    return both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("component"))
