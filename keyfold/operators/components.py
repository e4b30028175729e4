"""Connected components of an undirected graph given as an edge DataFrame.

Alternating "large-star" and "small-star" rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) relabel every node to the smallest node of its component in
O(log^2 n) rounds.  Each round is two aggregations and a join; no node's neighbours are ever
collected into a list, so a node with a huge degree only makes its aggregation larger, which
partial aggregation absorbs.  Edges are written after every round to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    m = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # orient every edge from the larger to the smaller end
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = directed.groupBy("u").agg(F.min("v").alias("m"))
    linked = directed.join(m, "u")
    moved = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    anchors = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(anchors).distinct()


def connected_components(
    edges: DataFrame,
    materialize: Callable[[str, DataFrame], DataFrame],
    max_rounds: int = 200,
) -> DataFrame:
    """``edges(u, v)`` of comparable node ids -> ``(node, component)`` with component = smallest node.

    Only nodes that appear in an edge are listed.  ``materialize(name, df)`` writes and re-reads
    an intermediate result.
    """
    current = materialize("cc_0", edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    for i in range(1, max_rounds + 1):
        nxt = materialize(f"cc_{i}", _small_star(_large_star(current)))
        changed = nxt.subtract(current).limit(1).count() + current.subtract(nxt).limit(1).count()
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    both = _both_ways(current)
    smallest = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
    return smallest.select("node", F.least(F.col("node"), F.col("m")).alias("component"))
