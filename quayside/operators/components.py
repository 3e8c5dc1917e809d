"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
exceeds that of the input, and in practice long chains converge in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from quayside.operators.joins import lookup_join
from quayside.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the smallest reachable node."""
    edges = df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("neighbour"),
    )
    edges = materialize(edges.filter("node != neighbour"))
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            roots = edges.selectExpr("neighbour AS node", "neighbour").distinct()
            return edges.union(roots).withColumnRenamed("neighbour", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return lookup_join(
        edges, edges.groupBy("node").agg(expr("min(neighbour) AS lowest")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, lowest) AS neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        _with_min_neighbour(edges)
        .selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("min(neighbour) < node AND count(*) > 1 AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
