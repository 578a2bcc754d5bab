"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from studytrail.operators.joins import null_safe_join
from studytrail.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node in the two-column ``edge_list`` with the smallest node ID in its component.

    Returns ``node`` and ``component`` columns. Isolated nodes are excluded.
    """
    node_cols = edge_list.columns
    edges = _materialize_distinct_edges(
        edge_list.select(
            greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_distinct_edges(_small_star(_large_star(edges)))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.where(col("high") != col("low")).distinct())


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = null_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(source_node.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points_down") & (count("*") > 1)).alias("is_unsettled")
    )
    return nodes.where("is_unsettled").isEmpty()
