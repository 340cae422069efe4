"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps use only min
aggregations and joins, never increase the edge count, and roughly halve a path on each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tillhouse.operators.skew import detach_key
from tillhouse.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its lowest reachable node, ``component``.

    Nodes that have only self-loops are excluded.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    while True:
        edges = materialize(edges.where("high != low").distinct(), "edges")
        nodes = materialize(_neighbourhoods(edges), "nodes")
        # The graph has converged to stars once every node with a lower neighbour has degree 1.
        if nodes.where("lowest < node AND degree > 1").isEmpty():
            return nodes.selectExpr("node", "lowest AS component")
        edges = _small_star(_large_star(edges, nodes))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum of the node and its neighbours."""
    return (
        edges.selectExpr("explode(array(high, low)) AS node", "low")
        .groupBy("node")
        .agg(F.min("low").alias("lowest"), count("*").alias("degree"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    return edges.join(nodes, col("low") == col("node")).selectExpr(
        "high", "lowest AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbours = detach_key(
        edges.groupBy("high").agg(F.min("low").alias("lowest")), "high"
    )
    joined = edges.join(min_neighbours, "high")
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
