"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each step reconnects edges to the smallest neighbour of one endpoint, until every component is a
star around its smallest node. Adjacency lists are never collected: the minimum uses partial
aggregation, and adaptive query execution handles skew when joining it back to a hub's edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barlens.llm.scratch import ScratchDirectory


def connected_components(raw_edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``raw_edges`` has two integer columns. Edge direction, duplicates, self-loops and edges with a
    null endpoint are ignored.
    """
    ordered = raw_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = scratch.table(ordered.filter("high != low").distinct())
    step, next_step = _large_star, _small_star
    while True:
        nodes = scratch.table(_min_neighbours(edges))
        if nodes.filter("degree > 1").isEmpty():
            return edges.toDF("node", "root")
        edges = scratch.table(step(edges, nodes))
        step, next_step = next_step, step


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each node that has a smaller neighbour.

    In a star forest, all such nodes have degree 1.
    """
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    aggs = F.min("neighbour").alias("smallest"), count("*").alias("degree")
    return adjacency.groupBy("node").agg(*aggs).filter("smallest < node")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes, col("low") == col("node"), "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(nodes, col("high") == col("node"))
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
