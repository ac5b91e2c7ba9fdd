"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
increases, and the number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.operators.joins import with_group_minimum
from chairside.session import checkpoint

# Salt the edges of all nodes while any node has at least this degree.
HUB_DEGREE = 10_000


def connected_components(edges: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest node in that component.

    Args:
        edges: Undirected edges as two non-null node columns. Self-loops are ignored.
    """
    src, dst = (F.col(name) for name in edges.columns)
    graph = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        graph = checkpoint(graph.distinct())
        needs_iteration, max_degree = _check_convergence(graph)
        if not needs_iteration:
            break
        # Large-star preserves each edge's higher endpoint, so no group in this iteration exceeds the measured degrees.
        has_hubs = max_degree >= hub_degree
        graph = _small_star(_large_star(graph, has_hubs), has_hubs)
    roots = graph.select(F.col("low").alias("high"), "low").distinct()
    return graph.unionByName(roots).select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _check_convergence(edges: DataFrame) -> tuple[bool | None, int | None]:
    """Return whether any component is not yet a star rooted at its smallest node, and the maximum degree."""
    degree = F.count("*")
    has_lower_neighbour = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(degree.alias("degree"), (has_lower_neighbour & (degree > 1)).alias("open"))
    )
    return nodes.agg(F.bool_or("open"), F.max("degree")).first()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _with_min_neighbour(adjacency: DataFrame, has_hubs: bool) -> DataFrame:
    if has_hubs:
        return with_group_minimum(adjacency, "node", "neighbour", "lowest")
    return adjacency.withColumn(
        "lowest", F.min("neighbour").over(Window.partitionBy("node"))
    )


def _large_star(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    adjacency = _with_min_neighbour(_symmetrize_edges(edges), has_hubs).filter(
        "neighbour > node"
    )
    return adjacency.select(
        F.col("neighbour").alias("high"), F.least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    adjacency = _with_min_neighbour(edges.toDF("node", "neighbour"), has_hubs)
    high_node = F.when(F.col("neighbour") == F.col("lowest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return adjacency.select(high_node.alias("high"), F.col("lowest").alias("low"))
