"""Distributed connected components, without requiring the graph to fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.rows import materialize_and_coalesce


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour and the degree of each node that has a smaller neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, root, root, NULL) AS (node, root)"
    )
    stats_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )
    return materialize_and_coalesce(stats_df.filter("lowest IS NOT NULL"))


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the smallest node in its component.

    That smallest node has no row of its own. Each iteration connects a node's smaller neighbours to
    the smallest of them and then applies pointer jumping, so even long chains converge quickly.
    Only aggregations and joins on materialized tables are used, so no task collects all neighbours
    of a high-degree node, and adaptive query execution can split skewed partitions.
    """
    oriented_df = input_edges_df.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges_df = materialize_and_coalesce(oriented_df.filter("node <> root").distinct())
    while (
        not (min_neighbours_df := _find_min_neighbours(edges_df))
        .filter("degree > 1")
        .isEmpty()
    ):
        hooked_df = edges_df.join(min_neighbours_df, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        parents_df = min_neighbours_df.selectExpr("node AS root", "lowest")
        compressed_df = hooked_df.join(parents_df, "root", "left").selectExpr(
            "node", "nvl(lowest, root) AS root"
        )
        edges_df = materialize_and_coalesce(compressed_df.distinct())
    return edges_df
