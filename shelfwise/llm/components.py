"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.steps import with_group_aggregates
from shelfwise.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list; ``root`` is its component's minimum.

    The graph converges to a star forest in a number of iterations that grows logarithmically with
    component size. Each step aggregates and joins, so no task holds a node's adjacency list in memory.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node > root")
    min_root = F.min("root").alias("least")
    while not _is_star_forest(edges := materialize(edges.distinct())):
        large_star = with_group_aggregates(
            edges.union(edges.select("root", "node")), ["node"], min_root
        ).filter("root > node")
        edges = large_star.select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")
        )
        small_star = with_group_aggregates(
            materialize(edges.distinct()), ["node"], min_root
        )
        relinked_node = F.when(
            F.col("root") == F.col("least"), F.col("node")
        ).otherwise(F.col("root"))
        edges = small_star.select(
            relinked_node.alias("node"), F.col("least").alias("root")
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    nodes = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "end")
    )
    return (
        nodes.groupBy("end")
        .agg((F.max("is_greater") * F.count("*")).alias("degree"))
        .filter("degree > 1")
        .isEmpty()
    )
