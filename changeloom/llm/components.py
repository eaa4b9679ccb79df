"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.corpus import CheckpointStore
from changeloom.operators.joins import lookup


def connected_components(
    edges: DataFrame, checkpoints: CheckpointStore, name: str
) -> DataFrame:
    """Map each node (`doc_id`) of the (`a`, `b`) edges to its component's minimum node (`name`).

    The minimum nodes themselves are omitted. Each iteration is checkpointed, never increases the
    edge count, and handles high-degree nodes with partial aggregation and a splittable join.
    """
    oriented = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    graph = checkpoints.store(name, oriented.filter("high != low").distinct())
    while not _is_star_forest(graph):
        graph = checkpoints.store(
            name, _small_star_step(_large_star_step(graph)).distinct()
        )
    return graph.selectExpr("high AS doc_id", f"low AS {name}")


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = lookup(edges, _min_neighbors(edges, "low"), "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = lookup(edges, _min_neighbors(edges, "high"), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return not nodes.filter("tangled").count()
