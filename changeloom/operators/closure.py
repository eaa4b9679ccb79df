"""Transitive closure of a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.operators.joins import lookup, union_all
from changeloom.session import materialize

LEVELS_PER_PLAN = 5


def build_closure_table(
    nodes: DataFrame, key: str, parent_key: str, max_depth: int
) -> DataFrame:
    """Return each (ancestor_id, descendant_id) within `max_depth` edges, with its minimum `depth`.

    Each node is its own ancestor at depth 0. References to missing parents are ignored, and cycles
    produce no duplicates. Traversal goes from child to parent, and each node has at most one
    parent, so a level never has more rows than there are nodes.
    """
    node_ids = nodes.selectExpr(f"{key} AS _parent")
    parent_refs = nodes.selectExpr(f"{key} AS ancestor_id", f"{parent_key} AS _parent")
    edges = lookup(parent_refs, node_ids, "_parent", how="left_semi")

    level = nodes.selectExpr(
        f"{key} AS ancestor_id", f"{key} AS descendant_id", "0 AS depth"
    )
    levels = [level]
    for depth in range(1, max_depth + 1):
        level = lookup(level, edges, "ancestor_id", how="inner").selectExpr(
            "_parent AS ancestor_id", "descendant_id", f"{depth} AS depth"
        )
        if depth % LEVELS_PER_PLAN == 0 and depth < max_depth:
            level = materialize(level)
            if level.isEmpty():
                break
        levels.append(level)
    pairs = union_all(levels).groupBy("ancestor_id", "descendant_id")
    return pairs.agg(F.min("depth").alias("depth"))
