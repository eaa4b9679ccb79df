"""Closure table for the rule-based category graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeloom.operators.joins import lookup, union_all
from changeloom.operators.ordered import Ordering, count_after
from changeloom.session import materialize

# The edge rule: p -> c when c > p and MODULUS divides FACTOR * p + c.
FACTOR, MODULUS = 31, 3
MAX_DEPTH = 5

RANKS_PER_BLOCK = 4096


def build_rule_closure(categories: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return every (ancestor, descendant, depth) with a path of exactly that length, plus names.

    Edges are never materialized. A node's successors are all the larger ids in one residue class.
    The nodes reachable at a given depth therefore form a suffix of one class, starting at the node
    reached by always following the smallest successor. The cost is proportional to the output size.
    """
    nodes = materialize(_rank_in_residue_class(categories))
    successors = nodes.select("residue", "rank", "next_residue", "next_rank")

    # A rank range (residue, rank) represents the members of that class with ranks 1 to `rank`.
    frontier = nodes.selectExpr(
        "category_id AS ancestor_id", "category_name AS ancestor_name", "*"
    )
    self_paths = frontier.selectExpr(
        "ancestor_id", "ancestor_name", "0 AS depth", "residue", "rank"
    )
    rank_ranges = []
    for depth in range(1, max_depth + 1):
        reachable = frontier.filter("next_rank > 0").selectExpr(
            "ancestor_id",
            "ancestor_name",
            f"{depth} AS depth",
            "next_residue AS residue",
            "next_rank AS rank",
        )
        rank_ranges.append(reachable)
        frontier = lookup(reachable, successors, "residue", "rank", how="inner")

    closure = (
        self_paths.unionByName(_explode_ranks(union_all(rank_ranges)))
        if rank_ranges
        else self_paths
    )
    return lookup(closure, nodes, "residue", "rank", how="inner").selectExpr(
        "ancestor_id",
        "category_id AS descendant_id",
        "depth",
        "ancestor_name",
        "category_name AS descendant_name",
    )


def _rank_in_residue_class(categories: DataFrame) -> DataFrame:
    """Add the residue class and descending in-class rank of each id and its smallest successor."""
    nodes = categories.selectExpr(
        "category_id",
        "category_name",
        f"CAST(pmod(category_id, {MODULUS}) AS int) AS residue",
    )
    counts = {f"above_{r}": count_after(f"residue = {r}") for r in range(MODULUS)}
    counts_array = f"array({', '.join(counts)})"
    return (
        Ordering.of(nodes, None, ["category_id"])
        .annotate(nodes, **counts)
        .selectExpr("*", f"pmod(-{FACTOR} * residue, {MODULUS}) AS next_residue")
        .selectExpr(
            *nodes.columns,
            f"{counts_array}[residue] + 1 AS rank",
            "next_residue",
            f"{counts_array}[next_residue] AS next_rank",
        )
    )


def _explode_ranks(rank_ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per rank, splitting them into blocks first to avoid skew."""
    num_partitions = rank_ranges.sparkSession.sparkContext.defaultParallelism
    blocks = rank_ranges.selectExpr(
        "*", f"explode(sequence(1L, rank, {RANKS_PER_BLOCK})) AS start"
    )
    return blocks.repartition(num_partitions, "ancestor_id", "start").selectExpr(
        *rank_ranges.drop("rank").columns,
        f"explode(sequence(start, least(start + {RANKS_PER_BLOCK - 1}, rank))) AS rank",
    )
