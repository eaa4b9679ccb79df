"""A MinHash LSH forest (Bawa et al., 2005) that generates candidates for a similarity join.

Each tree indexes a text by a path of MinHash labels. Range-sorting the paths lays the tree out
as a prefix trie, in which a node is a run of leaves with the same prefix. Two texts of similarity
s share a node of depth d with probability s^d in each tree.

Each text starts at its leaves and shortens its prefixes until the nodes within the size limit
reach the target recall. Oversized nodes, which boilerplate fills with unrelated texts, are too
expensive to expand, so the more of them a text falls in, the shorter its prefixes must be. A text
with too many oversized nodes at every depth belongs to a large cluster of near-duplicates, and is
linked to the other such texts in its nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.arrays import GOLDEN_GAMMA, get_byte_buffers, mix
from changeloom.llm.corpus import CheckpointStore
from changeloom.llm.shingles import Shingles
from changeloom.operators.joins import lookup, semi_join_skewed

# A path is a one-byte tree index followed by the labels.
LABEL_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """An LSH forest, configured by its dimensions and target recall.

    Attributes:
        recall: Minimum probability that a pair exactly at the threshold becomes a candidate.
        trees: Number of trees, at most 256.
        depth: Number of labels in a full path.
        min_depth: Length of the shortest prefix that may be matched.
        crowd: Node size limit. A node with more texts than this is oversized.
    """

    recall: float = 0.999
    trees: int = 32
    depth: int = 6
    min_depth: int = 4
    crowd: int = 32

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Return a row of trees x depth labels per text, each the low bits of a MinHash value."""
        seeds = (
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        hashes = shingles.hashes.astype(np.uint32)
        odd_factors = mix(seeds).astype(np.uint32) | 1
        min_hashes = [
            shingles.reduce(np.minimum, hashes * factor) for factor in odd_factors
        ]
        return np.column_stack(min_hashes).astype(f"u{LABEL_BYTES}")

    def spare_trees(self, threshold: float) -> dict[int, int]:
        """Return how many trees a text may skip at each depth that can reach the target recall.

        A pair is found if it collides in more trees than that, regardless of which are skipped.
        The failure probability allowed by the recall is split evenly across the depths.
        """
        depths = range(self.depth, self.min_depth - 1, -1)
        max_miss_prob = (1 - self.recall) / len(depths)
        skips_by_depth = {}
        for depth in depths:
            match_prob = threshold**depth
            binomial_cdf = accumulate(
                math.comb(self.trees, k)
                * match_prob**k
                * (1 - match_prob) ** (self.trees - k)
                for k in range(self.trees)
            )
            if min_matches := sum(prob <= max_miss_prob for prob in binomial_cdf):
                skips_by_depth[depth] = min_matches - 1
        if not skips_by_depth:
            raise ValueError(
                f"{self} cannot reach its recall at {threshold}: lower min_depth."
            )
        return skips_by_depth

    def proposals(
        self, signatures: DataFrame, threshold: float, checkpoints: CheckpointStore
    ) -> DataFrame:
        """Return the candidate nodes, whose texts should be compared with each other.

        The input needs `doc_id` and `signature`. Pairs are never enumerated: the output has one
        row per `node` and `doc_id`, with the smallest id among the node's candidates as `first`.
        """
        max_skips = self.spare_trees(threshold)
        members = checkpoints.store(
            "members", self._node_members(signatures, list(max_skips), checkpoints)
        )
        is_oversized = F.col("size") > self.crowd

        valid_depths = [
            F.when(F.count_if(F.col("depth") == d) <= n, d)
            for d, n in max_skips.items()
        ]
        stop_depth = F.coalesce(*valid_depths, F.lit(0)).alias("stop")
        stop_depths = members.filter(is_oversized).groupBy("doc_id").agg(stop_depth)
        in_cluster = F.col("stop").eqNullSafe(0)
        match_depth = F.when(F.col("stop") > 0, F.col("stop")).otherwise(max(max_skips))
        probes = members.join(stop_depths, "doc_id", "left").filter(
            F.col("depth") == match_depth
        )

        expanded = semi_join_skewed(
            members.filter(~is_oversized), probes.filter(~is_oversized), "node"
        )
        clusters = probes.filter(is_oversized & in_cluster).select("node", "doc_id")
        min_ids = clusters.groupBy("node").agg(F.min("doc_id").alias("first"))
        candidates = expanded.unionByName(
            lookup(clusters, min_ids, "node"), allowMissingColumns=True
        )
        return candidates.select("node", "doc_id", "first")

    def _node_members(
        self, signatures: DataFrame, depths: list[int], checkpoints: CheckpointStore
    ) -> DataFrame:
        """Return each text's non-singleton nodes, with their `depth`, `size` and `first`."""
        length = LABEL_BYTES * self.depth
        paths = [
            F.concat(
                F.lit(bytes([tree])),
                F.substring("signature", tree * length + 1, length),
            )
            for tree in range(self.trees)
        ]
        leaves = signatures.select(F.explode(F.array(*paths)).alias("path"), "doc_id")
        tries = leaves.repartitionByRange("path", "doc_id").sortWithinPartitions("path")
        pruned = checkpoints.store(
            "tries", tries.mapInArrow(self._prune, "path binary, doc_id long")
        )

        prefix = F.substring("path", 1, 1 + LABEL_BYTES * F.col("depth")).alias("node")
        levels = pruned.select("*", F.explode(F.lit(depths)).alias("depth"))
        members = levels.select(prefix, "depth", "doc_id")
        node_stats = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("first")
        )
        return lookup(members, node_stats.filter("size > 1"), "node", how="inner")

    def _prune(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop sorted leaves that do not share a `min_depth` prefix with either neighbour.

        The first and last leaf of a batch are kept, since their other neighbour is outside it.
        """
        for batch in filter(len, batches):
            paths = get_byte_buffers(batch["path"])[0].reshape(len(batch), -1)
            prefixes = paths[:, : 1 + LABEL_BYTES * self.min_depth]
            matches = np.concatenate(
                [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
            )
            yield batch.filter(matches[1:] | matches[:-1])
