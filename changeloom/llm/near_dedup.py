"""Near-duplicate detection with a self-join on the Jaccard similarity of word shingles.

Documents with the same shingle set are exact duplicates, represented by the smallest id. An LSH
forest connects potentially similar representatives into candidate groups. Exact similarities are
then computed from the texts within each group.

A large group is split into parts of bounded size, and each pair of parts forms a tile that is
compared independently. A text is shuffled only to tiles in which it has an LSH candidate. Texts so
close to their group's centroid that any two must match form its core, and their links are counted
without pairwise comparison. A tile returns one row per text rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.arrays import (
    to_binary_column,
    unpack_arrays,
    mix,
    slice_text_batches,
)
from changeloom.llm.components import connected_components
from changeloom.llm.corpus import (
    CheckpointStore,
    apply_by_key,
    deduplicate_by_id,
    repartition_small_input,
    get_partition_count,
    select_texts,
)
from changeloom.llm.locations import join_by_doc_id
from changeloom.llm.lsh_forest import LshForest
from changeloom.llm.shingles import Shingles
from changeloom.operators.joins import lookup
from changeloom.session import materialize

SHINGLES_PER_PART = 2**20


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose Jaccard similarity is at least `threshold`.

    Shingles are `words` consecutive lower-cased words, taken from the full text. A shorter text
    is a single shingle, so it links only to its exact duplicates; null, empty and blank texts are
    duplicates of each other. Rows with a null id are dropped, and duplicate ids count once. Other
    columns are ignored, and empty input gives empty output.

    Attributes:
        part_texts: Approximate maximum number of texts in one part of a candidate group.
    """

    words: int = 5
    threshold: float = 0.8
    forest: LshForest = LshForest()
    part_texts: int = 2048

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id`, `n_links` and `representative_id` for each document.

        `class_id` is the smallest id in the document's connected component. `n_links` counts the
        other documents that meet the threshold with this one, including exact duplicates.
        """
        with CheckpointStore(docs.sparkSession) as checkpoints:
            members, lsh_nodes, candidates = self._candidates(docs, checkpoints)
            cores = checkpoints.store(
                "cores", self._cores(candidates.filter("parts > 1"))
            )
            totals = cores.groupBy("group_id").agg(
                F.sum("copies").alias("total"), F.min("doc_id").alias("root")
            )
            core_counts = lookup(cores, totals, "group_id").selectExpr(
                "doc_id", "total - copies", "root"
            )
            tiles = _tiles(candidates, lsh_nodes, cores)
            tile_counts = apply_by_key(
                self._tally, "doc_id long, links long, root long", tiles
            )
            verified = checkpoints.store("verified", tile_counts.union(core_counts))

            edges = verified.selectExpr("doc_id AS a", "root AS b")
            link_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
            linked = link_counts.join(
                connected_components(edges, checkpoints, "class_id"), "doc_id", "left"
            )
            by_representative = linked.withColumnRenamed("doc_id", "representative_id")
            return materialize(
                lookup(members, by_representative, "representative_id").selectExpr(
                    "doc_id",
                    "coalesce(class_id, representative_id) AS class_id",
                    "coalesce(links, 0) + copies - 1 AS n_links",
                    "representative_id",
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links (`left_id` < `right_id`, `jaccard`) between representatives, and each
        document's `representative_id`. Prefer `classes` for large clusters of near-duplicates.
        """
        with CheckpointStore(docs.sparkSession) as checkpoints:
            members, lsh_nodes, candidates = self._candidates(docs, checkpoints)
            tiles = _tiles(candidates, lsh_nodes, candidates.limit(0))
            schema = "left_id long, right_id long, jaccard double"
            links = materialize(apply_by_key(self._links, schema, tiles))
            return links, materialize(members.select("doc_id", "representative_id"))

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Return the document with the smallest id in each class, with all its columns."""
        return join_by_doc_id(
            deduplicate_by_id(docs), self.classes(docs).filter("doc_id = class_id")
        )

    def _candidates(
        self, docs: DataFrame, checkpoints: CheckpointStore
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's representative, the LSH nodes, and the grouped candidate texts."""
        corpus = select_texts(deduplicate_by_id(docs))
        schema = "doc_id long, shingles long, fingerprint binary, signature binary"
        signatures = checkpoints.store(
            "signed", repartition_small_input(corpus).mapInArrow(self._sign, schema)
        )
        # The fingerprint determines the other two grouping keys.
        deduplicated = signatures.groupBy("fingerprint", "shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        representatives = checkpoints.store("distinct", deduplicated)
        by_fingerprint = representatives.selectExpr(
            "fingerprint", "doc_id AS representative_id", "copies"
        )
        members = lookup(
            signatures.select("doc_id", "fingerprint"), by_fingerprint, "fingerprint"
        )

        lsh_nodes = checkpoints.store(
            "proposed",
            self.forest.proposals(representatives, self.threshold, checkpoints),
        )
        edges = lsh_nodes.selectExpr("doc_id AS a", "first AS b")
        components = connected_components(edges, checkpoints, "group_id")
        roots = components.selectExpr("group_id AS doc_id", "group_id").distinct()
        sizes = representatives.select("doc_id", "shingles", "copies")
        grouped = checkpoints.store(
            "grouped", components.union(roots).join(sizes, "doc_id")
        )

        load = F.greatest(
            F.count("*") / self.part_texts, F.sum("shingles") / SHINGLES_PER_PART
        )
        part_counts = grouped.groupBy("group_id").agg(F.ceil(load).alias("parts"))
        with_parts = lookup(grouped, part_counts, "group_id").selectExpr(
            "doc_id",
            "copies",
            "group_id",
            "parts",
            "pmod(xxhash64(doc_id), parts) AS part",
        )
        assignments = checkpoints.store("grouped", with_parts)
        with_texts = join_by_doc_id(corpus, assignments, "semi", checkpoints.add).join(
            assignments, "doc_id"
        )
        return members, lsh_nodes, checkpoints.store("candidates", with_texts)

    def _cores(self, large_groups: DataFrame) -> DataFrame:
        """Return `doc_id`, `group_id` and `copies` for the core texts of each large group."""
        key = F.concat_ws(":", "group_id", "part")
        by_part = large_groups.withColumn("key", key)
        schema = "group_id long, parts long, centre binary"
        centroids = apply_by_key(self._centre, schema, by_part.filter("part = 0"))
        replicated = centroids.withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        )
        schema = "doc_id long, group_id long, copies long"
        return apply_by_key(
            self._core, schema, by_part, replicated.withColumn("key", key)
        )

    def _centre(self, part: pa.Table) -> pa.Table:
        """Compute a part's centroid: the shingles present in more than half of its texts."""
        shingles = Shingles.of(part["text"].combine_chunks(), self.words)
        hashes, doc_counts = np.unique(shingles.hashes, return_counts=True)
        centroid = pa.array([hashes[2 * doc_counts > len(part)].tobytes()])
        return (
            part.select(["group_id", "parts"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def _core(self, part: pa.Table, centroids: pa.Table) -> pa.Table:
        """Return the texts close enough to the centroid that any two must meet the threshold.

        The intersection of two texts is at least the centroid minus the shingles either lacks,
        and their union is at most the centroid plus the shingles either adds. This holds for any
        choice of centroid. Each text may use half of the slack allowed by the threshold.
        """
        (centroid,) = unpack_arrays(centroids, centre=np.uint64)
        shingles = Shingles.of(part["text"].combine_chunks(), self.words)
        overlap = shingles.reduce(
            np.add, np.isin(shingles.hashes, centroid).astype(np.int64)
        )
        slack_used = (
            len(centroid) - overlap + self.threshold * (shingles.sizes - overlap)
        )
        in_core = 2 * slack_used < (1 - self.threshold) * len(centroid)
        return part.select(["doc_id", "group_id", "copies"]).filter(in_core)

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_to_binary(matrix: np.ndarray) -> pa.Array:
            return to_binary_column(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )

        for batch in slice_text_batches(batches):
            shingles = Shingles.of(batch["text"], self.words)
            sums = [
                shingles.reduce(np.add, mix(h))
                for h in (shingles.hashes, ~shingles.hashes)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": shingles.sizes,
                    "fingerprint": rows_to_binary(np.column_stack(sums)),
                    "signature": rows_to_binary(self.forest.signatures(shingles)),
                }
            )

    def _compare(self, tile: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return the sorted tile and its left-by-right similarities, scoring each pair once."""
        tile = tile.sort_by([("is_right", "ascending"), ("doc_id", "ascending")])
        num_left, num_right = (
            int(tile[side].to_numpy().sum()) for side in ("is_left", "is_right")
        )
        if not num_left or not num_right:
            return tile, np.zeros((1, 1))
        return tile, Shingles.of(tile["text"].combine_chunks(), self.words).jaccard(
            num_left, num_right
        )

    def _links(self, tile: pa.Table) -> pa.Table:
        tile, similarity = self._compare(tile)
        ids, (rows, columns) = tile["doc_id"].to_numpy(), np.nonzero(
            similarity >= self.threshold
        )
        left, right = np.sort([ids[rows], ids[columns - similarity.shape[1]]], axis=0)
        return pa.table(
            {"left_id": left, "right_id": right, "jaccard": similarity[rows, columns]}
        )

    def _tally(self, tile: pa.Table) -> pa.Table:
        """Return each linked text's link count and connected component root within the tile."""
        tile, similarity = self._compare(tile)
        adjacency = similarity >= self.threshold
        num_left, num_right = adjacency.shape
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(ids), np.int64)
        link_counts[:num_left] += np.einsum("ij,j", adjacency, copies[-num_right:])
        link_counts[-num_right:] += np.einsum("ij,i", adjacency, copies[:num_left])
        roots = ids[_min_connected_rows(adjacency, len(ids))]
        return pa.table({"doc_id": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )


def _tiles(candidates: DataFrame, lsh_nodes: DataFrame, cores: DataFrame) -> DataFrame:
    """Replicate each text to every tile that needs it. Core parts get negative numbers."""
    in_core = cores.selectExpr("doc_id", "true AS in_core")
    flagged = candidates.filter("parts > 1").join(in_core, "doc_id", "left")
    assignments = flagged.selectExpr("doc_id", "if(in_core, -1 - part, part) AS own")
    node_members = assignments.join(lsh_nodes, "doc_id")
    parts_by_node = node_members.groupBy("node").agg(
        F.collect_set("own").alias("mates")
    )
    target_parts = F.array_distinct(F.flatten(F.collect_list("mates"))).alias("others")
    routes = (
        lookup(node_members, parts_by_node, "node")
        .groupBy("doc_id", "own")
        .agg(target_parts)
    )

    small_groups = candidates.filter("parts = 1").selectExpr(
        "*", "part AS own", "array(part) AS others"
    )
    routed = (
        candidates.filter("parts > 1").join(routes, "doc_id").unionByName(small_groups)
    )
    tiles = (
        routed.withColumn("other", F.explode("others"))
        .filter("own >= 0 OR other >= 0")
        .selectExpr(
            "concat_ws(':', group_id, least(own, other), greatest(own, other)) AS key",
            "own <= other AS is_left",
            "own >= other AS is_right",
            "doc_id",
            "copies",
            "text",
        )
    )
    return tiles.repartition(get_partition_count(tiles.sparkSession), "key")


def _min_connected_rows(adjacency: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    `adjacency` links the leading (left) rows to the trailing (right) rows of `num_rows` in total.
    """
    (num_left, num_right), roots = adjacency.shape, np.arange(num_rows, dtype=np.int32)
    while True:
        updated = roots.copy()
        updated[:num_left] = np.minimum(
            updated[:num_left],
            np.where(adjacency, updated[-num_right:], num_rows).min(axis=1),
        )
        from_left = np.where(adjacency, updated[:num_left, None], num_rows).min(axis=0)
        updated[-num_right:] = np.minimum(updated[-num_right:], from_left)
        np.minimum.at(updated, roots, updated.copy())
        if np.array_equal(updated, roots):
            return roots
        roots = updated[updated]
