"""Exact top-k inner product search with a pivot-distance index (iDistance; Jagadish et al., 2005).

An extra coordinate maps all vectors onto the unit sphere, where a larger inner product means a
smaller distance. Each vector is keyed by its nearest pivot and its distance from it. Range
partitioning and sorting by that key splits each pivot's Voronoi cell into annuli with a bounded
number of vectors.

Each query expands its search radius in rounds and scores the annuli within it. It stops at the
distance of its k-th best vector: by the triangle inequality, no annulus beyond that can contain a
better match. Queries are joined in blocks and never broadcast, so both sides can scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.arrays import unpack_arrays, pack_row, ranges, find_runs
from changeloom.llm.corpus import CheckpointStore, bounded_sample, deduplicate_by_id
from changeloom.operators.joins import lookup
from changeloom.session import materialize, create_literal_df

# Search radius per round, as a fraction of the distance to the current k-th best vector.
RADIUS_EXPANSION_STEPS = (0.0, 0.25, 1.0)
SPHERE_DIAMETER = 2.0
# Well above the floating-point error of a distance. It can only add annuli to the search.
DISTANCE_TOLERANCE = 1e-6
QUERIES_PER_BLOCK = 1024
KMEANS_ITERATIONS = 8
HITS_SCHEMA = "query_id long, vec_id long, score long"
NO_SCORE = -(2**63)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and the integer `vector` floor(scale * x) for each valid `embedding`.

    Drops null vectors, vectors with a null or non-finite component, and vectors whose norm could
    overflow a 64-bit score. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    deduplicated_df = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    return deduplicated_df.filter(squared_norm < 2.0**62).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


@dataclass(frozen=True, eq=False)
class SphereProjection:
    """Projection of vectors and queries onto the unit sphere, with the pivots in that space."""

    dimension: int
    longest: float
    pivots: np.ndarray

    def matrix(self, column: pa.ListArray) -> np.ndarray:
        """Return the vectors as matrix rows, zero-padded or truncated to `dimension`."""
        lengths = column.value_lengths().to_numpy()
        padded = np.zeros(
            (len(column), max(self.dimension, lengths.max(initial=0))), np.int64
        )
        flat_indices = ranges(np.arange(len(column)) * padded.shape[1], lengths)
        padded.reshape(-1)[flat_indices] = column.flatten().to_numpy()
        return padded[:, : self.dimension]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_distances(self, queries: np.ndarray) -> np.ndarray:
        norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
        return _pairwise_distances(
            np.pad(queries / norms, [(0, 0), (0, 1)]), self.pivots
        )


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """A pivot-distance index over integer vectors.

    Attributes:
        annuli: One row per `annulus`, with its `pivot`, `inner` and `outer` radii, `ids` and
            `vectors`.
    """

    sphere: SphereProjection
    annuli: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        max_pivots: int = 512,
        max_sample: int = 10_000,
        annulus_rows: int = 4096,
    ) -> PivotIndex:
        """Index `quantize_embeddings` output. Pivots are k-means centroids of a bounded sample."""
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        num_vectors, dimension, max_squared_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        base_sphere = SphereProjection(
            dimension or 1, math.sqrt(max_squared_norm or 1), np.empty(0)
        )
        sample = bounded_sample(vectors, max_sample).toArrow().sort_by("vec_id")
        points = base_sphere.lifted(
            base_sphere.matrix(sample["vector"].combine_chunks())
        )
        pivots = _k_means(points, min(max_pivots, math.isqrt(num_vectors) // 4 + 1))
        sphere = SphereProjection(base_sphere.dimension, base_sphere.longest, pivots)

        sort_keys = ["pivot", "distance", "vec_id"]
        sorted_df = (
            _assign_pivots(vectors, sphere, False)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        schema = "annulus long, pivot long, inner double, outer double, ids binary, vectors binary"
        build_annuli = partial(_build_annuli, sphere=sphere, rows=annulus_rows)
        return cls(sphere, materialize(sorted_df.mapInArrow(build_annuli, schema)))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top-k inner products.

        Queries are rows from `quantize_embeddings` and never match the vector with the same id.
        Ties are broken by the smaller id. A query returns fewer than k rows if there are fewer than
        k other vectors, and an empty index or query set returns no rows. Vectors of different
        dimensions are treated as zero-padded.
        """
        spark = queries.sparkSession
        with CheckpointStore(spark) as checkpoints:
            keyed_df = _assign_pivots(queries, self.sphere, True).withColumnRenamed(
                "vec_id", "query_id"
            )
            pending_df = keyed_df.withColumn("reach", F.lit(-1.0))
            top_k_df = _select_top_k(create_literal_df(spark, [], HITS_SCHEMA), k)
            score_annuli = partial(_score_annuli, sphere=self.sphere, k=k)
            for radius_fraction in RADIUS_EXPANSION_STEPS:
                pending_df = checkpoints.store(
                    "pending", self._widened(pending_df, top_k_df, k, radius_fraction)
                )
                blocks = checkpoints.store(
                    "blocks", _pack_query_blocks(pending_df, self.sphere)
                )
                hits_df = self._tiles(blocks).mapInArrow(score_annuli, HITS_SCHEMA)
                top_k_df = checkpoints.store(
                    "best", _select_top_k(hits_df.unionByName(top_k_df.drop("rank")), k)
                )
            return materialize(top_k_df.select("query_id", "rank", "vec_id", "score"))

    def _widened(
        self, pending_df: DataFrame, top_k_df: DataFrame, k: int, radius_fraction: float
    ) -> DataFrame:
        """Return unfinished queries with their current k-th best score and next search radius."""
        kth_score_df = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS to_beat"
        )
        cosine = F.try_divide("to_beat", F.col("length") * self.sphere.longest)
        max_radius = F.coalesce(F.sqrt(F.abs(2 - 2 * cosine)), F.lit(SPHERE_DIAMETER))
        previous_df = pending_df.drop("searched", "to_beat").withColumnRenamed(
            "reach", "searched"
        )
        unfinished_df = previous_df.join(kth_score_df, "query_id", "left").filter(
            F.col("searched") < max_radius
        )
        radius = F.greatest(radius_fraction * max_radius, "searched")
        return unfinished_df.withColumn("reach", radius).fillna({"to_beat": NO_SCORE})

    def _tiles(self, blocks: DataFrame) -> DataFrame:
        """Join each query block to the annuli that may be in range of any of its queries."""
        schema = "block long, pivot long, low double, high double"
        search_ranges_df = blocks.mapInArrow(
            partial(_compute_search_ranges, sphere=self.sphere), schema
        )
        annulus_bounds_df = self.annuli.select("annulus", "pivot", "inner", "outer")
        overlaps = (F.col("inner") <= F.col("high")) & (F.col("outer") >= F.col("low"))
        pairs_df = (
            search_ranges_df.join(annulus_bounds_df, "pivot")
            .filter(overlaps)
            .select("block", "annulus")
        )
        return lookup(lookup(pairs_df, blocks, "block"), self.annuli, "annulus")


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(points)[:num_clusters]
    for _ in range(KMEANS_ITERATIONS):
        membership = (
            _pairwise_distances(points, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids


def _assign_pivots(
    vectors: DataFrame, sphere: SphereProjection, as_queries: bool
) -> DataFrame:
    """Add each vector's nearest `pivot`, its `distance` to that pivot and its norm (`length`)."""

    def add_pivot_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = sphere.matrix(batch["vector"])
            if as_queries:
                distances = sphere.query_distances(matrix)
            else:
                distances = _pairwise_distances(sphere.lifted(matrix), sphere.pivots)
            new_columns = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                np.linalg.norm(matrix, axis=1),
            ]
            column_names = [*batch.schema.names, "pivot", "distance", "length"]
            yield pa.record_batch([*batch.columns, *new_columns], column_names)

    schema = (
        "vec_id long, vector array<long>, pivot long, distance double, length double"
    )
    return vectors.select("vec_id", "vector").mapInArrow(add_pivot_columns, schema)


def _build_annuli(
    batches: Iterator[pa.RecordBatch], sphere: SphereProjection, rows: int
) -> Iterator[pa.RecordBatch]:
    annulus_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, length in zip(*find_runs(batch["pivot"].to_numpy())):
            for offset in range(0, length, rows):
                annulus = batch.slice(
                    start + offset, min(rows, length - offset)
                ).sort_by("vec_id")
                distances = annulus["distance"].to_numpy()
                annulus_id = annulus_id + 1
                yield pack_row(
                    annulus=annulus_id,
                    pivot=annulus["pivot"][0].as_py(),
                    inner=distances.min(),
                    outer=distances.max(),
                    ids=annulus["vec_id"].to_numpy(),
                    vectors=sphere.matrix(annulus["vector"]),
                )


def _pack_query_blocks(pending_df: DataFrame, sphere: SphereProjection) -> DataFrame:
    """Pack nearby queries into one row per block, since they mostly scan the same annuli."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            b.slice(i, QUERIES_PER_BLOCK)
            for b in batches
            for i in range(0, len(b), QUERIES_PER_BLOCK)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            state = {name: block[name].to_numpy() for name in state_columns}
            yield pack_row(
                block=block_id, queries=sphere.matrix(block["vector"]), **state
            )

    state_columns = ("query_id", "to_beat", "searched", "reach")
    sort_keys = ("pivot", "distance", "query_id")
    schema = ", ".join(
        ["block long, queries binary", *(f"{name} binary" for name in state_columns)]
    )
    return (
        pending_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_blocks, schema)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    )


def _cell_lower_bounds(distances: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance from each query to any vector in each cell.

    The bound holds because a cell's vectors are nearer to their own pivot than to the query's.
    """
    return (distances - distances.min(axis=1, keepdims=True)) / 2


def _compute_search_ranges(
    blocks: Iterator[pa.RecordBatch], sphere: SphereProjection
) -> Iterator[pa.RecordBatch]:
    """Yield, per block and pivot, the pivot-distance range covering every query's search radius."""
    for block in _rows(blocks):
        queries, radius = unpack_arrays(block, queries=np.int64, reach=np.float64)
        distances = sphere.query_distances(queries.reshape(len(radius), -1))
        radius = radius[:, None] + 3 * DISTANCE_TOLERANCE
        in_range = _cell_lower_bounds(distances) <= radius
        search_ranges = {
            "block": np.full(len(sphere.pivots), block["block"][0].as_py()),
            "pivot": np.arange(len(sphere.pivots)),
            "low": np.where(in_range, distances - radius, np.inf).min(axis=0),
            "high": np.where(in_range, distances + radius, -np.inf).max(axis=0),
        }
        yield pa.record_batch(search_ranges).filter(in_range.any(axis=0))


def _score_annuli(
    tiles: Iterator[pa.RecordBatch], sphere: SphereProjection, k: int
) -> Iterator[pa.RecordBatch]:
    """Score each annulus against the block's queries whose radius first reaches it this round."""
    for tile in _rows(tiles):
        query_ids, kth_scores, vec_ids = unpack_arrays(
            tile, query_id=np.int64, to_beat=np.int64, ids=np.int64
        )
        prev_radius, radius = unpack_arrays(tile, searched=np.float64, reach=np.float64)
        flat_arrays = unpack_arrays(tile, queries=np.int64, vectors=np.int64)
        queries, vectors = (
            values.reshape(-1, sphere.dimension) for values in flat_arrays
        )
        pivot, inner, outer = (
            tile[name][0].as_py() for name in ("pivot", "inner", "outer")
        )

        distances = sphere.query_distances(queries)
        pivot_dist = distances[:, pivot]
        lower_bound = np.max(
            [
                inner - pivot_dist,
                pivot_dist - outer,
                _cell_lower_bounds(distances)[:, pivot],
            ],
            axis=0,
        )
        is_active = (lower_bound > prev_radius + DISTANCE_TOLERANCE) & (
            lower_bound <= radius + 2 * DISTANCE_TOLERANCE
        )
        scores = _inner_products(queries[is_active], vectors)
        query_indices = np.arange(np.count_nonzero(is_active))
        scores[query_ids[is_active, None] == vec_ids] = NO_SCORE
        for _ in range(min(k, len(vec_ids))):
            # Ids are sorted ascending, so argmax breaks ties by the smallest id.
            top_indices = scores.argmax(axis=1)
            top_scores = scores[query_indices, top_indices]
            scores[query_indices, top_indices] = NO_SCORE
            if not (
                is_hit := (top_scores >= kth_scores[is_active])
                & (top_scores > NO_SCORE)
            ).any():
                break
            hits = {
                "query_id": query_ids[is_active],
                "vec_id": vec_ids[top_indices],
                "score": top_scores,
            }
            yield pa.record_batch(hits).filter(is_hit)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 where safe and int64 otherwise.

    float64 is much faster and represents every integer below 2^53 exactly.
    """
    max_product = math.prod(
        int(np.abs(matrix).max(initial=0)) for matrix in (queries, vectors)
    )
    dtype = np.float64 if max_product * queries.shape[1] < 2**53 else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _select_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top k distinct hits per query; the input may contain duplicates.

    Spark applies a partial rank limit before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits_df.withColumn("rank", F.dense_rank().over(window))
        .filter(F.col("rank") <= k)
        .distinct()
    )
