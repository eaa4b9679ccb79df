"""Tests for the pivot-distance index against brute-force k-NN search."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from changeloom.expected import load_expected_sql
from changeloom.llm import queries
from changeloom.llm.pivot_search import PivotIndex, quantize_embeddings
from tests.llm.samples import collect_sorted_tuples

RNG = np.random.default_rng(0)
CENTRES = RNG.normal(size=(6, 8))
CLUSTERED_VECTORS = [
    (CENTRES[n % 6] + RNG.normal(size=8) / 20).tolist() for n in range(600)
]
INVALID_VECTORS = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf], [1e30]]


def make_quantised_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return quantize_embeddings(
        df.withColumns(dict.fromkeys(["vector", "score", "rank"], F.lit("extra")))
    )


def brute_force_knn(rows, query_ids, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_k_ids = sorted(set(scores) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, 1)
        ]
    return results


def test_search_is_exact_with_ties_duplicates_and_unequal_lengths(spark):
    random_vectors = (
        RNG.normal(size=(200, 8)) * RNG.uniform(0.01, 1.5, (200, 1))
    ).tolist()
    duplicates = [CLUSTERED_VECTORS[0]] * 400
    valid_rows = [
        *enumerate(
            [
                [0.0] * 8,
                [],
                [-1.0, 2.0],
                *CLUSTERED_VECTORS,
                *random_vectors,
                *duplicates,
            ]
        )
    ]
    edge_case_rows = [
        *enumerate(INVALID_VECTORS, -6),
        (None, CLUSTERED_VECTORS[1]),
        valid_rows[5],
    ]
    vectors = make_quantised_vectors(spark, valid_rows + edge_case_rows)
    query_vectors = vectors.filter("vec_id < 3 OR vec_id % 9 = 0")
    result_df = PivotIndex.build(vectors, annulus_rows=16).search(query_vectors, 5)
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        valid_rows, [n for n, _ in valid_rows if n < 3 or n % 9 == 0], 5
    )


def test_search_prunes_distant_annuli(spark):
    rows = [
        (n, (np.array(v) / np.linalg.norm(v)).tolist())
        for n, v in enumerate(CLUSTERED_VECTORS)
    ]
    vectors = make_quantised_vectors(spark, rows)
    index = PivotIndex.build(vectors, annulus_rows=16)
    ids_by_annulus = {
        row.annulus: np.frombuffer(row.ids, np.int64) for row in index.annuli.collect()
    }
    farthest_cluster = int(
        np.argmin(CENTRES @ CENTRES[0] / np.linalg.norm(CENTRES, axis=1))
    )
    distant_annuli = [
        annulus
        for annulus, vec_ids in ids_by_annulus.items()
        if (vec_ids % 6 == farthest_cluster).all()
    ]
    # Corrupt the vectors in the distant annuli so that any attempt to score them fails.
    corrupted_col = F.when(
        F.col("annulus").isin(distant_annuli), F.lit(b"x")
    ).otherwise(F.col("vectors"))
    index = PivotIndex(index.sphere, index.annuli.withColumn("vectors", corrupted_col))
    assert distant_annuli and collect_sorted_tuples(
        index.search(vectors.filter("vec_id = 0"), 5)
    ) == brute_force_knn(rows, [0], 5)


@pytest.mark.parametrize("count", [0, 3])
def test_search_handles_fewer_than_k_vectors_and_scores_beyond_double_precision(
    spark, count
):
    rows = [(n, [2.0**22 + (n + 1) / 256, 1.0]) for n in range(count)]
    vectors = make_quantised_vectors(spark, rows)
    result_df = PivotIndex.build(vectors).search(vectors, 5)
    assert collect_sorted_tuples(result_df) == brute_force_knn(rows, range(count), 5)


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(load_expected_sql(queries.nearest_vectors)).fetchall()
    assert collect_sorted_tuples(queries.nearest_vectors(spark, corpus_dir)) == sorted(
        expected
    )
