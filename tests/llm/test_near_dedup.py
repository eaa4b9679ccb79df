"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from changeloom.llm import queries
from changeloom.llm.corpus import CheckpointStore
from changeloom.llm.lsh_forest import LshForest
from changeloom.llm.near_dedup import JaccardJoin
from changeloom.llm.shingles import Shingles
from tests.llm.samples import (
    deduplicate_by_id,
    documents,
    replace_random_words,
    prose,
    read_table_rows,
    collect_sorted_tuples,
)

BASE = prose(1, 200)
LONG = prose(2, 90_000)
NOTICE = prose(3, 60)
EIGHT = prose(4, 8)
CHAIN_WORDS = prose(5, 200).split()
ROWS = [
    *enumerate([None, "", " \n", "two words", "Two  WORDS", "two other"]),
    *enumerate([EIGHT, f"{EIGHT} ninth", f"{EIGHT} nine ten"], 10),
    *enumerate([LONG, replace_random_words(LONG, 1, 500), LONG[:100_000]], 20),
    *((40 - step, " ".join(CHAIN_WORDS[8 * step :][:104])) for step in range(10)),
    *(
        (100 + seed, replace_random_words(BASE, seed, 1 + seed % 4))
        for seed in range(90)
    ),
    *((200 + seed, f"{NOTICE} {prose(200 + seed, 30)}") for seed in range(80)),
    *((doc_id, BASE) for doc_id in range(300, 400)),
    *[(-1, BASE), (-1, BASE), (None, BASE)],
]


def get_shingles(text):
    words = text.lower().split()
    return frozenset(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def brute_force_near_dedup(rows):
    """Return each matching pair's similarity and each ID's cluster, degree and representative."""
    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in deduplicate_by_id(rows).items()
    }
    edges = {}
    for a, b in combinations(shingle_sets, 2):
        if 0.8 <= len(shingle_sets[a]) / len(shingle_sets[b]) <= 1.25:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if (
                similarity := overlap
                / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            ) >= 0.8:
                edges[a, b] = similarity
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    ids_by_shingles = defaultdict(list)
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    for doc_id, shingles in shingle_sets.items():
        ids_by_shingles[shingles].append(doc_id)
    degree = Counter(doc_id for pair in edges for doc_id in pair)
    return edges, [
        (n, cluster_ids[n], degree[n], ids_by_shingles[shingle_sets[n]][0])
        for n in shingle_sets
    ]


def test_clusters_match_brute_force_when_groups_are_tiled(spark):
    edges, expected = brute_force_near_dedup(ROWS)
    assert edges[10, 11] == 0.8 and (31, 40) not in edges
    assert (
        collect_sorted_tuples(
            JaccardJoin(part_texts=25).classes(documents(spark, ROWS))
        )
        == expected
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(JaccardJoin, "_tally", staticmethod(lambda tile: 1 / 0))
    docs = documents(
        spark, [(seed, replace_random_words(BASE, seed, 1)) for seed in range(300)]
    )
    clusters_df = JaccardJoin(part_texts=50).classes(docs)
    assert collect_sorted_tuples(clusters_df) == [
        (doc_id, 0, 299, doc_id) for doc_id in range(300)
    ]


def test_pairs_returns_each_matching_representative_pair_once(spark):
    edges, cluster_rows = brute_force_near_dedup(ROWS)
    representative_ids = {row[3] for row in cluster_rows}
    pairs_df, members_df = JaccardJoin(part_texts=40).pairs(documents(spark, ROWS))
    assert collect_sorted_tuples(pairs_df) == [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if representative_ids >= set(pair)
    ]
    assert collect_sorted_tuples(members_df) == [
        (row[0], row[3]) for row in cluster_rows
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    _, expected = brute_force_near_dedup(
        read_table_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(queries.near_copies(spark, corpus_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_documents_in_oversized_node_fall_back_to_shorter_prefixes(spark):
    forest = LshForest(crowd=4)
    signatures = np.random.default_rng(0).integers(
        2**16, size=(12, 32, 6), dtype=np.uint16
    )
    signatures[:10, 0] = signatures[0, 0]
    signatures[1, 7, :5], signatures[11, 7, :5] = (
        signatures[0, 7, :5],
        signatures[10, 7, :5],
    )
    rows = [
        (doc_id, signature.tobytes()) for doc_id, signature in enumerate(signatures)
    ]
    signatures_df = spark.createDataFrame(rows, "doc_id long, signature binary")
    with CheckpointStore(spark) as checkpoints:
        candidates_df = forest.proposals(signatures_df, 0.8, checkpoints)
        assert collect_sorted_tuples(candidates_df.select("doc_id", "first")) == [
            (0, 0),
            (1, 0),
        ]


def test_signature_collision_rate_matches_jaccard_similarity():
    word_lists = [prose(seed, 114).split() for seed in range(60)]
    texts = [
        " ".join(window)
        for words in word_lists
        for window in (words[:94], words[10:104])
    ]
    signatures = LshForest().signatures(Shingles.of(pa.array(texts), 5))
    collisions = signatures[::2] == signatures[1::2]
    assert collisions.mean() == pytest.approx(0.8, abs=0.02)
    assert collisions.reshape(-1, 6).all(axis=1).mean() == pytest.approx(
        0.8**6, abs=0.04
    )


def test_forest_raises_when_target_recall_is_unreachable():
    assert LshForest().spare_trees(0.8) == {6: 0, 5: 1, 4: 3}
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest().spare_trees(0.3)
