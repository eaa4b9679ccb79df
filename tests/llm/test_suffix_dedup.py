"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from changeloom.llm import queries, repeat_sieve, suffix_dedup
from changeloom.llm.corpus import CheckpointStore
from changeloom.llm.suffix_dedup import remove_repeats
from tests.llm.samples import (
    deduplicate_by_id,
    documents,
    replace_random_words,
    prose,
    read_table_rows,
    collect_sorted_tuples,
)

PASSAGE = prose(1, 60)
LONG = prose(2, 25_000)
NOTICE = prose(3, 12)
ROWS = [
    *enumerate([None, "", "short", "short", f"{PASSAGE} {PASSAGE}"]),
    *((size, f"<{PASSAGE[size:][:size]}>") for size in (49, 50, 51)),
    *enumerate([PASSAGE[:30], PASSAGE[30:60], PASSAGE[:50] + PASSAGE[200:250]], 60),
    *enumerate(
        ["é" * 30 + "语" * 9, "ũ" + "é" * 24 + "è", "a" * 80_000, "a" * 50, "a" * 49],
        70,
    ),
    *enumerate([LONG, replace_random_words(LONG, 1, 300), LONG], 80),
    *((2**40 + seed, f"{prose(seed, 5)} {NOTICE}") for seed in range(100, 300)),
    *[(-3, NOTICE), (-3, NOTICE), (None, PASSAGE)],
]


def brute_force_suffix_dedup(rows, size):
    first_doc_by_window, results = {}, []
    for doc_id, text in deduplicate_by_id(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + size], doc_id)
                < doc_id
            ):
                removal_mask[start : start + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, retained_bytes))
    return results


def test_removals_match_brute_force(spark):
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, ROWS))
    ) == brute_force_suffix_dedup(ROWS, 50)


@pytest.mark.parametrize("size", [3, 17])
def test_binary_alphabet_texts_match_brute_force_across_partitions(spark, size):
    session = spark.newSession()
    rng = random.Random(size)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, "".join(rng.choices("a\x00", k=rng.randrange(90)))) for n in range(150)]
    assert collect_sorted_tuples(
        remove_repeats(documents(session, rows), size)
    ) == brute_force_suffix_dedup(rows, size)


def test_sort_range_count_scales_with_text_size(spark, monkeypatch):
    range_counts = []
    original_range_cuts = suffix_dedup._range_cuts

    def spy_range_cuts(*args):
        boundaries = original_range_cuts(*args)
        range_counts.append(len(boundaries) + 1)
        return boundaries

    monkeypatch.setattr(suffix_dedup, "_range_cuts", spy_range_cuts)
    monkeypatch.setattr(suffix_dedup, "RANGE_PAIRS", len(LONG) // 12)
    rows = [(1, LONG), (2, f"<{LONG}>")]
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows))
    ) == brute_force_suffix_dedup(rows, 50)
    assert min(range_counts) >= 12


@pytest.fixture
def stored_ranks(monkeypatch):
    """Record how many ranks each round checkpoints for the next round."""
    rank_counts = []
    original_store = CheckpointStore.store

    def spy_store(checkpoints, name, rows):
        stored_df = original_store(checkpoints, name, rows)
        if name == "ranks":
            rank_counts.append(sum(len(row.value) for row in stored_df.collect()) // 8)
        return stored_df

    monkeypatch.setattr(CheckpointStore, "store", spy_store)
    return rank_counts


def test_suffixes_unique_to_one_block_are_pruned_after_first_sort(spark, stored_ranks):
    rows = [(2, LONG), (1, replace_random_words(LONG, 1, 300))]
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows))
    ) == brute_force_suffix_dedup(rows, 50)
    assert stored_ranks == [0, 0, 0]


@pytest.mark.parametrize("size", [16, 50])
def test_cross_block_repeats_are_ranked_in_every_round(
    spark, monkeypatch, stored_ranks, size
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 5_000)
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, ROWS), size)
    ) == brute_force_suffix_dedup(ROWS, size)
    assert min(stored_ranks) > 0


@pytest.mark.parametrize("size", [2, 3, 17, 50, 200])
def test_window_anchor_is_independent_of_text_length(size):
    def compute_anchors(text):
        hashes, _, _, window_counts = repeat_sieve.RepeatPrefilter(size, 1)._runs(
            text, np.array([0, len(text)])
        )
        return np.repeat(hashes, window_counts)

    data = np.random.default_rng(size).integers(256, size=300_000, dtype=np.uint8)
    chunks = [data[start : start + 999 + size] for start in range(0, len(data), 1_000)]
    assert np.array_equal(
        np.concatenate([compute_anchors(chunk) for chunk in chunks]),
        compute_anchors(data),
    )


@pytest.mark.parametrize("bits", [0, 1, 30, 63])
def test_argsort_pairs_matches_lexsort_at_any_magnitude(bits):
    rng = np.random.default_rng(bits)
    left, right = rng.choice(rng.integers(-(2**bits), 2**bits - 1, 50), (2, 5_000))
    assert np.array_equal(
        suffix_dedup._argsort_pairs(left, right), np.lexsort((right, left))
    )


def test_repeated_passages_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(queries.repeated_passages(spark, corpus_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_suffix_dedup(rows, 50)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, PASSAGE)]], ids=["empty", "unique"]
)
def test_removes_nothing_from_corpus_without_repeats(spark, rows):
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows))
    ) == brute_force_suffix_dedup(rows, 50)
