"""Tests for source mixing against a reference allocation and the integrals of the schedules."""

import numpy as np
import pytest

from changeloom.llm import queries
from changeloom.llm.curriculum import (
    sort_in_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tests.llm.samples import documents, prose, collect_sorted_tuples

SOURCE_SIZES = {"B": 3, "a": 150, "b": 30, "c": 25, "é": 600, None: 120}
SOURCES = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
ROWS = [
    *((n, prose(n, 5 + n % 10), source) for n, source in enumerate(SOURCES)),
    *[
        (-1, None, "a"),
        (-2, " \t\x0b\r\n", "a"),
        (-3, "one\xa0word", "b"),
        (-4, "w " * 900, "é"),
    ],
]


def compute_capped_allocations(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_plan_meets_capped_targets_and_is_deterministic(spark):
    docs = documents(spark, [*ROWS, ROWS[0], (None, "no id", "a")], "source")
    plan = queries.plan_source_curriculum(docs).collect()
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in ROWS
    }
    sizes = {
        source: sum(word_counts[n] for n, _, doc_source in ROWS if doc_source == source)
        for source in SOURCE_SIZES
    }
    targets = compute_capped_allocations(
        sizes, dict(zip(SOURCE_SIZES, [5, 2, 1, 5, 2, 1]))
    )

    assert sorted((row.doc_id, row.size) for row in plan) == sorted(word_counts.items())
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == len(row.positions) * row.size <= 3 * row.size
            for row in source_rows
        )
    assert queries.plan_source_curriculum(docs.repartition(5)).collect() == plan


def test_positions_follow_inverse_schedule_cdf_and_define_training_order(spark):
    schedule_weights = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "steady": [1.0],
        "never": [0.0],
    }
    sources = [*schedule_weights, "unlisted"]
    docs = documents(
        spark, [(n, "word", sources[n % 5]) for n in range(1000)], "source"
    )
    schedules = spark.createDataFrame(
        schedule_weights.items(), "source string, schedule array<double>"
    )
    plan = plan_curriculum(docs, schedules)
    samples = sorted(
        (pos, row.doc_id, row.source) for row in plan.collect() for pos in row.positions
    )

    cdfs = {
        "fading": lambda t: 2 * t - t**2,
        "late": lambda t: (2 * t - 1) ** 2,
        "steady": abs,
    }
    assert {source for _, _, source in samples} == set(cdfs)
    for source, cdf in cdfs.items():
        positions = np.array(
            [pos for pos, _, doc_source in samples if doc_source == source]
        )
        assert cdf(positions) * 1000 / 3 == pytest.approx(np.arange(333) + 0.5)
    ordered_df = sort_in_training_order(docs, plan)
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        doc_id for _, doc_id, _ in samples
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "wordless"])
def test_plan_handles_empty_input_and_null_text(spark, rows):
    docs = documents(spark, rows, "source")
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, queries.SCHEDULES))
    assert collect_sorted_tuples(plan) == [(1, 0, 0, 0.0, 0, None, [])][: len(rows)]
