"""Test operators against brute-force results, using skewed data with a third of rows on one key."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from changeloom.marts.categories import build_rule_closure
from changeloom.operators.as_of import join_as_of
from changeloom.operators.closure import build_closure_table
from changeloom.operators.joins import join_on, lookup, semi_join_skewed
from changeloom.operators.latest import get_current_rows
from changeloom.operators.lists import (
    BLOCK_BITS,
    concat_text_blocks,
    collect_array_blocks,
    collect_text_blocks,
    concat_array_blocks,
)
from changeloom.operators.net_changes import compute_net_changes
from changeloom.operators.ordered import (
    Ordering,
    count_after,
    count_before,
    lead_row,
    max_before,
    number_rows,
    lag_row,
)
from changeloom.operators.pivot import unpivot_sums, pivot_sums
from tests.builders import make_df, at_hour, collect_sorted_rows

SKEWED_SCHEMA = "id bigint, key bigint, rank int, value int"


@pytest.fixture(scope="module")
def skewed():
    """Return rows with hot keys 1 and null, and with ties and nulls in `rank`."""
    rng = Random(0)
    return [
        (
            row_id,
            rng.choice([1, None, rng.randrange(2, 200)]),
            rng.choice([None, *range(30)]),
            rng.choice([None, rng.randrange(10_000)]),
        )
        for row_id in rng.sample(range(-(10**6), 10**6), 3000)
    ]


def group_sorted_rows(rows, keyed=True):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2] is not None, row[2], row[0])):
        groups[row[1] if keyed else None].append(row)
    return groups


def test_current_rows_use_latest_change_by_commit_time_then_sequence(spark):
    changes = [
        (1, 9, "U", None),
        (1, 2, "U", at_hour(1)),
        (1, 3, "U", at_hour(1)),
        (1, 3, "U", at_hour(1)),
        (2, 4, None, None),
        (3, 5, "D", at_hour(2)),
        (3, 6, "U", at_hour(1)),
        (4, 7, "D", at_hour(1)),
        (4, 8, "I", at_hour(2)),
    ]
    changes_df = make_df(
        spark, changes, "id bigint, seqno bigint, op string, commit_ts timestamp_ntz"
    )
    assert collect_sorted_rows(get_current_rows(changes_df, "id"), "id", "seqno") == [
        (1, 3),
        (2, 4),
        (4, 8),
    ]


@pytest.mark.parametrize("key", ["key", None])
def test_sliced_windows_match_unsliced_windows(spark, skewed, key):
    df = make_df(spark, skewed, SKEWED_SCHEMA)
    annotated_df = Ordering.of(df, key, ["rank", "id"]).annotate(
        df,
        prior=lag_row("id"),
        next=lead_row("id"),
        passed=count_before("value > 5000"),
        ahead=count_after(),
        record=max_before("value"),
    )
    expected = []
    for group in group_sorted_rows(skewed, keyed=bool(key)).values():
        ids = [None, *(row[0] for row in group), None]
        for index, row in enumerate(group):
            preceding_values = [
                prior_row[3] for prior_row in group[:index] if prior_row[3] is not None
            ]
            preceding_matches = sum(value > 5000 for value in preceding_values)
            following_count = len(group) - index - 1
            preceding_max = max(preceding_values, default=None)
            expected.append(
                (
                    row[0],
                    ids[index],
                    ids[index + 2],
                    preceding_matches,
                    following_count,
                    preceding_max,
                )
            )
    actual = collect_sorted_rows(
        annotated_df, "id", "prior.id", "next.id", "passed", "ahead", "record"
    )
    assert actual == sorted(expected)


def test_hot_key_is_split_into_small_slices(spark, skewed):
    df = make_df(spark, skewed, SKEWED_SCHEMA)
    slice_counts_df = df.groupBy(
        "key", Ordering.of(df, "key", ["rank", "id"]).slice_no
    ).count()
    assert slice_counts_df.agg(F.max("count")).first()[0] < len(skewed) / 6


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_rows_are_numbered_without_gaps(spark, skewed, size):
    df = make_df(spark, skewed[:size], SKEWED_SCHEMA)
    ids = [row[0] for row in group_sorted_rows(skewed[:size], keyed=False)[None]]
    numbered_df = number_rows(df, ["rank", "id"], "no", start=2**40, descending=True)
    assert collect_sorted_rows(numbered_df, "no", "id") == list(
        enumerate(reversed(ids), start=2**40)
    )


def test_as_of_join_matches_brute_force_lookup(spark, skewed):
    facts = [(row_id, key or 0, rank or 0) for row_id, key, rank, _ in skewed[:1500]]
    states = [
        (key or 0, rank, {"version": row_id}) for row_id, key, rank, _ in skewed[1500:]
    ]
    joined_df = join_as_of(
        make_df(spark, facts, "id bigint, key bigint, at int"),
        make_df(spark, states, "key bigint, since int, state struct<version: bigint>"),
        "key",
        "at",
        "id",
    )

    def get_version_as_of(key, event_time):
        versions = (
            state["version"]
            for state_key, valid_from, state in states
            if state_key == key and (valid_from or 0) <= event_time
        )
        return max(versions, default=None)

    expected = sorted(
        (row_id, get_version_as_of(key, event_time))
        for row_id, key, event_time in facts
    )
    assert collect_sorted_rows(joined_df, "id", "state.version") == expected


def test_lists_are_complete_and_ordered_across_blocks(spark, skewed):
    df = make_df(spark, skewed, SKEWED_SCHEMA)
    blocks_df = collect_array_blocks(df, "key", ["coalesce(rank, -1)", "id"], "id")
    ids_by_key = dict(concat_array_blocks(blocks_df, "key", "ids").collect())
    assert ids_by_key == {
        key: [row[0] for row in group]
        for key, group in group_sorted_rows(skewed).items()
    }

    text_df = concat_text_blocks(
        collect_text_blocks(df, "key", "id", "CAST(id AS string)", ","), "key", ","
    )
    expected = {
        (key, len(ids), ",".join(map(str, sorted(ids))))
        for key, ids in ids_by_key.items()
    }
    assert set(collect_sorted_rows(text_df)) == expected


def test_blocks_do_not_exceed_max_size(spark):
    df = spark.range(3 * 2**BLOCK_BITS).selectExpr("id", "1 AS key")
    assert (
        collect_sorted_rows(
            collect_array_blocks(df, "key", ["id"], "id"), "entry_count"
        )
        == [(2**BLOCK_BITS,)] * 3
    )


def test_null_keys_match_only_in_null_safe_joins(spark):
    left_df = make_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "key int, name string"
    )
    right_df = make_df(spark, [(1, "x"), (None, "y")], "key int, tag string")
    tags = collect_sorted_rows(lookup(left_df, right_df, "key"), "name", "tag")
    assert tags == [("a", "x"), ("b", "x"), ("c", None), ("d", None)]
    assert collect_sorted_rows(
        semi_join_skewed(left_df, right_df.union(right_df), "key"), "name"
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        join_on(left_df, right_df, ["key"], "left_anti", nulls_match=True)
    ) == [(2, "d")]


def test_net_changes_capture_diff_between_snapshots(spark):
    before = [(1, "same"), (2, None), (3, None), (4, "gone")]
    after = [(1, "same"), (2, None), (3, ""), (5, "new")]
    snapshots = (
        make_df(spark, rows, "id int, notes string") for rows in (before, after)
    )
    assert collect_sorted_rows(compute_net_changes(*snapshots, "id")) == [
        (3, None, "DELETE", True),
        (3, "", "INSERT", True),
        (4, "gone", "DELETE", False),
        (5, "new", "INSERT", False),
    ]


@pytest.mark.parametrize("max_depth", [0, 2, 12])
def test_closure_table_matches_brute_force_traversal(spark, max_depth):
    parents = {n: n - 1 for n in range(1, 9)} | {
        20: 21,
        21: 22,
        22: 20,
        30: 30,
        40: None,
    }
    expected = {}
    for node in parents:
        ancestor = node
        for depth in range(max_depth + 1):
            if ancestor in parents:
                expected.setdefault((ancestor, node), depth)
                ancestor = parents[ancestor]
    nodes_df = make_df(spark, parents.items(), "id bigint, parent bigint")
    actual = collect_sorted_rows(
        build_closure_table(nodes_df, "id", "parent", max_depth)
    )
    assert actual == sorted((*pair, depth) for pair, depth in expected.items())


def test_rule_closure_matches_brute_force_traversal(spark):
    ids = [-9, -1, *Random(0).sample(range(200), 25), 2**63 - 1]
    frontier = {(node, node, 0) for node in ids}
    expected = set(frontier)
    for depth in range(1, 6):
        frontier = {
            (ancestor, child, depth)
            for ancestor, parent, _ in frontier
            for child in ids
            if child > parent and (31 * parent + child) % 3 == 0
        }
        expected |= frontier
    categories_df = make_df(
        spark, [(n, "x") for n in ids], "category_id bigint, category_name string"
    )
    actual = collect_sorted_rows(
        build_rule_closure(categories_df), "ancestor_id", "descendant_id", "depth"
    )
    assert actual == sorted(expected)


def test_pivot_sanitizes_and_deduplicates_column_names(spark):
    rows = [
        (1, "Open", 1),
        (1, "Open", 2),
        (1, "open", 4),
        (2, "a.`b", 8),
        (2, "KEY", 16),
    ]
    df = make_df(spark, rows, "key int, label string, amount int")
    pivoted_df = pivot_sums(df, "key", "label", "amount", fallback="Open")
    assert pivoted_df.columns == ["key", "KEY_2", "Open", "a__b", "open_2"]
    assert collect_sorted_rows(
        unpivot_sums(pivoted_df, "key", "label", "amount").filter("key = 1")
    ) == [
        (1, "KEY", None),
        (1, "Open", 3),
        (1, "a.`b", None),
        (1, "open", 4),
    ]
    assert pivot_sums(df.limit(0), "key", "label", "amount", "Open").columns == [
        "key",
        "Open",
    ]
