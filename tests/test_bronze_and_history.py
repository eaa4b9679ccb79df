"""Tests for keyed merges, staging views and SCD Type 2 history."""

from datetime import datetime
from random import Random

import pytest

from changeloom.audit import log_field_changes
from changeloom.bronze.lateness import find_late_changes
from changeloom.bronze.loading import backfill
from changeloom.bronze.replica import merge_above_watermark
from changeloom.bronze.staging import stage
from changeloom.history.change_log import rebuild_history
from changeloom.schema import (
    CATEGORIES,
    CHANGE_SCHEMA,
    CUSTOMERS,
    ERP_EMPLOYEES,
    ORDERS,
    PRODUCTS,
    SOURCE_TABLES,
    group_by_dependency_level,
)
from changeloom.warehouse import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.builders import (
    assert_same_rows,
    make_change,
    make_df,
    at_hour,
    collect_sorted_rows,
    run_at,
)


@pytest.fixture
def log(spark):
    return lambda table, *changes: make_df(
        spark, changes, f"{CHANGE_SCHEMA}, {table.schema}"
    )


def test_dependency_levels_order_parents_before_children():
    levels = {
        table: level
        for level, tables in enumerate(group_by_dependency_level(SOURCE_TABLES))
        for table in tables
    }
    assert len(levels) == 15
    assert all(levels[p] < levels[t] for t in SOURCE_TABLES for p in t.parents.values())
    assert all(p.domain == t.domain for t in SOURCE_TABLES for p in t.parents.values())


def test_deleted_row_is_restored_by_newer_insert_but_not_by_late_update(warehouse, log):
    replica = warehouse.replica(ORDERS)
    replica.merge(
        log(ORDERS, make_change(ORDERS, 1, "D", 5), make_change(ORDERS, 2, "D", 5)),
        run_at(1),
    )
    replica.merge(
        log(ORDERS, make_change(ORDERS, 1, "U", 4), make_change(ORDERS, 2, "I", 6)),
        run_at(2),
    )
    assert collect_sorted_rows(replica.current(), "order_id", "merged_at") == [
        (2, at_hour(2))
    ]


def test_replica_merge_is_idempotent_and_independent_of_batching(
    warehouse, awkward, log
):
    changes = generate_edge_case_rows()[ORDERS.feed]
    Random(5).shuffle(changes)
    batches = [changes[:60], changes[60:120], [], changes[90:], changes[:60]]
    replica = warehouse.replica(ORDERS)
    for batch_index, batch in enumerate(batches):
        replica.merge(log(ORDERS, *batch), run_at(batch_index))
    assert_same_rows(replica.current(), awkward.feeds.current(ORDERS))
    assert replica.table.written_by(run_at(4).label).isEmpty()


def test_mirroring_lookup_table_applies_only_snapshot_diff(warehouse, spark):
    def make_snapshot(*rows):
        records = [
            {"category_id": row_id, "category_name": name} for row_id, name in rows
        ]
        return make_df(spark, records, f"{CHANGE_SCHEMA}, {CATEGORIES.schema}")

    replica = warehouse.replica(CATEGORIES)
    replica.mirror(make_snapshot((1, "kept"), (2, "old"), (3, "gone")), run_at(1))
    replica.mirror(make_snapshot((1, "kept"), (2, "new")), run_at(2))
    assert collect_sorted_rows(replica.current(), "category_name") == [
        ("kept",),
        ("new",),
    ]
    changes_df = replica.net_changes_since(run_at(1).label)
    assert collect_sorted_rows(
        changes_df, "category_name", "change_action", "is_update"
    ) == [
        ("gone", "DELETE", False),
        ("new", "INSERT", True),
        ("old", "DELETE", True),
    ]


def test_watermark_merge_drops_changes_reported_as_late(inbox, warehouse, log):
    first_batch = [make_change(ORDERS, 1, "I", 5), make_change(ORDERS, 2, None, None)]
    at_watermark = make_change(ORDERS, 3, "I", 5, loaded=9)
    above_watermark = make_change(ORDERS, 4, "I", 6, loaded=9)
    target = warehouse.table("bronze/orders", "order_id")
    for hour, batch in enumerate((first_batch, [at_watermark, above_watermark])):
        inbox.add(ORDERS, *batch)
        merge_above_watermark(target, inbox.feeds, ORDERS, run_at(hour))
    assert collect_sorted_rows(target.read(), "order_id") == [(1,), (4,)]

    late_df = find_late_changes(
        log(ORDERS, *first_batch, at_watermark, at_watermark, above_watermark),
        "order_id",
    )
    assert collect_sorted_rows(late_df, "order_id", "behind_seconds", "is_last") == [
        (3, 0, True)
    ]


def test_staging_keeps_latest_non_delete_row(log):
    changes_df = log(
        CUSTOMERS,
        make_change(CUSTOMERS, 1, "U", 2, full_name="committed"),
        make_change(
            CUSTOMERS, 1, None, None, full_name="created later", created_at=at_hour(3)
        ),
        make_change(CUSTOMERS, 1, "D", 4),
    )
    staged_df = stage(changes_df, CUSTOMERS)
    assert collect_sorted_rows(staged_df, "full_name", "effective_ts") == [
        ("created later", at_hour(3))
    ]


@pytest.mark.parametrize(
    ("table", "tracked", "untracked", "spans"),
    [
        (
            CUSTOMERS,
            {"email": ""},
            {"customer_code": "new"},
            [(1, 3), (3, 4), (5, None)],
        ),
        (ORDERS, {"notes": ""}, {"customer_id": 2}, [(1, 3), (3, None)]),
    ],
)
def test_history_respects_tracked_columns_and_delete_policy(
    warehouse, log, table, tracked, untracked, spans
):
    operations = [
        ("I", {}),
        ("U", untracked),
        ("U", tracked),
        ("D", tracked),
        ("I", tracked),
    ]
    for hour, (op, values) in enumerate(operations, start=1):
        warehouse.replica(table).merge(
            log(table, make_change(table, 1, op, hour, **values)), run_at(hour)
        )
        warehouse.update_history([table], run_at(hour))
    for rerun in (run_at(5), run_at(6)):
        warehouse.update_history([table], rerun)

    versions_df = warehouse.history(table).versions()
    assert (
        collect_sorted_rows(versions_df, "hour(valid_from)", "hour(valid_to)") == spans
    )
    assert len(set(collect_sorted_rows(versions_df, "scd_id"))) == len(spans)


@pytest.mark.parametrize("table", [CUSTOMERS, ORDERS])
def test_full_snapshot_history_matches_incremental_history(awkward, warehouse, table):
    snapshot_history = Warehouse.scratch(warehouse.spark).history(table)
    for run in backfill(awkward.feeds, warehouse, [table]):
        warehouse.update_history([table], run)
        snapshot_history.snapshot(warehouse.current(table), run)
    assert_same_rows(snapshot_history.versions(), warehouse.history(table).versions())


def test_rebuild_history_keeps_zero_duration_versions(log):
    changes = [
        make_change(PRODUCTS, 1, None, None, list_price=1),
        make_change(PRODUCTS, 1, "U", 1, list_price=2),
        make_change(PRODUCTS, 1, "U", 1, list_price=3),
        make_change(PRODUCTS, 1, "U", 2, list_price=3, sku="renamed"),
        make_change(PRODUCTS, 1, "D", 3, list_price=3),
        make_change(PRODUCTS, 1, "I", 4, list_price=3),
    ]
    versions_df = rebuild_history(log(PRODUCTS, *reversed(changes), *changes), PRODUCTS)
    assert collect_sorted_rows(
        versions_df, "version_no", "list_price", "valid_from", "valid_to"
    ) == [
        (1, 1, datetime(1970, 1, 1), at_hour(1)),
        (2, 2, at_hour(1), at_hour(1)),
        (3, 3, at_hour(1), at_hour(3)),
        (4, 3, at_hour(4), None),
    ]


def test_field_audit_log_appends_only_new_entries(warehouse, log):
    changes = [
        make_change(ERP_EMPLOYEES, 1),
        make_change(ERP_EMPLOYEES, 1, "U", 30, salary=11, dept_id=2),
    ]
    for num_changes in (1, 2):
        changes_df = log(ERP_EMPLOYEES, *changes[:num_changes])
        audit_table = log_field_changes(
            warehouse, changes_df, ERP_EMPLOYEES, run_at(num_changes)
        )
    assert collect_sorted_rows(
        audit_table.read(), "day(audit_date)", "field_name", "old_value", "new_value"
    ) == [
        (1, None, None, None),
        (2, "DeptId", "1", "2"),
        (2, "Salary", "10.0000", "11.0000"),
    ]
