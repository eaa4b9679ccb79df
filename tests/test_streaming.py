"""Tests that streaming results are unaffected by batching, arrival order, duplicates and restarts."""

from pathlib import Path

import pytest

from changeloom import schema
from changeloom.session import run_concurrently
from changeloom.streaming import audits, before_images, queries, upkeep
from changeloom.streaming.jobs import STREAM_JOBS
from changeloom.warehouse import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.builders import make_change, collect_sorted_rows, run_at, write_parquet
from tests.comparing import assert_matches_query_sql

# Each entry is (job name, query that defines its result, last table written by each micro-batch).
JOBS = [
    ("orders_audit", queries.stream_orders_audit, before_images.ORDER_AUDIT),
    ("price_history", queries.stream_price_history, before_images.PRICE_HISTORY),
    ("order_totals", queries.stream_order_totals_recalc, upkeep.ORDER_TOTALS),
    ("payroll_adjusted", queries.stream_payroll_adjusted, upkeep.PAYROLL_RUNS),
    ("inventory_position", queries.stream_inventory_position, upkeep.STOCK_POSITIONS),
    ("employee_audit", queries.stream_employee_audit, "audit/log"),
    ("crm_audit", queries.stream_crm_audit, "audit/log"),
    ("negative_cost_guard", queries.stream_negative_cost_guard, "audit/log"),
    ("stock_audit", queries.stream_stock_audit, "audit/log"),
    ("activity_log", queries.stream_activity_log, audits.ACTIVITY_LOG),
    ("bronze_envelopes", queries.stream_envelopes_apply, "bronze/erp_employees"),
]


@pytest.mark.usefixtures("small_ranges")
@pytest.mark.parametrize(("name", "query", "table"), JOBS, ids=[job[0] for job in JOBS])
def test_result_matches_sql_after_out_of_order_batches_and_restart(
    inbox, warehouse, stopping_at, monkeypatch, name, query, table
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    feed = STREAM_JOBS[name].feed
    rows = generate_edge_case_rows(seed=2)[feed]

    inbox.deliver(feed, rows[0::3])
    query(warehouse.spark, inbox.root)
    inbox.deliver(feed, rows[1::3])
    with stopping_at(table):
        query(warehouse.spark, inbox.root)
    inbox.deliver(feed, rows[2::3])
    if name == "order_totals":
        inbox.deliver(
            schema.ORDERS.feed, generate_edge_case_rows(seed=2)[schema.ORDERS.feed]
        )

    result_df = query(warehouse.spark, inbox.root)
    assert not result_df.isEmpty()
    assert_matches_query_sql(query, result_df, inbox.root)


def run_one_file_per_batch(job_name, warehouse, source_dir, changes):
    job = STREAM_JOBS[job_name]
    for index, row in enumerate(changes):
        write_parquet(
            source_dir / f"{index}.parquet", [row], schema.FEED_SCHEMAS[job.feed]
        )
        job.run(str(source_dir), warehouse)


def test_late_price_change_corrects_and_retracts_history_rows(warehouse, tmp_path):
    prices = [(1, 10), (3, 20), (2, 20)]
    changes = [
        make_change(schema.PRODUCTS, 1, "U", hour, list_price=price)
        for hour, price in prices
    ]
    run_one_file_per_batch("price_history", warehouse, tmp_path / "in", changes)
    history_df = warehouse.table(before_images.PRICE_HISTORY).read()
    assert collect_sorted_rows(
        history_df, "hour(changed_at)", "old_price", "new_price"
    ) == [(2, 10, 20)]


def test_reassigned_line_item_updates_both_orders_despite_late_full_load(
    warehouse, tmp_path
):
    changes = [
        make_change(schema.ORDER_ITEMS, 1, "U", 1, order_id=20),
        make_change(schema.ORDER_ITEMS, 1, None, None, order_id=10),
        make_change(schema.ORDER_ITEMS, 2, None, None, order_id=30),
    ]
    run_one_file_per_batch("order_totals", warehouse, tmp_path / "in", changes)
    totals_df = warehouse.table(upkeep.ORDER_TOTALS).read()
    assert collect_sorted_rows(totals_df) == [
        (10, 0, True),
        (20, 10, True),
        (30, 10, False),
    ]
    events_df = warehouse.table(upkeep.ORDER_EVENTS).read()
    assert collect_sorted_rows(events_df, "order_id", "event_type", "processed") == [
        (10, "LINE_ITEMS_CHANGED", False),
        (20, "LINE_ITEMS_CHANGED", False),
    ]


def test_backlog_is_split_into_micro_batches(inbox, warehouse):
    for row_id in (1, 2, 3):
        inbox.put(schema.INV_SKU, row_id)
    job = STREAM_JOBS["bronze_inv_sku"]
    job.run(inbox.feeds.path(job.feed), warehouse, files_per_batch=2)
    assert len(warehouse.replica(schema.INV_SKU).table.labels()) == 2
    assert collect_sorted_rows(warehouse.current(schema.INV_SKU), "sku_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_scd2_history_updates_from_streamed_replica(inbox, warehouse):
    job = STREAM_JOBS["bronze_inv_sku"]
    for hour, op in enumerate(("I", "U", "D"), start=1):
        inbox.put(schema.INV_SKU, 1, op, hour, unit_cost=hour)
        job.run(inbox.feeds.path(job.feed), warehouse)
        warehouse.update_history([schema.INV_SKU], run_at(hour))
    versions_df = warehouse.history(schema.INV_SKU).versions()
    assert collect_sorted_rows(versions_df, "unit_cost", "hour(valid_to)") == [
        (1, 2),
        (2, 3),
    ]


def test_concurrent_jobs_share_audit_table(inbox, warehouse):
    inbox.put(schema.INV_SKU, 1, seqno=1, unit_cost=-1)
    inbox.put(schema.INV_STOCK_MOVEMENTS, 2, seqno=1)
    jobs = [STREAM_JOBS[name] for name in (audits.COST_GUARD, audits.STOCK_AUDIT)]
    tasks = [
        lambda job=job: job.run(inbox.feeds.path(job.feed), warehouse) for job in jobs
    ]
    run_concurrently(warehouse.spark, tasks)
    assert collect_sorted_rows(
        warehouse.table("audit/log").read(), "task_name", "table_name", "row_pk"
    ) == [
        ("negative_cost_guard", "INV_SKU", "1"),
        ("stock_audit", "INV_STOCK_MOVEMENTS", "2"),
    ]


def test_continuous_job_runs_until_stopped(spark, inbox, warehouse):
    inbox.put(schema.INV_SKU, 1)
    job = STREAM_JOBS["bronze_inv_sku"]

    def stop_after_first_batch():
        for _ in range(120):
            spark.streams.resetTerminated()
            spark.streams.awaitAnyTermination(1)
            if Path(warehouse.checkpoint(job.name), "commits", "0").exists():
                break
        (active_query,) = spark.streams.active
        active_query.stop()

    path = inbox.feeds.path(job.feed)
    run_concurrently(
        spark, [lambda: job.run(path, warehouse, True), stop_after_first_batch]
    )
    assert warehouse.current(schema.INV_SKU).count() == 1
