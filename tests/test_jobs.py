"""End-to-end job tests: incremental runs, reruns, interruptions, retries and failure logging."""

import os
from pathlib import Path

import pytest

from changeloom import schema
from changeloom.audit import get_audit_table
from changeloom.bronze.loading import get_unmerged_feeds
from changeloom.plans import smoke
from changeloom.plans.domains import CRM_DOMAIN, INVENTORY_DOMAIN, TEST_RESULTS
from changeloom.plans.hourly import HourlyRun, read_run_metadata
from changeloom.plans.models import MODELS, verify_models
from changeloom.plans.queries import operations_smoke_run
from changeloom.plans.shared_reports import OrdersNotFinishedError, build_shared_reports
from changeloom.plans.write_back import merge_and_write_back
from changeloom.procedures.change_tasks import AUDIT_TASKS, run_tasks
from changeloom.quality.counts import MinimumRowCountError
from changeloom.streaming.upkeep import ORDER_EVENTS
from tests.builders import make_change, at_hour, collect_sorted_rows, run_at

STOCK_MOVEMENTS = schema.INV_STOCK_MOVEMENTS


@pytest.fixture
def seeded(inbox):
    """Seed the feeds with one row per source table."""
    for table in schema.SOURCE_TABLES:
        inbox.put(table, 1)
    return inbox


def read_stock_levels(warehouse):
    return collect_sorted_rows(
        warehouse.table(INVENTORY_DOMAIN.main_mart).read(), "sku_code", "current_qty"
    )


def test_interrupted_domain_job_processes_new_loads_exactly_once(
    seeded, warehouse, stopping_at
):
    assert INVENTORY_DOMAIN.run(seeded.feeds, warehouse, run_at(1)) == []
    seeded.put(STOCK_MOVEMENTS, 2, at=1, qty_change=5)
    seeded.put(STOCK_MOVEMENTS, 3, at=1, sku_id=9)
    seeded.put(schema.INV_SKU, 1, "U", 1.5)
    with stopping_at(INVENTORY_DOMAIN.main_mart):
        INVENTORY_DOMAIN.run(seeded.feeds, warehouse, run_at(2))
    assert read_stock_levels(warehouse) == [("x", 1)]

    for _ in range(2):
        errors = INVENTORY_DOMAIN.run(seeded.feeds, warehouse, run_at(2))
        assert errors == ["not_null on gold/fct_inventory_position.sku_code: 1"]
        assert read_stock_levels(warehouse) == [(None, 1), ("x", 6)]
    assert len(warehouse.table(TEST_RESULTS).labels()) == 2
    unmerged_feeds = get_unmerged_feeds(
        seeded.feeds, warehouse, INVENTORY_DOMAIN.sources, "inventory", run_at(3)
    )
    assert unmerged_feeds.changes(STOCK_MOVEMENTS).isEmpty()


def test_inventory_position_reflects_late_arriving_corrections_and_cost_decreases(
    inbox, warehouse
):
    inbox.put(schema.INV_WAREHOUSES, 1)
    inbox.put(schema.INV_SKU, 1, loaded=9, unit_cost=10)
    for row_id, quantity in ((1, 100), (2, 7)):
        inbox.put(STOCK_MOVEMENTS, row_id, loaded=9, qty_change=quantity)
    INVENTORY_DOMAIN.run(inbox.feeds, warehouse, run_at(10))

    inbox.put(schema.INV_SKU, 1, "U", 1, unit_cost=2)
    inbox.put(STOCK_MOVEMENTS, 3)
    inbox.add(
        STOCK_MOVEMENTS,
        make_change(STOCK_MOVEMENTS, 1, "D", 1),
        make_change(STOCK_MOVEMENTS, 2, "U", 1, qty_change=3),
    )
    os.utime(
        max(Path(inbox.feeds.path(STOCK_MOVEMENTS.feed)).iterdir()), (86_400, 86_400)
    )
    INVENTORY_DOMAIN.run(inbox.feeds, warehouse, run_at(11))
    position_df = warehouse.table(INVENTORY_DOMAIN.main_mart).read()
    assert collect_sorted_rows(
        position_df, "current_qty", "unit_cost", "stock_value_usd"
    ) == [(4, 2, 8)]


def test_job_quarantines_malformed_envelopes_and_reports_duplicate_current_version(
    seeded, warehouse
):
    # The truncated payload is synthetic test data.
    seeded.deliver(
        schema.ENVELOPES, [{"seqno": 0, "loaded_at": at_hour(0), "payload": '{"Dept'}]
    )
    assert CRM_DOMAIN.run(seeded.feeds, warehouse, run_at(1)) == []
    quarantine_df = warehouse.routed_envelopes("crm").quarantine()
    assert collect_sorted_rows(quarantine_df, "outcome", "payload") == [
        ("unrouted", '{"Dept')
    ]

    history = warehouse.history(schema.CRM_ACCOUNTS).table
    history.append(history.read())
    errors = CRM_DOMAIN.verify(warehouse, run_at(2))
    assert errors == ["unique on silver/crm_accounts.account_id: 1"]
    models = [model for model in MODELS if model.source is schema.CRM_ACCOUNTS]
    report = collect_sorted_rows(
        verify_models(warehouse, run_at(2), models), "layer", "row_count", "outcome"
    )
    assert report == [("intermediate", 2, "ERROR"), ("staging", 1, "PASS")]


@pytest.mark.parametrize("stop", [ORDER_EVENTS, "finished/recalculate_totals"])
def test_interrupted_write_back_resumes_and_is_audited_once(
    seeded, warehouse, stopping_at, stop
):
    merge_and_write_back(seeded.feeds, warehouse, run_at(1))
    run_tasks(AUDIT_TASKS[:1], warehouse, run_at(1))
    seeded.put(schema.ORDER_ITEMS, 2, at=1, quantity=4)
    with stopping_at(stop):
        merge_and_write_back(seeded.feeds, warehouse, run_at(2))
    fact_table = merge_and_write_back(seeded.feeds, warehouse, run_at(2))
    assert collect_sorted_rows(fact_table.read(), "total_amount") == [(50,)]
    assert collect_sorted_rows(
        warehouse.table(ORDER_EVENTS).read(), "order_id", "processed"
    ) == [(1, False)]

    with stopping_at("audit/log"):
        run_tasks(AUDIT_TASKS[:1], warehouse, run_at(2))
    for hour in (3, 4):
        run_tasks(AUDIT_TASKS[:1], warehouse, run_at(hour))
    assert collect_sorted_rows(
        get_audit_table(warehouse).read(), "row_pk", "dml_action"
    ) == [("1", "UPDATE")]


def test_resuming_run_out_of_order_does_not_double_count(
    seeded, warehouse, stopping_at
):
    with stopping_at(INVENTORY_DOMAIN.main_mart):
        INVENTORY_DOMAIN.run(seeded.feeds, warehouse, run_at(1))
    seeded.put(STOCK_MOVEMENTS, 2, at=1, qty_change=5)
    for hour in (2, 1, 3):
        INVENTORY_DOMAIN.run(seeded.feeds, warehouse, run_at(hour))
        assert read_stock_levels(warehouse) == [("x", 6)]


def test_domain_job_error_lists_all_empty_replicas(inbox, warehouse):
    inbox.put(schema.CRM_CONTACTS, 1)
    with pytest.raises(
        MinimumRowCountError, match="CRM_ACCOUNTS has 0 .* CRM_OPPORTUNITIES has 0"
    ):
        CRM_DOMAIN.run(inbox.feeds, warehouse, run_at(1))
    assert warehouse.finished_runs(CRM_DOMAIN.name) == []


def test_shared_reports_require_completed_orders_job(warehouse):
    with pytest.raises(OrdersNotFinishedError):
        build_shared_reports(warehouse, run_at(1))


@pytest.mark.parametrize("resumed_at", [1, 2], ids=["restart", "next hour"])
def test_failed_step_is_retried_logged_and_recovered(
    seeded, warehouse, stopping_at, resumed_at
):
    def run_hourly(hour, *domains):
        HourlyRun(seeded.feeds, warehouse, run_at(hour), retry_wait_seconds=0).execute(
            domains
        )

    def get_layer_statuses(hour, domain):
        run_filter = f"run_id = '{run_at(hour).label}' AND domain_name = '{domain}'"
        return dict(
            collect_sorted_rows(
                read_run_metadata(warehouse).filter(run_filter), "layer", "status"
            )
        )

    with stopping_at("silver/inv_sku"):
        run_hourly(1, INVENTORY_DOMAIN, CRM_DOMAIN)
    assert get_layer_statuses(1, "inventory") == {
        "BRONZE": "SUCCESS",
        "SILVER": "FAILED",
        "GOLD": "FAILED",
    }
    assert set(get_layer_statuses(1, "crm").values()) == {"SUCCESS"}
    failures_df = get_audit_table(warehouse).read()
    assert (
        collect_sorted_rows(failures_df, "task_name", "dml_action")
        == [("inventory_silver", "CATCH")] * 3
    )

    seeded.put(STOCK_MOVEMENTS, 2, at=1, qty_change=5)
    for hour in range(resumed_at, 3):
        run_hourly(hour, INVENTORY_DOMAIN)
        assert set(get_layer_statuses(hour, "inventory").values()) == {"SUCCESS"}
    assert read_stock_levels(warehouse) == [("x", 6)]


def test_all_smoke_checks_pass_on_edge_case_feeds(spark, awkward):
    report_df = operations_smoke_run(spark, awkward.root)
    assert report_df.count() >= 25
    assert (
        collect_sorted_rows(report_df.filter("NOT passed"), "check_name", "observed")
        == []
    )


def test_smoke_run_fails_when_open_orders_is_unexpectedly_empty(seeded, monkeypatch):
    seeded.put(schema.ORDERS, 2, status="Open")
    original_open_orders = smoke.open_orders
    monkeypatch.setattr(
        smoke, "open_orders", lambda *args: original_open_orders(*args).limit(0)
    )
    report_df = smoke.run_smoke_checks(seeded.feeds, run_at(1))
    assert collect_sorted_rows(report_df.filter("NOT passed"), "check_name") == [
        ("open orders are all listed",)
    ]


def test_smoke_check_reports_probe_exception_without_raising():
    result = smoke.SmokeCheck("division", 1, lambda: 1 / 0).result()
    assert not result["passed"] and result["observed"].startswith("ZeroDivisionError")
