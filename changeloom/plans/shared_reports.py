"""The date dimension and the four shared reports, built after the orders job."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from changeloom.marts.calendar import build_calendar
from changeloom.marts.categories import build_rule_closure
from changeloom.marts.orders import (
    OPEN,
    customer_order_totals,
    open_orders,
    order_line_detail,
)
from changeloom.plans.domains import ORDERS_DOMAIN, run_and_record_tests
from changeloom.quality.data_tests import accepted_values, not_null, primary_key
from changeloom.runs import Run
from changeloom.schema import CATEGORIES
from changeloom.session import run_concurrently, scratch_scope
from changeloom.warehouse import Warehouse

REPORT_TABLES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "dim_date": lambda warehouse: build_calendar(warehouse.spark),
    "rpt_customer_order_totals": customer_order_totals,
    "rpt_category_closure": lambda warehouse: build_rule_closure(
        warehouse.current(CATEGORIES)
    ),
}

REPORT_TESTS = (
    *primary_key("dim_date", "calendar_date"),
    *primary_key("dim_date", "date_sk"),
    *not_null("dim_date", "is_weekend", "is_weekday"),
    *primary_key("rpt_order_line_detail", "order_item_id"),
    *not_null("rpt_order_line_detail", "order_id", "line_total"),
    *primary_key("rpt_open_orders", "order_id"),
    *not_null("rpt_open_orders", "status"),
    *accepted_values("rpt_open_orders", "status", [OPEN]),
    *primary_key("rpt_customer_order_totals", "customer_id"),
    *not_null("rpt_customer_order_totals", "order_count", "sum_order_totals"),
    *primary_key("rpt_category_closure", "ancestor_id", "descendant_id", "depth"),
)


class OrdersNotFinishedError(RuntimeError):
    """Raised when the shared reports start before the orders job has finished the same run."""


def publish_report_views(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Register line detail and open orders as temporary views, and return them by name."""
    views = {
        "rpt_order_line_detail": order_line_detail(warehouse),
        "rpt_open_orders": open_orders(warehouse, as_of),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def build_shared_reports(warehouse: Warehouse, run: Run) -> dict[str, DataFrame]:
    """Rebuild report tables, publish views, test all five models, and return them by name."""
    if not warehouse.has_finished(ORDERS_DOMAIN.name, run.label):
        raise OrdersNotFinishedError(f"The orders job has not finished {run.label}.")

    def rebuild_table(name: str) -> DataFrame:
        table = warehouse.table(f"gold/{name}")
        with scratch_scope(warehouse.spark):
            table.replace(REPORT_TABLES[name](warehouse), run.label)
        return table.read()

    tables = run_concurrently(
        warehouse.spark, (partial(rebuild_table, name) for name in REPORT_TABLES)
    )
    models = dict(zip(REPORT_TABLES, tables)) | publish_report_views(
        warehouse, run.at.date()
    )
    run_and_record_tests(warehouse, models, REPORT_TESTS, run.step("reports"))
    return models
