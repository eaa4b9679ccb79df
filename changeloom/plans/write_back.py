"""Merge change feeds, then reconcile order totals and payroll statuses with their lines."""

from __future__ import annotations

from functools import partial

from changeloom.bronze.loading import merge_tables
from changeloom.marts.gold import refresh_order_totals_fact
from changeloom.procedures.change_tasks import WRITE_BACK_TASKS, run_tasks
from changeloom.runs import Run
from changeloom.schema import ERP_PAYROLL_LINES, ERP_PAYROLL_RUNS, ORDER_ITEMS, ORDERS
from changeloom.session import run_concurrently
from changeloom.sources.feeds import Feeds
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse

WRITE_BACK = "write_back"
SOURCES = (ORDERS, ORDER_ITEMS, ERP_PAYROLL_RUNS, ERP_PAYROLL_LINES)


def merge_and_write_back(feeds: Feeds, warehouse: Warehouse, run: Run) -> Table:
    """Merge the feeds, run the write-back tasks, and return the order fact with updated totals.

    A write-back persists until the source next changes that order or payroll run. The first run
    loads the source values unchanged.
    """
    merge_tables(feeds, warehouse, SOURCES, run)
    run_tasks(WRITE_BACK_TASKS, warehouse, run)
    update_history = partial(warehouse.update_history, SOURCES, run)
    refresh_fact = partial(refresh_order_totals_fact, warehouse, run)
    _, fact = run_concurrently(warehouse.spark, [update_history, refresh_fact])
    warehouse.mark_finished(WRITE_BACK, run)
    return fact
