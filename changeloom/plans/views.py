"""Temporary views that expose the warehouse layers to SQL users."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from changeloom import schema
from changeloom.bronze.staging import stage, stage_payroll_lines
from changeloom.functions.sql import register_functions
from changeloom.marts import intermediate
from changeloom.marts.inventory import stock_orders
from changeloom.marts.orders import open_orders, order_line_detail
from changeloom.storage import files
from changeloom.warehouse import Warehouse

VIEW_PREFIXES = {"raw": "raw_", "silver": "silver_", "gold": "", "audit": "audit_"}


def publish_views(warehouse: Warehouse, as_of: date) -> list[str]:
    """Register temporary views over the existing warehouse tables and return their names.

    `raw_*` exposes ingested data, `bronze_*` and `stg_*` the replicas, `silver_*` history and
    journals, `int_*` the current row versions, and `audit_*` the logs. Gold tables have no prefix.
    Also registers the SQL functions. Republish the views to pick up data from a later run.
    """
    views = {}
    for name, build_view in get_view_definitions(warehouse, as_of).items():
        with suppress(FileNotFoundError):
            views[name] = build_view()
            views[name].createOrReplaceTempView(name)
    if "bronze_order_items" in views:
        register_functions(views["bronze_order_items"])
    return sorted(views)


def get_view_definitions(
    warehouse: Warehouse, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return a mapping of view names to the functions that build them."""
    views = {}
    for layer, prefix in VIEW_PREFIXES.items():
        for name in files.list_names(warehouse.spark, f"{warehouse.root}/{layer}"):
            views[prefix + name] = warehouse.table(f"{layer}/{name}").read
    for table in schema.SOURCE_TABLES:
        views[f"bronze_{table.name.lower()}"] = partial(warehouse.current, table)
        views[f"stg_{table.name.lower()}"] = partial(_staged, warehouse, table)
    for table in schema.HISTORY_TABLES:
        views[f"int_{table.name.lower()}"] = warehouse.history(table).open_versions
    return views | {
        "int_orders": partial(intermediate.orders_in_force, warehouse),
        "int_erp_employees": partial(intermediate.employees_in_force, warehouse),
        "int_crm_opportunities": partial(
            intermediate.opportunities_in_force, warehouse
        ),
        "rpt_order_line_detail": partial(order_line_detail, warehouse),
        "rpt_open_orders": partial(open_orders, warehouse, as_of),
        "rpt_stock_orders": partial(stock_orders, warehouse),
    }


def _staged(warehouse: Warehouse, table: schema.SourceTable) -> DataFrame:
    df = warehouse.current(table)
    if table is schema.ERP_PAYROLL_LINES:
        return stage_payroll_lines(df, warehouse.current(schema.ERP_PAYROLL_RUNS))
    return stage(df, table)
