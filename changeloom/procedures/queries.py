"""Entry points for write operations. Each loads its replicas and applies the day's calls."""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom import schema
from changeloom.audit import get_audit_table
from changeloom.functions.money import WIDE_MONEY
from changeloom.marts.orders import aggregate_line_totals, with_line_totals
from changeloom.operators.joins import union_all
from changeloom.procedures import change_tasks
from changeloom.procedures.catalog import (
    PROCEDURES,
    apply_calls,
    filter_procedure_calls,
)
from changeloom.procedures.effects import ProcedureResult, execute
from changeloom.procedures.orders import ORDER_CALLS, ORDERS_ARCHIVE, refresh_totals
from changeloom.procedures.products import PRODUCT_CALLS
from changeloom.runs import REPORT_RUN, REPORT_TIME, Run
from changeloom.session import run_concurrently
from changeloom.sources.feeds import Feeds
from changeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# Scheduled runs that process the day's calls. NOON only sees calls made before its run time.
NOON, NIGHT, NEXT_NOON = (
    Run.scheduled(REPORT_TIME + timedelta(hours=n)) for n in (12, 24, 36)
)


def refresh_order_totals(
    spark: SparkSession, data_dir: str, order_ids: DataFrame | None = None
) -> DataFrame:
    """Recompute and store order totals from their lines, for all orders or the given ones."""
    warehouse = Warehouse.loaded(
        Feeds(spark, data_dir), [schema.ORDERS, schema.ORDER_ITEMS]
    )
    return execute(
        refresh_totals, warehouse, order_ids, REPORT_RUN.step("refresh_totals")
    ).report


def append_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append requested order lines with new ids, and return them with their order's new total."""
    _, result = _run_procedure(
        spark, data_dir, "append_lines", schema.ORDERS, schema.ORDER_ITEMS
    )
    return result.report


def update_orders_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply partial updates, and return all orders with their call counts."""
    warehouse, result = _run_procedure(spark, data_dir, "update_order", schema.ORDERS)
    return _with_report(warehouse, schema.ORDERS, result).fillna({"call_count": 0})


def archive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and delete the requested orders, and return the outcome of every call."""
    _, result = _run_procedure(spark, data_dir, "delete_order", schema.ORDERS)
    return result.report


def stamp_order_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp the notes of the requested orders, and return the notes of all orders."""
    warehouse, result = _run_procedure(spark, data_dir, "stamp_notes", schema.ORDERS)
    orders = _with_report(warehouse, schema.ORDERS, result)
    return orders.select("order_id", "notes", "call_count").fillna({"call_count": 0})


def upsert_customers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from JSON, and return all customers with their merge action."""
    warehouse, result = _run_procedure(
        spark, data_dir, "upsert_customers", schema.CUSTOMERS
    )
    customers = _with_report(warehouse, schema.CUSTOMERS, result)
    return customers.drop("created_at").fillna({"merge_action": "KEEP"})


def merge_accounts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert CRM accounts from JSON, and return all accounts with their merge action."""
    warehouse, result = _run_procedure(
        spark, data_dir, "merge_accounts", schema.CRM_ACCOUNTS
    )
    accounts = _with_report(warehouse, schema.CRM_ACCOUNTS, result).drop("created_at")
    return accounts.withColumnRenamed("name", "account_name").fillna(
        {"merge_action": "KEEP"}
    )


def reprice_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the requested categories, and return the old and new price of every product."""
    warehouse, result = _run_procedure(
        spark, data_dir, "reprice_category", schema.PRODUCTS
    )
    log.info("Repriced %d products.", result.report.count())
    return _with_report(warehouse, schema.PRODUCTS, result).selectExpr(
        "product_id",
        "category_id",
        f"coalesce(old_price, CAST(list_price AS {schema.MONEY})) AS old_price",
        "coalesce(new_price, list_price) AS new_price",
        "new_price IS NOT NULL AS repriced",
    )


def update_prices_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the requested list prices, and return the history of old and new prices."""
    _, result = _run_procedure(spark, data_dir, "update_price", schema.PRODUCTS)
    return result.report


def patch_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sparse JSON patches, and return the price and active flag of every product."""
    warehouse, result = _run_procedure(
        spark, data_dir, "patch_products", schema.PRODUCTS
    )
    products = _with_report(warehouse, schema.PRODUCTS, result).fillna(
        {"patch_count": 0}
    )
    return products.select("product_id", "list_price", "is_active", "patch_count")


def close_payroll_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the requested payroll runs, and return the outcome of every call."""
    _, result = _run_procedure(spark, data_dir, "close_run", schema.ERP_PAYROLL_RUNS)
    return result.report


def guarded_stage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change opportunity stages unless already won, and return the outcome of every call."""
    _, result = _run_procedure(
        spark, data_dir, "update_stage", schema.CRM_OPPORTUNITIES
    )
    return result.report


def guarded_sku_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update SKU costs, rejecting negative values, and return the outcome of every call."""
    _, result = _run_procedure(spark, data_dir, "update_cost", schema.INV_SKU)
    return result.report


def insert_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested stock movements with new ids, and return them."""
    _, result = _run_procedure(
        spark, data_dir, "insert_movement", schema.INV_STOCK_MOVEMENTS
    )
    return result.report


def order_calls_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the day's mixed order calls in three runs, and return current and archived orders."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.loaded(feeds, [schema.ORDERS, schema.ORDER_ITEMS])
    for run in (NOON, NIGHT, NEXT_NOON):
        apply_calls("order_calls", warehouse, _get_visible_calls(run, feeds), run)
    archived = (
        warehouse.table(ORDERS_ARCHIVE)
        .read()
        .withColumnRenamed("archive_id", "archived_by")
    )
    orders = union_all([warehouse.current(schema.ORDERS), archived])
    orders_with_totals = with_line_totals(
        orders, aggregate_line_totals(warehouse.current(schema.ORDER_ITEMS))
    )
    return orders_with_totals.select(
        *schema.ORDERS.columns, "line_count", "archived_by"
    )


def procedure_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the morning's calls, then the rest, and return the order audit and price history."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.loaded(feeds, [schema.ORDERS, schema.PRODUCTS])
    change_tasks.run_tasks(change_tasks.AUDIT_TASKS, warehouse, REPORT_RUN)
    for run in (NOON, NIGHT):
        for procedure in ("update_order", "product_calls"):
            apply_calls(procedure, warehouse, _get_visible_calls(run, feeds), run)
        change_tasks.run_tasks(change_tasks.AUDIT_TASKS, warehouse, run)

    payload_schema = f"STATUS string, TOTAL_AMOUNT {WIDE_MONEY}, NOTES string"
    payload_fields = {"status": "STATUS", "amount": "TOTAL_AMOUNT", "notes": "NOTES"}
    orders = (
        get_audit_table(warehouse)
        .read()
        .selectExpr(
            "logged_at AS changed_at",
            "table_name AS source_table",
            "CAST(row_pk AS bigint) AS row_id",
            *(
                f"from_json({prefix}_payload, '{payload_schema}').{field} AS {prefix}_{name}"
                for name, field in payload_fields.items()
                for prefix in ("old", "new")
            ),
        )
    )
    prices = (
        warehouse.table(change_tasks.LIST_PRICE_HISTORY)
        .read()
        .selectExpr(
            "changed_at",
            f"'{schema.PRODUCTS.name}' AS source_table",
            "product_id AS row_id",
            "old_price AS old_amount",
            "new_price AS new_amount",
        )
    )
    round_no = (
        F.when(F.col("changed_at") == NOON.time, 1).otherwise(2).alias("round_no")
    )
    return union_all([orders, prices]).select(round_no, "*").drop("changed_at")


def rejected_calls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's rejected calls and array elements, with the rejection reason."""
    feeds = Feeds(spark, data_dir)
    calls = feeds.read(schema.CALLS)
    names = [
        n
        for n in PROCEDURES
        if n not in (*ORDER_CALLS, *PRODUCT_CALLS, "refresh_totals")
    ]
    dry_runs = (
        partial(PROCEDURES[name], feeds, filter_procedure_calls(name, calls))
        for name in names
    )
    results = run_concurrently(spark, dry_runs)
    rejects = union_all(result.rejects for result in results).join(calls, "call_id")
    return rejects.select("call_id", "element_no", "proc_name", "reason")


def _get_visible_calls(run: Run, feeds: Feeds) -> DataFrame:
    calls = feeds.read(schema.CALLS)
    return calls.filter(F.col("called_at") < run.time) if run == NOON else calls


def _run_procedure(
    spark: SparkSession, data_dir: str, procedure: str, *tables: schema.SourceTable
) -> tuple[Warehouse, ProcedureResult]:
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.loaded(feeds, tables)
    return warehouse, apply_calls(
        procedure, warehouse, feeds.read(schema.CALLS), REPORT_RUN
    )


def _with_report(
    warehouse: Warehouse, table: schema.SourceTable, result: ProcedureResult
) -> DataFrame:
    return (
        warehouse.current(table)
        .select(*table.columns)
        .join(result.report, table.key, "left")
    )
