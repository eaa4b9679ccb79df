"""Queries that run a streaming job to completion in a scratch warehouse and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.schema import DOLLARS, ENVELOPED_TABLES, ID, INT, MONEY, ORDERS, TEXT
from changeloom.sources.feeds import Feeds
from changeloom.streaming import audits, before_images, upkeep
from changeloom.streaming.jobs import STREAM_JOBS
from changeloom.warehouse import Warehouse


def stream_envelopes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each current row of the seven envelope-fed replicas."""
    current_rows = _run_stream_job(spark, data_dir, "bronze_envelopes").stacked(
        ENVELOPED_TABLES
    )
    return current_rows.select("source_table", "row_id", "seqno", "op", "commit_ts")


def stream_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of order inserts and updates, with before and after images."""
    return (
        _run_stream_job(spark, data_dir, "orders_audit")
        .table(before_images.ORDER_AUDIT)
        .read()
    )


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new list price for every price change."""
    return (
        _run_stream_job(spark, data_dir, "price_history")
        .table(before_images.PRICE_HISTORY)
        .read()
    )


def stream_order_totals_recalc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order totals, recalculated for orders whose line items have changed."""
    warehouse = _run_stream_job(spark, data_dir, "order_totals")
    return upkeep.orders_with_live_totals(
        warehouse, Feeds(spark, data_dir).current(ORDERS)
    )


def stream_payroll_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payroll runs, marking those with changed lines as adjusted."""
    return upkeep.payroll_runs(_run_stream_job(spark, data_dir, "payroll_adjusted"))


def stream_inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock position per warehouse and SKU, net of corrected and deleted movements."""
    return (
        _run_stream_job(spark, data_dir, "inventory_position")
        .table(upkeep.STOCK_POSITIONS)
        .read()
    )


def stream_employee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of employee inserts and updates."""
    payload_fields = {"emp_code": TEXT, "salary": MONEY, "dept_id": ID}
    entries = _run_audit_job(spark, data_dir, audits.EMPLOYEE_AUDIT, payload_fields)
    return entries.select(
        "seqno", "row_pk", "dml_action", *payload_fields, "new_payload"
    )


def stream_crm_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of inserts and updates to accounts and opportunities."""
    payload_fields = {
        "name": TEXT,
        "region": TEXT,
        "stage": TEXT,
        "amount_usd": DOLLARS,
    }
    entries = _run_audit_job(spark, data_dir, audits.CRM_AUDIT, payload_fields)
    selected = entries.select(
        "table_name", "seqno", "row_pk", "dml_action", *payload_fields, "new_payload"
    )
    return selected.withColumnsRenamed(
        {"table_name": "source_table", "name": "account_name"}
    )


def stream_negative_cost_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU changes flagged for a negative unit cost."""
    payload_fields = {"sku_id": ID, "unit_cost": MONEY, "note": TEXT}
    entries = _run_audit_job(spark, data_dir, audits.COST_GUARD, payload_fields)
    return entries.select("seqno", "sku_id", "unit_cost", "dml_action", "note")


def stream_stock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of new stock movements."""
    payload_fields = {"mov_id": ID, "wh_id": ID, "sku_id": ID, "qty_change": INT}
    entries = _run_audit_job(spark, data_dir, audits.STOCK_AUDIT, payload_fields)
    return entries.select("seqno", *payload_fields, "dml_action", "new_payload")


def stream_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, append-only CRM activity log."""
    log = (
        _run_stream_job(spark, data_dir, "activity_log")
        .table(audits.ACTIVITY_LOG)
        .read()
    )
    leading_columns = ("activity_id", "activity_ts", "activity_date")
    return log.select(*leading_columns, *log.drop(*leading_columns).columns)


def _run_stream_job(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    job = STREAM_JOBS[name]
    warehouse = Warehouse.scratch(spark)
    job.run(Feeds(spark, data_dir).path(job.feed), warehouse)
    return warehouse


def _run_audit_job(
    spark: SparkSession, data_dir: str, task: str, payload_fields: dict[str, str]
) -> DataFrame:
    return audits.read_entries(
        _run_stream_job(spark, data_dir, task), task, **payload_fields
    )
