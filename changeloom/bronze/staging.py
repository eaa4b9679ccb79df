"""Staging views that deduplicate replicas containing multiple rows per key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeloom import schema
from changeloom.functions.money import line_total, net_pay
from changeloom.operators.joins import lookup
from changeloom.operators.latest import IS_WRITE, get_latest_per_key

# Per-table overrides for `effective_ts`. The default is commit time, falling back to load time.
EFFECTIVE_TIME = {
    schema.CUSTOMERS: "coalesce(commit_ts, created_at)",
    schema.CRM_ACCOUNTS: "coalesce(commit_ts, created_at)",
    schema.ORDER_ITEMS: "loaded_at",
    schema.ERP_PAYROLL_RUNS: "loaded_at",
    schema.ERP_PAYROLL_LINES: "loaded_at",
    schema.INV_WAREHOUSES: "loaded_at",
    schema.INV_STOCK_MOVEMENTS: "loaded_at",
}


def stage(rows: DataFrame, table: schema.SourceTable) -> DataFrame:
    """Drop deletes, keep the latest row per key by `effective_ts`, and fill computed columns.

    Deletes are dropped before deduplication, so a deleted key keeps its latest non-delete row.
    """
    effective_ts_expr = EFFECTIVE_TIME.get(table, "coalesce(commit_ts, loaded_at)")
    upserts_df = rows.filter(IS_WRITE).selectExpr(
        "*", f"{effective_ts_expr} AS effective_ts"
    )
    staged_df = get_latest_per_key(
        upserts_df, [table.key], ["effective_ts", "loaded_at", "seqno"]
    )
    if table is schema.ORDER_ITEMS:
        return staged_df.withColumn("line_total", line_total())
    if table is schema.ERP_PAYROLL_LINES:
        return staged_df.withColumn("net_pay", net_pay())
    return staged_df


def stage_payroll_lines(lines_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Stage payroll lines and join the month and status from each payroll run's last loaded row."""
    latest_runs_df = get_latest_per_key(runs_df, ["run_id"], ["loaded_at", "seqno"])
    run_lookup_df = latest_runs_df.selectExpr(
        "run_id", "run_month", "status AS run_status"
    )
    return lookup(stage(lines_df, schema.ERP_PAYROLL_LINES), run_lookup_df, "run_id")
