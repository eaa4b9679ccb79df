"""Append-only audits, where each entry depends on a single change record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom import schema
from changeloom.audit import get_audit_table, log_changes
from changeloom.functions.json import json_object
from changeloom.operators.latest import IS_WRITE
from changeloom.runs import Run
from changeloom.sources.envelopes import parse_changes
from changeloom.storage.incremental import find_new_rows
from changeloom.warehouse import Warehouse

EMPLOYEE_AUDIT = "employee_audit"
CRM_AUDIT = "crm_audit"
COST_GUARD = "negative_cost_guard"
STOCK_AUDIT = "stock_audit"

ACTIVITY_LOG = "audit/crm_activities"

DML_ACTION_SQL = "if(op = 'U', 'UPDATE', 'INSERT')"
NEGATIVE_COST_NOTE = "negative cost detected"


def image(columns: Sequence[str], struct_name: str = "") -> Column:
    """Build a JSON row image with upper-case keys, reading from `struct_name` if given."""
    return json_object(
        {
            name.upper(): f"{struct_name}.{name}" if struct_name else name
            for name in columns
        }
    )


def audit_employees(warehouse: Warehouse, envelopes: DataFrame, run: Run) -> None:
    """Log every employee insert and update."""
    changes = parse_changes(envelopes, schema.ERP_EMPLOYEES)
    entries = _build_audit_entries(
        changes, schema.ERP_EMPLOYEES, ["emp_code", "salary", "dept_id"]
    )
    log_changes(warehouse, EMPLOYEE_AUDIT, entries, run)


def audit_crm(warehouse: Warehouse, envelopes: DataFrame, run: Run) -> None:
    """Log every insert and update of accounts (keyed by account code) and opportunities."""
    accounts = _build_audit_entries(
        parse_changes(envelopes, schema.CRM_ACCOUNTS),
        schema.CRM_ACCOUNTS,
        ["account_code", "name", "region"],
        row_pk="account_code",
    )
    opportunities = _build_audit_entries(
        parse_changes(envelopes, schema.CRM_OPPORTUNITIES),
        schema.CRM_OPPORTUNITIES,
        ["opp_id", "stage", "amount_usd"],
    )
    log_changes(warehouse, CRM_AUDIT, accounts.unionByName(opportunities), run)


def flag_negative_costs(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    """Log every SKU change with a negative unit cost that the source's validation missed."""
    violations = changes.filter("unit_cost < 0").withColumn(
        "note", F.lit(NEGATIVE_COST_NOTE)
    )
    columns = ["sku_id", "unit_cost", "note"]
    entries = _build_audit_entries(
        violations, schema.INV_SKU, columns, action="'CONSTRAINT_VIOLATION'"
    )
    log_changes(warehouse, COST_GUARD, entries, run)


def audit_movements(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    """Log new stock movements. The feed is treated as append-only, so other changes are ignored."""
    inserts = changes.filter("op IS NULL OR op = 'I'")
    columns = ["mov_id", "wh_id", "sku_id", "qty_change"]
    log_changes(
        warehouse,
        STOCK_AUDIT,
        _build_audit_entries(inserts, schema.INV_STOCK_MOVEMENTS, columns),
        run,
    )


def log_activities(warehouse: Warehouse, activities: DataFrame, run: Run) -> None:
    """Deduplicate CRM activities and append them to a log partitioned by activity date.

    Duplicates share a date, so the duplicate check prunes partitions outside the batch's range.
    """
    log = warehouse.table(ACTIVITY_LOG, "activity_id", partition_by=["activity_date"])
    dated_activities = activities.withColumn(
        "activity_date", F.col("activity_ts").cast("date")
    )
    partition_filter = F.lit(True)
    if log.exists():
        min_date, max_date = dated_activities.agg(
            F.min("activity_date"), F.max("activity_date")
        ).first()
        partition_filter = F.col("activity_date").between(min_date, max_date)
    new_activities = find_new_rows(
        log, dated_activities.distinct(), run, scope=partition_filter
    )
    log.append(new_activities.hint("rebalance", "activity_date"), run.label)


def read_entries(warehouse: Warehouse, task: str, **payload_fields: str) -> DataFrame:
    """Read a task's audit entries, extracting `payload_fields` (name to SQL type) as columns."""
    payload_schema = ", ".join(
        f"{name.upper()} {data_type}" for name, data_type in payload_fields.items()
    )
    entries = get_audit_table(warehouse).read().filter(F.col("task_name") == task)
    return entries.withColumn(
        "_image", F.from_json("new_payload", payload_schema)
    ).selectExpr(
        *entries.columns,
        *(f"_image.{name.upper()} AS {name}" for name in payload_fields),
    )


def _build_audit_entries(
    changes: DataFrame,
    table: schema.SourceTable,
    columns: Sequence[str],
    row_pk: str | None = None,
    action: str = DML_ACTION_SQL,
) -> DataFrame:
    upserts = changes.filter(IS_WRITE).withColumn("new_payload", image(columns))
    return upserts.selectExpr(
        f"'{table.name}' AS table_name",
        "seqno",
        f"CAST({row_pk or table.key} AS string) AS row_pk",
        f"{action} AS dml_action",
        "new_payload",
    )
