"""Audit logging: a shared table for row changes and job failures, plus field-level audit tables."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.history.change_log import build_field_audit
from changeloom.runs import Run
from changeloom.schema import SourceTable
from changeloom.session import create_literal_df
from changeloom.storage.incremental import find_new_rows
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse

# Sentinel `table_name` and `dml_action` values that identify failures in the audit table.
ERROR_TABLE, ERROR_ACTION = "_ERROR_", "CATCH"

ENTRY_SCHEMA = "table_name string, seqno bigint, row_pk string, dml_action string, new_payload string"


def get_audit_table(warehouse: Warehouse) -> Table:
    """Return the shared audit table, partitioned by task name."""
    keys = ("seqno", "table_name", "task_name")
    return warehouse.table("audit/log", *keys, partition_by=["task_name"])


def log_changes(
    warehouse: Warehouse, task_name: str, entries_df: DataFrame, run: Run
) -> None:
    """Append the entries this task has not logged yet. Entries must match ENTRY_SCHEMA."""
    audit_table = get_audit_table(warehouse)
    audit_df = add_audit_columns(entries_df.distinct(), task_name, run)
    audit_table.append(
        find_new_rows(
            audit_table, audit_df, run, scope=F.col("task_name") == task_name
        ),
        run.label,
    )


def log_field_changes(
    warehouse: Warehouse, changes_df: DataFrame, table: SourceTable, run: Run
) -> Table:
    """Append new field changes from a full change log, and return the field-level audit table."""
    table_name = f"audit/{table.name.lower()}_fields"
    keys = ("seqno", "field_name")
    audit_table = warehouse.table(
        table_name, *keys, nulls_match=True, partition_by=["audit_date"]
    )
    new_entries_df = find_new_rows(
        audit_table, build_field_audit(changes_df, table), run
    )
    audit_table.append(new_entries_df.hint("rebalance", "audit_date"), run.label)
    return audit_table


@contextmanager
def failures_logged(warehouse: Warehouse, step: str, run: Run) -> Iterator[None]:
    """Log any exception from the enclosed step to the audit table, then re-raise it."""
    try:
        yield
    except Exception as error:
        entry = {
            "table_name": ERROR_TABLE,
            "row_pk": run.label,
            "dml_action": ERROR_ACTION,
            "new_payload": json.dumps(
                {"error": type(error).__name__, "message": str(error)}
            ),
        }
        try:
            error_df = create_literal_df(warehouse.spark, [entry], ENTRY_SCHEMA)
            get_audit_table(warehouse).append(add_audit_columns(error_df, step, run))
        except Exception as logging_error:
            error.add_note(
                f"It could not be written to the audit table: {logging_error}"
            )
        raise


def add_audit_columns(entries_df: DataFrame, task_name: str, run: Run) -> DataFrame:
    return entries_df.withColumns(
        {"logged_at": run.time, "task_name": F.lit(task_name)}
    )
