"""Procedures that upsert rows from JSON arrays by business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changeloom.operators.joins import lookup
from changeloom.operators.latest import get_latest_per_key
from changeloom.operators.ordered import number_rows
from changeloom.procedures.effects import (
    ProcedureResult,
    build_inserts,
    build_rejects,
    build_updates,
)
from changeloom.procedures.requests import ELEMENT_ORDER, explode_json_arg
from changeloom.schema import CRM_ACCOUNTS, CUSTOMERS, TEXT, Field, SourceTable
from changeloom.session import materialize
from changeloom.sources.feeds import Tables

DEFAULT_COUNTRY = "US"

CUSTOMER_FIELDS = (
    Field("CustomerCode", TEXT),
    Field("FullName", TEXT),
    Field("Email", TEXT, optional=True),
    Field("Country", TEXT, optional=True),
)
ACCOUNT_FIELDS = (
    Field("AccountCode", TEXT),
    Field("Name", TEXT),
    Field("Region", TEXT),
)


def upsert_customers(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Upsert customers by code. The default country applies only on insert."""
    country_sql = f"coalesce(country, '{DEFAULT_COUNTRY}')"
    return upsert_by_code(
        tables, calls, CUSTOMERS, CUSTOMER_FIELDS, country=country_sql
    )


def merge_accounts(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Upsert CRM accounts by code."""
    return upsert_by_code(tables, calls, CRM_ACCOUNTS, ACCOUNT_FIELDS)


def upsert_by_code(
    tables: Tables,
    calls: DataFrame,
    table: SourceTable,
    fields: Sequence[Field],
    **on_insert: str,
) -> ProcedureResult:
    """Upsert the latest valid element per code, updating all matching rows or inserting a new one.

    New ids are assigned in element order, starting above the highest id the table has ever used.
    The report contains the `merge_action` for each affected id.
    """
    elements = materialize(explode_json_arg(calls, fields, keep=["called_at"]))
    is_valid = " AND ".join(
        f"{field.name} IS NOT NULL" for field in fields if not field.optional
    )
    latest_elements = get_latest_per_key(
        elements.filter(is_valid), [table.code], ELEMENT_ORDER
    )

    update_columns = (field.name for field in fields if field.name != table.code)
    existing = tables.current(table).drop(*update_columns)
    matched = lookup(existing, latest_elements, table.code, how="inner")
    unmatched = latest_elements.join(
        existing.select(table.code).distinct(), table.code, "left_anti"
    )
    new_rows = number_rows(
        unmatched, ELEMENT_ORDER, table.key, start=tables.highest_id(table) + 1
    )

    inserts = build_inserts(new_rows, table, created_at="called_at", **on_insert)
    changes = materialize(build_updates(matched, table).unionByName(inserts))
    reject_reason_sql = "if(element_no IS NULL, 'malformed', 'invalid')"
    return ProcedureResult(
        changes.selectExpr(
            table.key, "if(op = 'I', 'INSERT', 'UPDATE') AS merge_action"
        ),
        {table: changes},
        rejects=build_rejects(elements.filter(f"NOT ({is_valid})"), reject_reason_sql),
        allocates=[table],
    )
