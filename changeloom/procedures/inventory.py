"""Procedures that write SKUs and stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeloom.operators.joins import lookup
from changeloom.operators.ordered import Ordering, max_before, number_rows
from changeloom.procedures.effects import (
    ProcedureResult,
    build_inserts,
    build_rejects,
    build_updates,
)
from changeloom.procedures.requests import last_non_null
from changeloom.schema import INV_SKU, INV_STOCK_MOVEMENTS
from changeloom.session import materialize
from changeloom.sources.feeds import Tables

DEFAULT_REASON = "via view"


def update_costs(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Set SKU costs in call order, rejecting negative ones, and report the cost after each call."""
    requests = calls.select("call_id", "sku_id", "amount")
    sequenced_calls = Ordering.of(requests, "sku_id", ["call_id"]).annotate(
        requests, granted=max_before("if(amount >= 0, struct(call_id, amount), NULL)")
    )
    outcome_sql = """CASE
        WHEN amount IS NULL THEN 'invalid'
        WHEN amount < 0 THEN 'negative'
        WHEN unit_cost IS NULL THEN 'not_found'
        ELSE 'updated' END"""
    cost_after_sql = """CASE
        WHEN unit_cost IS NULL THEN NULL
        WHEN amount >= 0 THEN amount
        ELSE coalesce(granted.amount, unit_cost) END"""
    skus = tables.current(INV_SKU, wanted=calls)
    report = materialize(
        lookup(
            sequenced_calls, skus.select("sku_id", "unit_cost"), "sku_id"
        ).selectExpr(
            "call_id",
            "sku_id",
            f"{outcome_sql} AS outcome",
            f"{cost_after_sql} AS cost_after",
        )
    )
    valid_calls = report.filter("outcome = 'updated'")
    final_costs = valid_calls.groupBy("sku_id").agg(
        last_non_null("cost_after").alias("final_cost")
    )
    return ProcedureResult(
        report,
        {
            INV_SKU: build_updates(
                skus.join(final_costs, "sku_id"), INV_SKU, unit_cost="final_cost"
            )
        },
        rejects=build_rejects(report.filter("outcome != 'updated'"), "outcome"),
    )


def insert_movements(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Append a stock movement per valid call, assigning sequential IDs in call order."""
    has_required_fields = (
        "wh_id IS NOT NULL AND sku_id IS NOT NULL AND qty_change IS NOT NULL"
    )
    valid_calls = calls.filter(has_required_fields).selectExpr(
        "call_id",
        "wh_id",
        "sku_id",
        "qty_change",
        f"coalesce(notes, '{DEFAULT_REASON}') AS reason",
        "called_at AS mov_date",
    )
    first_id = tables.highest_id(INV_STOCK_MOVEMENTS) + 1
    new_movements = number_rows(valid_calls, ["call_id"], "mov_id", start=first_id)
    return ProcedureResult(
        new_movements.select("call_id", *INV_STOCK_MOVEMENTS.columns),
        {INV_STOCK_MOVEMENTS: build_inserts(new_movements, INV_STOCK_MOVEMENTS)},
        rejects=build_rejects(
            calls.filter(f"NOT ({has_required_fields})"), "'invalid'"
        ),
        allocates=[INV_STOCK_MOVEMENTS],
    )
