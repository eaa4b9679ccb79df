"""Registry of procedures, keyed by the `proc_name` used in calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.procedures import inventory, orders, products, transitions, upserts
from changeloom.procedures.effects import ProcedureResult, Procedure, execute
from changeloom.runs import Run
from changeloom.storage.incremental import append_new_rows
from changeloom.warehouse import Warehouse

PROCEDURES: dict[str, Procedure] = {
    "refresh_totals": orders.refresh_totals,
    "append_lines": orders.append_lines,
    "update_order": orders.update_orders,
    "delete_order": orders.delete_orders,
    "stamp_notes": orders.stamp_notes,
    "order_calls": orders.process_order_calls,
    "upsert_customers": upserts.upsert_customers,
    "merge_accounts": upserts.merge_accounts,
    "reprice_category": products.reprice,
    "update_price": products.update_prices,
    "patch_products": products.patch_products,
    "product_calls": products.process_product_calls,
    "close_run": transitions.close_runs,
    "update_stage": transitions.update_stages,
    "update_cost": inventory.update_costs,
    "insert_movement": inventory.insert_movements,
}
# Procedures that process several `proc_name` values together, in overall call order.
PROCEDURE_GROUPS = {
    "order_calls": orders.ORDER_CALLS,
    "product_calls": products.PRODUCT_CALLS,
}

TAKEN_CALLS = "state/taken_calls"
CALLS_JOB = "calls"


def filter_procedure_calls(name: str, calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("proc_name").isin(*PROCEDURE_GROUPS.get(name, [name])))


def apply_calls(
    name: str, warehouse: Warehouse, calls: DataFrame, run: Run
) -> ProcedureResult:
    """Execute a procedure's calls not yet claimed by any run. Several procedures may share a run.

    Each batch is persisted before execution. If the previous batch was interrupted, it is completed
    first, so every call is applied exactly once regardless of when the next run starts.
    """
    call_log = warehouse.table(TAKEN_CALLS, "call_id")
    step = run.step(name)

    def process_batch(procedure: str, batch: Run) -> ProcedureResult:
        result = execute(
            PROCEDURES[procedure], warehouse, call_log.written_by(batch.label), batch
        )
        warehouse.mark_finished(CALLS_JOB, batch)
        return result

    last_label = call_log.last_label()
    if last_label not in (None, step.label) and not warehouse.has_finished(
        CALLS_JOB, last_label
    ):
        process_batch(last_label.rpartition("-")[2], Run(run.at, last_label))
    append_new_rows(call_log, filter_procedure_calls(name, calls), step)
    return process_batch(name, step)
