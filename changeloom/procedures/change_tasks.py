"""Tasks that process a replica's net changes, whether made by a merge or a procedure."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.audit import get_audit_table, add_audit_columns
from changeloom.marts.gold import refresh_line_totals
from changeloom.procedures.effects import build_updates
from changeloom.procedures.orders import build_total_updates
from changeloom.runs import Run
from changeloom.schema import (
    ERP_PAYROLL_LINES,
    ERP_PAYROLL_RUNS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SourceTable,
)
from changeloom.session import run_concurrently
from changeloom.streaming.audits import image
from changeloom.streaming.upkeep import queue_line_events
from changeloom.warehouse import Warehouse

ORDER_AUDIT_TASK = "replica_orders_audit"
LIST_PRICE_HISTORY = "audit/list_price_history"


@dataclass(frozen=True)
class ChangeTask:
    """Calls `react` with the `old` and `new` images of rows changed since the task last ran.

    The first run only checkpoints the replica's position. Later runs persist the changes under the
    replica's latest label before processing them, so an interruption causes no loss or duplicates.
    """

    name: str
    source: SourceTable
    react: Callable[[Warehouse, DataFrame, Run], None]

    def run(self, warehouse: Warehouse, run: Run) -> None:
        checkpoint = warehouse.table(f"state/tasks/{self.name}")
        replica = warehouse.replica(self.source)
        start_label = checkpoint.last_label()
        end_label = replica.table.last_label()

        def process_batch(label: str) -> None:
            if start_label and not warehouse.has_finished(self.name, label):
                self.react(
                    warehouse,
                    checkpoint.written_by(label),
                    Run(run.at, f"{self.name}-{label}"),
                )
            warehouse.mark_finished(self.name, Run(run.at, label))

        if start_label:
            process_batch(start_label)
        if end_label != start_label:
            checkpoint.replace(
                replica.changed_images(start_label or end_label, end_label), end_label
            )
            process_batch(end_label)


def run_tasks(tasks: Sequence[ChangeTask], warehouse: Warehouse, run: Run) -> None:
    """Run tasks concurrently. They must write to different tables."""
    run_concurrently(
        warehouse.spark, (partial(task.run, warehouse, run) for task in tasks)
    )


def _audit_orders(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    entries = changes.filter("new IS NOT NULL").select(
        F.lit(ORDERS.name).alias("table_name"),
        F.lit(None).cast("long").alias("seqno"),
        F.col("order_id").cast("string").alias("row_pk"),
        F.expr("if(old IS NULL, 'INSERT', 'UPDATE') AS dml_action"),
        image(ORDERS.columns, "new").alias("new_payload"),
        F.when(F.col("old").isNotNull(), image(ORDERS.columns, "old")).alias(
            "old_payload"
        ),
    )
    get_audit_table(warehouse).append(
        add_audit_columns(entries, ORDER_AUDIT_TASK, run), run.label
    )


def _record_prices(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    price_changes = changes.filter("old.list_price != new.list_price").selectExpr(
        "product_id", "old.list_price AS old_price", "new.list_price AS new_price"
    )
    warehouse.table(LIST_PRICE_HISTORY).append(
        price_changes.withColumn("changed_at", run.time), run.label
    )


def _recalculate_totals(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    affected_ids = _get_affected_parent_keys(changes, "order_id")
    queue_line_events(warehouse, affected_ids, run)
    line_totals = refresh_line_totals(warehouse).read(among=affected_ids)
    orders = warehouse.current(ORDERS, wanted=affected_ids).join(
        line_totals, "order_id"
    )
    warehouse.replica(ORDERS).write(build_total_updates(orders, "gross_revenue"), run)


def _mark_adjusted(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    payroll_runs = warehouse.replica(ERP_PAYROLL_RUNS)
    affected_runs = payroll_runs.current(
        among=_get_affected_parent_keys(changes, "run_id")
    )
    payroll_runs.write(
        build_updates(affected_runs, ERP_PAYROLL_RUNS, status="'Adjusted'"), run
    )


def _get_affected_parent_keys(changes: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null parent keys from the old and new images of changed lines."""
    return (
        changes.selectExpr(f"explode(array(old.{key}, new.{key})) AS {key}")
        .dropna()
        .distinct()
    )


WRITE_BACK_TASKS = (
    ChangeTask("recalculate_totals", ORDER_ITEMS, _recalculate_totals),
    ChangeTask("mark_adjusted", ERP_PAYROLL_LINES, _mark_adjusted),
)
AUDIT_TASKS = (
    ChangeTask(ORDER_AUDIT_TASK, ORDERS, _audit_orders),
    ChangeTask("list_price_history", PRODUCTS, _record_prices),
)
