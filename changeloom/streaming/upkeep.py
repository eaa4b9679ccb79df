"""Incremental maintenance of replicas, order totals, payroll status and stock from change streams.

Aggregates are updated with per-batch deltas, so the cost of a batch does not depend on how many
rows an order or SKU already has. Each handler reads its state as of the start of the batch, so a
batch replayed after a failure between two writes produces the same rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom import schema
from changeloom.bronze.loading import merge_in_dependency_order, route_changes
from changeloom.bronze.replica import Replica
from changeloom.functions.money import WIDE_MONEY
from changeloom.marts.inventory import STOCK_MEASURES, compute_stock_deltas
from changeloom.marts.orders import compute_line_deltas
from changeloom.operators.joins import semi_join_skewed, union_all
from changeloom.operators.latest import IS_WRITE
from changeloom.runs import Run
from changeloom.session import run_concurrently, materialize
from changeloom.sources.envelopes import parse_changes
from changeloom.storage.incremental import accumulate, append_new_rows
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse

ORDER_TOTALS = "gold/live_order_totals"
ORDER_EVENTS = "audit/order_events"
PAYROLL_RUNS = "gold/live_payroll_runs"
STOCK_POSITIONS = "gold/live_stock_positions"

LINES_CHANGED = "LINE_ITEMS_CHANGED"


def apply_changes(
    table: schema.SourceTable, warehouse: Warehouse, changes: DataFrame, run: Run
) -> None:
    """Merge a batch from a typed feed into its replica."""
    warehouse.replica(table).merge(changes, run)


def apply_envelopes(warehouse: Warehouse, envelopes: DataFrame, run: Run) -> None:
    """Merge a batch of envelopes into their seven replicas, and quarantine the invalid ones."""
    changes = route_changes(envelopes, warehouse, schema.ENVELOPED_TABLES, run)
    merge_in_dependency_order(changes, warehouse, run)


def recalculate_totals(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    """Apply line item deltas to order totals, and queue events for updated `touched` orders.

    Lines seen only in the full load count towards the total but do not set `touched`.
    """
    lines_table = warehouse.table("state/order_totals/lines", "order_item_id")
    links = warehouse.table("state/order_totals/links", "order_item_id", "order_id")
    lines = Replica(schema.ORDER_ITEMS, lines_table)
    totals = warehouse.table(ORDER_TOTALS, "order_id")
    jobs = [
        partial(lines.merge, changes, run),
        partial(_get_affected_orders, links, changes, run),
    ]
    _, affected_orders = run_concurrently(warehouse.spark, jobs)

    line_deltas = compute_line_deltas(
        lines.signed_changes(totals.last_label(), run.label)
    )
    amounts = line_deltas.selectExpr(
        "order_id", "gross_revenue AS line_sum", "false AS touched"
    )
    deltas = amounts.unionByName(
        affected_orders.selectExpr("order_id", "0 AS line_sum", "true AS touched")
    )
    accumulate(totals, deltas, {"line_sum": F.sum, "touched": F.max}, run.label)

    queue_line_events(warehouse, totals.written_by(run.label).filter("touched"), run)


def queue_line_events(warehouse: Warehouse, orders: DataFrame, run: Run) -> None:
    """Queue an unprocessed line-change event for each order. `orders` must be deduplicated."""
    events = orders.select(
        F.md5(F.concat_ws("/", F.lit(run.label), "order_id")).alias("event_id"),
        "order_id",
        F.lit(LINES_CHANGED).alias("event_type"),
        F.to_json(F.struct("order_id")).alias("payload"),
        run.time.alias("created_at"),
        F.lit(False).alias("processed"),
    )
    warehouse.table(ORDER_EVENTS).append(events, run.label)


def orders_with_live_totals(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return the recalculated total for `touched` orders and the source total for the rest."""
    return orders.join(
        warehouse.table(ORDER_TOTALS).read(), "order_id", "left"
    ).selectExpr(
        "order_id",
        "touched IS TRUE AS touched",
        f"CAST(if(touched, line_sum, total_amount) AS {WIDE_MONEY}) AS total_amount",
    )


def track_payroll_runs(warehouse: Warehouse, envelopes: DataFrame, run: Run) -> None:
    """Update the latest header and the line change count for each payroll run."""
    log = warehouse.table("state/payroll_adjusted/line_changes", "seqno")
    line_changes = parse_changes(envelopes, schema.ERP_PAYROLL_LINES).filter(
        "op IS NOT NULL"
    )
    append_new_rows(log, line_changes.select("seqno", "run_id").distinct(), run)

    count_deltas = log.written_by(run.label).selectExpr("run_id", "1L AS line_changes")
    headers = parse_changes(envelopes, schema.ERP_PAYROLL_RUNS).selectExpr(
        "run_id",
        "0L AS line_changes",
        "struct(commit_ts, seqno, op, run_month, status) AS header",
    )
    runs = warehouse.table(PAYROLL_RUNS, "run_id")
    measures = {"line_changes": F.sum, "header": F.max}
    accumulate(runs, union_all([headers, count_deltas]), measures, run.label)


def payroll_runs(warehouse: Warehouse) -> DataFrame:
    """Return the current payroll runs, with status 'Adjusted' if their lines have changed."""
    runs = (
        warehouse.table(PAYROLL_RUNS)
        .read()
        .select("run_id", "line_changes", "header.*")
    )
    return runs.filter(f"seqno IS NOT NULL AND {IS_WRITE}").selectExpr(
        "run_id",
        "run_month",
        "line_changes",
        "if(line_changes > 0, 'Adjusted', status) AS status",
    )


def track_stock(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    """Apply new movements to the stock positions, and retract superseded and deleted ones."""
    movements_table = warehouse.table("state/inventory_position/movements", "mov_id")
    movements = Replica(schema.INV_STOCK_MOVEMENTS, movements_table)
    movements.merge(changes, run)

    positions = warehouse.table(STOCK_POSITIONS, "wh_id", "sku_id")
    deltas = compute_stock_deltas(
        movements.signed_changes(positions.last_label(), run.label)
    )
    accumulate(
        positions, deltas, STOCK_MEASURES, run.label, delete_when="movement_count = 0"
    )


def _get_affected_orders(links: Table, changes: DataFrame, run: Run) -> DataFrame:
    """Record a batch in `links` and return the affected order IDs, possibly with duplicates.

    A CDC change affects the order it references. It also marks its line as active, which affects
    the orders linked to that line in the full load, regardless of which record arrives first.
    """
    line_key = "order_item_id"
    link_exprs = (
        line_key,
        "if(op IS NULL, order_id, NULL) AS order_id",
        "op IS NOT NULL AS is_active",
    )
    links.append(changes.selectExpr(*link_exprs).distinct(), run.label)
    known_links = links.written_by(run.label)
    previous_links = links.before(
        run.label, among=known_links.select(line_key).distinct()
    )
    if previous_links is not None:
        known_links = materialize(known_links.unionByName(previous_links))
    affected_links = semi_join_skewed(
        known_links.filter("NOT is_active"), known_links.filter("is_active"), line_key
    )
    return union_all([changes.filter("op IS NOT NULL"), affected_links]).select(
        "order_id"
    )
