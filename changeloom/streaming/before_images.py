"""Audits that compare each change with its before image and are corrected when data arrives late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.history.change_log import WAS_ABSENT
from changeloom.operators.joins import lookup
from changeloom.operators.latest import CHANGE_ORDER, IS_WRITE, POSITION, last_changes
from changeloom.operators.ordered import Ordering, lag_row
from changeloom.runs import Run
from changeloom.schema import ORDERS, PRODUCTS
from changeloom.session import materialize
from changeloom.storage.table import Table
from changeloom.streaming.audits import image
from changeloom.warehouse import Warehouse

ORDER_AUDIT = "audit/order_changes"
PRICE_HISTORY = "audit/price_changes"


def resequence_changes(
    log: Table, batch: DataFrame, columns: Sequence[str], run: Run
) -> DataFrame:
    """Append a batch to the change log and return the changes that need a new before image.

    Returns the new changes and any logged change that now directly follows one, each with its
    predecessor in the `prior` struct. The first of `columns` must be the primary key.
    """
    key = columns[0]
    new_changes = batch.select(*CHANGE_ORDER, "op", *columns).distinct()
    adjacent_changes = _get_adjacent_logged_changes(log, batch, key, run)
    if adjacent_changes is not None:
        new_changes = new_changes.join(adjacent_changes, "seqno", "left_anti")
    log.append(new_changes, run.label)

    changes = log.written_by(run.label).selectExpr("*", "true AS is_new")
    if adjacent_changes is not None:
        changes = changes.unionByName(
            adjacent_changes.selectExpr("*", "false AS is_new")
        )
    ordering = Ordering.of(changes, key, CHANGE_ORDER)
    with_prior = ordering.annotate(changes, prior=lag_row("op", "is_new", *columns))
    return with_prior.filter("is_new OR prior.is_new")


def audit_orders(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    """Upsert an audit row with before and after images for every order insert and update."""
    log = warehouse.table("state/orders_audit/changes", ORDERS.key, "seqno")
    before_image = F.when(F.expr("prior IS NOT NULL"), image(ORDERS.columns, "prior"))
    entries = (
        resequence_changes(log, changes, ORDERS.columns, run)
        .filter(IS_WRITE)
        .withColumn("prior", F.expr(f"if({WAS_ABSENT}, NULL, prior)"))
        .withColumn("old_payload", before_image)
        .withColumn("new_payload", image(ORDERS.columns))
        .selectExpr(
            "seqno",
            "order_id",
            "if(prior IS NULL, 'INSERT', 'UPDATE') AS dml_action",
            "prior.status AS old_status",
            "status AS new_status",
            "prior.total_amount AS old_total",
            "total_amount AS new_total",
            "old_payload",
            "new_payload",
        )
    )
    warehouse.table(ORDER_AUDIT, "seqno").merge(entries, run.label)


def record_prices(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    """Upsert a row per list price change, and delete rows invalidated by late-arriving changes."""
    log = warehouse.table("state/price_history/changes", PRODUCTS.key, "seqno")
    is_price_change = (
        f"{IS_WRITE} AND NOT {WAS_ABSENT} AND list_price != prior.list_price"
    )
    entries = (
        resequence_changes(log, changes, [PRODUCTS.key, "list_price"], run)
        .filter(f"({is_price_change}) OR NOT is_new")
        .selectExpr(
            "seqno",
            "product_id",
            f"if({is_price_change}, prior.list_price, NULL) AS old_price",
            "list_price AS new_price",
            "commit_ts AS changed_at",
        )
    )
    history = warehouse.table(PRICE_HISTORY, "seqno")
    history.merge(entries, run.label, delete_when="old_price IS NULL")


def _get_adjacent_logged_changes(
    log: Table, batch: DataFrame, key: str, run: Run
) -> DataFrame | None:
    """Per key, return logged changes at or after its earliest batch change, plus the preceding one.

    When changes arrive in order, this is a single row per key, regardless of the log's size.
    """
    logged = log.candidates(run.label, batch)
    if logged is None:
        return None
    start_positions = batch.groupBy(key).agg(F.expr(f"min({POSITION}) AS start"))
    with_start = lookup(logged, start_positions, key, how="inner")
    with_slot = with_start.selectExpr(
        *logged.columns, f"if({POSITION} >= start, seqno, NULL) AS slot"
    )
    return materialize(last_changes(with_slot, key, "slot").drop("slot"))
