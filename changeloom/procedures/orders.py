"""Procedures that write orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.json import with_parsed_json
from changeloom.functions.money import calculate_amount
from changeloom.marts.orders import CLOSED, aggregate_line_totals, with_line_totals
from changeloom.operators.joins import (
    children_of,
    lookup,
    filter_by_batch_keys,
    semi_join_skewed,
    union_all,
)
from changeloom.operators.ordered import Ordering, count_before, max_before, number_rows
from changeloom.procedures.effects import (
    ProcedureResult,
    build_inserts,
    build_rejects,
    build_updates,
)
from changeloom.procedures.requests import (
    ELEMENT_ORDER,
    explode_json_arg,
    last_non_null,
    join_target_rows,
)
from changeloom.schema import ID, INT, MONEY, ORDER_ITEMS, ORDERS, Field
from changeloom.session import materialize
from changeloom.sources.feeds import Tables

ORDERS_ARCHIVE = "audit/orders_archive"
ARCHIVE_REASON = "soft delete"

# Suffixes appended to the notes by the three chained stamping steps, in execution order.
NOTE_STAMPS = (" [C]", " [B]", " [A]")

ORDER_CALLS = ("update_order", "stamp_notes", "append_lines", "delete_order")
# Sentinel that sorts after every real call ID.
MAX_CALL_ID = 2**63 - 1

LINE_FIELDS = (
    Field("ProductId", ID),
    Field("Quantity", INT),
    Field("UnitPrice", MONEY),
)


def refresh_totals(
    tables: Tables, order_ids: DataFrame | None = None, zero_without_lines: bool = True
) -> ProcedureResult:
    """Recompute totals from order lines for `order_ids`, or for all orders if omitted.

    An order without lines gets a total of 0, or is left unchanged if `zero_without_lines` is False.
    """
    orders, lines = tables.current(ORDERS, wanted=order_ids), tables.current(
        ORDER_ITEMS
    )
    if order_ids is not None:
        orders, lines = (
            semi_join_skewed(df, order_ids, "order_id") for df in (orders, lines)
        )
    fallback = "0" if zero_without_lines else "total_amount"
    new_total = F.expr(f"if(line_count > 0, gross_revenue, {fallback}) AS new_total")
    orders_with_totals = with_line_totals(orders, aggregate_line_totals(lines))
    totals = materialize(
        orders_with_totals.select(*orders.columns, "line_count", new_total)
    )
    report = totals.selectExpr(
        "order_id",
        "total_amount AS old_total",
        "line_count",
        "new_total",
        "total_amount != new_total AS changed",
    )
    return ProcedureResult(report, {ORDERS: build_total_updates(totals, "new_total")})


def append_lines(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Insert the lines in each call's JSON array with new IDs, and refresh their orders' totals."""
    orders = tables.current(ORDERS, wanted=calls)
    new_lines, rejected_lines = _build_new_lines(
        tables, calls, orders.selectExpr("order_id", f"{MAX_CALL_ID} AS gone_at")
    )
    affected_ids = new_lines.select("order_id").distinct()
    headers = filter_by_batch_keys(orders, affected_ids, "order_id")
    totals = materialize(
        with_line_totals(
            headers, _recompute_line_totals(tables, new_lines, affected_ids)
        )
    )
    order_totals = totals.selectExpr("order_id", "gross_revenue AS order_total")
    return ProcedureResult(
        lookup(new_lines, order_totals, "order_id").select(
            *ELEMENT_ORDER, *ORDER_ITEMS.columns, "order_total"
        ),
        {
            ORDER_ITEMS: build_inserts(new_lines, ORDER_ITEMS),
            ORDERS: build_total_updates(totals, "gross_revenue"),
        },
        rejects=rejected_lines,
        allocates=[ORDER_ITEMS],
    )


def update_orders(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Update order status, notes and total; a null argument leaves its column unchanged."""
    updates = calls.groupBy("order_id").agg(
        last_non_null("new_status").alias("new_status"),
        last_non_null("notes").alias("new_notes"),
        last_non_null("amount").alias("new_total"),
        F.count("*").alias("call_count"),
    )
    targets = join_target_rows(updates, tables, ORDERS)
    changes = build_updates(
        targets,
        ORDERS,
        status="coalesce(new_status, status)",
        notes="coalesce(new_notes, notes)",
        total_amount="coalesce(new_total, total_amount)",
    )
    unmatched_calls = lookup(
        calls, targets.select("order_id"), "order_id", how="left_anti"
    )
    return ProcedureResult(
        targets.select("order_id", "call_count"),
        {ORDERS: changes},
        rejects=build_rejects(unmatched_calls, "'not_found'"),
    )


def delete_orders(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Archive and delete orders, rejecting duplicate calls and calls for closed orders."""
    first_calls = calls.groupBy("order_id").agg(
        F.min("call_id").alias("archive_id"),
        F.min_by("called_at", "call_id").alias("archived_at"),
    )
    targets = join_target_rows(first_calls, tables, ORDERS)
    orders_to_delete = targets.filter(F.col("status") != CLOSED)

    outcome_sql = f"""CASE
        WHEN status = '{CLOSED}' THEN 'closed'
        WHEN call_id = archive_id THEN 'archived'
        ELSE 'not_found' END"""
    calls_with_orders = lookup(calls.select("call_id", "order_id"), targets, "order_id")
    report = calls_with_orders.selectExpr("*", f"{outcome_sql} AS outcome").selectExpr(
        "call_id",
        "outcome",
        "order_id",
        *(
            f"if(outcome = 'archived', {name}, NULL) AS {name}"
            for name in ORDERS.columns[1:]
        ),
    )
    return ProcedureResult(
        report,
        {ORDERS: build_updates(orders_to_delete, ORDERS, op="D")},
        journals={ORDERS_ARCHIVE: _build_archive_rows(orders_to_delete)},
        rejects=build_rejects(report.filter("outcome != 'archived'"), "outcome"),
    )


def stamp_notes(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Append the `NOTE_STAMPS` suffixes to an order's notes, once per call."""
    counts = calls.groupBy("order_id").agg(F.count("*").alias("call_count"))
    targets = join_target_rows(counts, tables, ORDERS)
    changes = build_updates(
        targets, ORDERS, notes=_stamp_notes_sql("notes", "CAST(call_count AS int)")
    )
    return ProcedureResult(targets.select("order_id", "call_count"), {ORDERS: changes})


def process_order_calls(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Apply mixed `ORDER_CALLS` as if sequentially in call order, and report the affected orders.

    An order's calls apply up to the first delete issued while it is not closed. The result depends
    only on the last status, the last notes plus subsequent stamps, and the last change to the
    total, so no loop is needed. Here an array with no valid lines still refreshes the total.
    """
    is_update, is_stamp, is_append, is_delete = (
        f"proc_name = '{name}'" for name in ORDER_CALLS
    )
    arg_names = ("new_status", "notes", "amount")
    update_args = {name: F.expr(f"if({is_update}, {name}, NULL)") for name in arg_names}
    sequenced_calls = Ordering.of(calls, "order_id", ["call_id"]).annotate(
        calls.withColumns(update_args).select(
            "call_id", "proc_name", "called_at", "order_id", *update_args
        ),
        asked=max_before(
            "if(new_status IS NOT NULL, struct(call_id, new_status), NULL)"
        ),
        stamps_before=count_before(is_stamp),
    )
    orders = join_target_rows(calls.select("order_id").distinct(), tables, ORDERS)
    is_closed = F.expr(f"coalesce(asked.new_status, status) = '{CLOSED}'")
    calls_with_status = lookup(
        sequenced_calls, orders.select("order_id", "status"), "order_id"
    )
    flagged_calls = materialize(calls_with_status.withColumn("is_closed", is_closed))

    first_delete = F.expr(
        f"min(if({is_delete} AND NOT is_closed, call_id, {MAX_CALL_ID})) AS gone_at"
    )
    delete_cutoffs = materialize(
        flagged_calls.filter("status IS NOT NULL").groupBy("order_id").agg(first_delete)
    )
    calls_with_cutoff = lookup(flagged_calls, delete_cutoffs, "order_id")
    append_calls = calls.filter(is_append)
    new_lines, rejected_lines = _build_new_lines(tables, append_calls, delete_cutoffs)
    parsed_appends = with_parsed_json(
        append_calls, "json_arg", "array<variant>", "array"
    ).filter("array IS NOT NULL")

    updates = (
        calls_with_cutoff.filter("call_id <= gone_at")
        .join(
            parsed_appends.selectExpr("call_id", "true AS recounts"), "call_id", "left"
        )
        .groupBy("order_id")
        .agg(
            last_non_null("new_status").alias("new_status"),
            last_non_null("nvl2(notes, struct(notes, stamps_before), NULL)").alias(
                "noted"
            ),
            F.expr(f"count_if({is_stamp}) AS stamps"),
            last_non_null("amount").alias("amount"),
            last_non_null("nvl2(amount, false, recounts)").alias("recounts"),
            F.expr("max(if(call_id = gone_at, call_id, NULL)) AS archive_id"),
            F.expr("max(if(call_id = gone_at, called_at, NULL)) AS archived_at"),
        )
    )
    line_totals = _recompute_line_totals(
        tables, new_lines, append_calls.select("order_id").distinct()
    )
    stamp_count_sql = "CAST(stamps - coalesce(noted.stamps_before, 0) AS int)"
    notes_sql = "coalesce(noted.notes, notes)"
    final_exprs = {
        "op": "nvl2(archive_id, 'D', 'U')",
        "status": "coalesce(new_status, status)",
        "notes": f"if({stamp_count_sql} = 0, {notes_sql}, {_stamp_notes_sql(notes_sql, stamp_count_sql)})",
        "total_amount": "if(recounts, gross_revenue, coalesce(amount, total_amount))",
    }
    orders_with_totals = with_line_totals(orders.join(updates, "order_id"), line_totals)
    final_orders = materialize(
        orders_with_totals.withColumns(
            {name: F.expr(sql) for name, sql in final_exprs.items()}
        )
    )

    reason_sql = f"""CASE
        WHEN gone_at IS NULL OR call_id > gone_at THEN 'not_found'
        WHEN {is_delete} AND is_closed THEN 'closed' END"""
    rejected_calls = build_rejects(
        calls_with_cutoff.filter(f"{is_update} OR {is_delete}"), reason_sql
    ).dropna(subset="reason")
    return ProcedureResult(
        final_orders.selectExpr(*ORDERS.columns, "archive_id AS archived_by"),
        {ORDER_ITEMS: build_inserts(new_lines, ORDER_ITEMS), ORDERS: final_orders},
        journals={ORDERS_ARCHIVE: _build_archive_rows(final_orders.filter("op = 'D'"))},
        rejects=rejected_calls.unionByName(rejected_lines),
        allocates=[ORDER_ITEMS],
    )


def build_total_updates(orders: DataFrame, total_col: str) -> DataFrame:
    """Build updates for orders whose total changed. The stored type is widened to fit any sum."""
    return build_updates(
        orders.filter(f"{total_col} != total_amount"), ORDERS, total_amount=total_col
    )


def _build_new_lines(
    tables: Tables, calls: DataFrame, delete_cutoffs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate the requested lines; return the valid lines with new IDs, and the rejects.

    `delete_cutoffs` has one row per existing order. Its `gone_at` column is the ID of the call that
    deletes the order, or `MAX_CALL_ID` if there is none.
    """
    reason_sql = """CASE
        WHEN element_no IS NULL THEN 'malformed'
        WHEN gone_at IS NULL OR call_id > gone_at THEN 'not_found'
        WHEN product_id IS NULL OR unit_price IS NULL OR quantity IS NULL THEN 'invalid'
        WHEN quantity <= 0 THEN 'bad_quantity' END"""
    requested_lines = explode_json_arg(calls, LINE_FIELDS, keep=["order_id"])
    checked_lines = materialize(
        lookup(requested_lines, delete_cutoffs, "order_id").selectExpr(
            "*", f"{reason_sql} AS fault"
        )
    )
    valid_lines = checked_lines.filter("fault IS NULL")
    priced_lines = valid_lines.withColumn(
        "line_total", calculate_amount("quantity", "unit_price")
    )
    first_id = tables.highest_id(ORDER_ITEMS) + 1
    new_lines = number_rows(
        priced_lines, ELEMENT_ORDER, "order_item_id", start=first_id, stored=True
    )
    return new_lines, build_rejects(checked_lines.filter("fault IS NOT NULL"), "fault")


def _recompute_line_totals(
    tables: Tables, new_lines: DataFrame, order_ids: DataFrame
) -> DataFrame:
    existing_lines = children_of(tables.current(ORDER_ITEMS), order_ids, "order_id")
    return aggregate_line_totals(union_all([existing_lines, new_lines]))


def _stamp_notes_sql(notes_sql: str, count_sql: str) -> str:
    return f"concat(coalesce({notes_sql}, ''), repeat('{''.join(NOTE_STAMPS)}', {count_sql}))"


def _build_archive_rows(orders: DataFrame) -> DataFrame:
    reason = F.lit(ARCHIVE_REASON).alias("archive_reason")
    return orders.select("archive_id", *ORDERS.columns, "archived_at", reason)
