"""Build and refresh the warehouse's gold tables.

Dimensions are fully rebuilt. Facts and summaries incrementally process the bronze changes written
since their own last run, so the next run catches up on a missed one and reruns are idempotent.
Each function returns the table it maintains.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom import schema
from changeloom.functions.time import year_month
from changeloom.marts.crm import WIDE_DOLLARS, enrich_opportunities
from changeloom.marts.inventory import (
    STOCK_MEASURES,
    enrich_movements,
    compute_stock_deltas,
    stock_position,
)
from changeloom.marts.orders import (
    LINE_MEASURES,
    build_customer_dimension,
    enrich_lines,
    first_orders,
    compute_line_deltas,
    build_order_fact,
    build_product_dimension,
    with_line_totals,
)
from changeloom.marts.payroll import enrich_payroll_lines, payroll_summary
from changeloom.operators.joins import (
    children_of,
    filter_by_batch_keys,
    semi_join_skewed,
    union_all,
)
from changeloom.operators.latest import IS_WRITE
from changeloom.runs import Run
from changeloom.session import run_concurrently, materialize
from changeloom.storage.incremental import (
    find_new_rows,
    accumulate,
    merge_changed,
    refresh_groups,
    signed_changes,
)
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse

OPPORTUNITY_MEASURES = ("opp_count", "total_amount_usd")
# run_month is free text, so partition by its hash bucket instead of the raw value.
MONTH_SLOTS = 32


def rebuild_customer_dimension(warehouse: Warehouse, run: Run) -> Table:
    """Overwrite `dim_customers` with the open customer versions."""
    table = warehouse.table("gold/dim_customers")
    versions = warehouse.history(schema.CUSTOMERS).open_versions()
    table.replace(build_customer_dimension(versions), run.label)
    return table


def rebuild_product_dimension(warehouse: Warehouse, run: Run) -> Table:
    """Overwrite `dim_products` with the open product versions and their categories."""
    table = warehouse.table("gold/dim_products")
    versions = warehouse.history(schema.PRODUCTS).open_versions()
    table.replace(
        build_product_dimension(versions, warehouse.current(schema.CATEGORIES)),
        run.label,
    )
    return table


def refresh_line_totals(warehouse: Warehouse) -> Table:
    """Apply line deltas to the per-order totals, so facts avoid a full scan of order lines."""
    totals = warehouse.table("silver/order_line_totals", "order_id")
    lines = warehouse.replica(schema.ORDER_ITEMS)
    until = lines.table.last_label()
    deltas = compute_line_deltas(lines.signed_changes(totals.last_label(), until))
    accumulate(totals, deltas, dict.fromkeys(LINE_MEASURES, F.sum), until)
    return totals


def refresh_first_orders(warehouse: Warehouse) -> Table:
    """Maintain each customer's first order, so `is_repeat_customer` needs no full scan of orders.

    New versions are compared only with the stored first order. A customer's orders are rescanned
    only if that first order's customer or date has changed.
    """
    first_orders_table = warehouse.table("silver/first_orders", "customer_id")
    history = warehouse.history(schema.ORDERS)
    since = first_orders_table.last_label()
    until = history.table.last_label()
    if since is None:
        first_orders_table.merge(first_orders(history.open_versions()), until)
    elif since != until:
        versions = history.table.written_after(since, until)
        open_versions = versions.filter("is_open")
        customer_ids = versions.select("customer_id").distinct()
        existing = first_orders_table.read(among=customer_ids).selectExpr(
            "customer_id",
            "first_order_id AS order_id",
            "first_order_date AS order_date",
        )
        updated = filter_by_batch_keys(existing, open_versions, "order_id")
        invalidated = materialize(
            updated.join(open_versions, existing.columns, "left_anti")
        )
        candidates = [
            open_versions,
            existing.dropna().join(invalidated, "order_id", "left_anti"),
        ]
        if not invalidated.isEmpty():
            candidates.append(
                children_of(history.open_versions(), invalidated, "customer_id")
            )
        recomputed = first_orders(
            union_all(df.select(*existing.columns) for df in candidates)
        )
        first_orders_table.merge(
            customer_ids.join(recomputed, "customer_id", "left"), until
        )
    return first_orders_table


def refresh_order_fact(warehouse: Warehouse, run: Run, restate: bool = False) -> Table:
    """Upsert non-deleted orders with a new version or changed line totals into `fct_orders`.

    Other rows are left unchanged. With `restate`, changes to customers, repeat-customer flags and
    the lines of deleted orders are also applied, so the fact always matches a full rebuild.
    """
    fact = warehouse.table("gold/fct_orders", "order_id")
    refresh_tasks = [
        partial(refresh_line_totals, warehouse),
        partial(refresh_first_orders, warehouse),
    ]
    totals, first_orders_table = run_concurrently(warehouse.spark, refresh_tasks)
    orders, customers = map(warehouse.history, (schema.ORDERS, schema.CUSTOMERS))

    def build_fact_rows(versions: DataFrame, order_ids: DataFrame | None) -> DataFrame:
        customer_ids = (
            None if order_ids is None else versions.select("customer_id").distinct()
        )
        lookups = (
            first_orders_table.read(customer_ids),
            customers.open_versions(customer_ids),
            totals.read(order_ids),
        )
        return build_order_fact(versions, *lookups)

    if not fact.exists():
        merge_changed(fact, build_fact_rows(orders.open_versions(), None), run)
    elif restate:
        stale_ids = _get_orders_to_restate(warehouse, fact, totals, first_orders_table)
        merge_changed(
            fact, build_fact_rows(orders.open_versions(stale_ids), stale_ids), run
        )
    elif not fact.has(run.label):
        pending_versions = _get_versions_to_refresh(warehouse, fact, totals)
        updates = build_fact_rows(pending_versions, pending_versions.select("order_id"))
        fact.merge(updates.withColumn("updated_at", run.time), run.label)
    return fact


def refresh_order_totals_fact(warehouse: Warehouse, run: Run) -> Table:
    """Upsert `fct_order_totals` from current order headers rather than order history.

    A deleted order keeps its last row.
    """
    fact = warehouse.table("gold/fct_order_totals", "order_id")
    headers = warehouse.replica(schema.ORDERS)
    totals = refresh_line_totals(warehouse)
    changed_ids = (
        _get_changed_orders(fact, headers.table, totals) if fact.exists() else None
    )
    columns = (
        "order_id",
        "status",
        "total_amount",
        year_month("order_date").alias("order_month"),
    )
    orders = headers.current(among=changed_ids).select(*columns)
    merge_changed(fact, with_line_totals(orders, totals.read(among=changed_ids)), run)
    return fact


def append_line_fact(warehouse: Warehouse, run: Run) -> Table:
    """Append new order lines to `fct_order_items`. Rows are enriched only on insert."""
    fact = warehouse.table("gold/fct_order_items", "order_item_id")
    lines = _get_new_rows(warehouse, schema.ORDER_ITEMS, fact, run)
    orders = _get_parent_rows(warehouse, schema.ORDERS, lines, fact)
    customers = _get_parent_rows(warehouse, schema.CUSTOMERS, orders, fact)
    products = _get_parent_rows(warehouse, schema.PRODUCTS, lines, fact)
    categories = warehouse.current(schema.CATEGORIES)
    enriched = enrich_lines(lines, orders, customers, products, categories).select(
        *schema.ORDER_ITEMS.columns,
        "customer_id",
        "customer_name",
        "customer_country",
        "order_date",
        year_month("order_date").alias("order_month"),
        "sku",
        "product_name",
        "category_id",
        "category_name",
        run.time.alias("appended_at"),
    )
    fact.append(enriched, run.label)
    return fact


def append_payroll_journal(warehouse: Warehouse, run: Run) -> Table:
    """Append new lines to the payroll journal, keeping each month in a single partition."""
    journal = warehouse.table(
        "silver/payroll_journal", "line_id", partition_by=["month_slot"]
    )
    lines = _get_new_rows(warehouse, schema.ERP_PAYROLL_LINES, journal, run)
    payroll_runs = _get_parent_rows(warehouse, schema.ERP_PAYROLL_RUNS, lines, journal)
    employees = _get_parent_rows(warehouse, schema.ERP_EMPLOYEES, lines, journal)
    departments = warehouse.current(schema.ERP_DEPARTMENTS)
    enriched = enrich_payroll_lines(lines, payroll_runs, employees, departments)
    bucketed = enriched.withColumn(
        "month_slot", F.pmod(F.hash("run_month"), F.lit(MONTH_SLOTS))
    )
    journal.append(bucketed.hint("rebalance", "month_slot"), run.label)
    return journal


def refresh_payroll_summary(warehouse: Warehouse, run: Run) -> Table:
    """Recompute and upsert the `fct_payroll_summary` groups that have new journal lines."""
    keys = ("run_month", "dept_code")
    summary = warehouse.table("gold/fct_payroll_summary", *keys, nulls_match=True)
    refresh_groups(
        summary, append_payroll_journal(warehouse, run), payroll_summary, run
    )
    return summary


def refresh_opportunity_summary(warehouse: Warehouse, run: Run) -> Table:
    """Apply deltas to `fct_opportunity_summary` and delete groups that become empty.

    Deleted opportunities still count with their last values, because their history stays open.
    """
    account_sums = _refresh_account_sums(warehouse, run)
    summary = warehouse.table(
        "gold/fct_opportunity_summary", "region", "stage", nulls_match=True
    )
    until = account_sums.last_label()
    signed_rows = signed_changes(account_sums, summary.last_label(), until)
    accumulate(
        summary,
        _aggregate_signed_measures(signed_rows, *summary.keys).filter(
            "opp_count != 0 OR total_amount_usd != 0"
        ),
        dict.fromkeys(OPPORTUNITY_MEASURES, F.sum),
        until,
        delete_when="opp_count = 0",
        avg_amount_usd=F.expr(
            "try_divide(CAST(total_amount_usd AS double), opp_count)"
        ),
        updated_at=run.time,
    )
    return summary


def append_movement_journal(warehouse: Warehouse, run: Run) -> Table:
    """Append new stock movements to the movement journal. Rows are enriched only on insert."""
    journal = warehouse.table("silver/movement_journal", "mov_id")
    movements = _get_new_rows(warehouse, schema.INV_STOCK_MOVEMENTS, journal, run)
    inventory_warehouses = warehouse.current(schema.INV_WAREHOUSES)
    skus = _get_parent_rows(warehouse, schema.INV_SKU, movements, journal)
    journal.append(enrich_movements(movements, inventory_warehouses, skus), run.label)
    return journal


def refresh_stock_position(warehouse: Warehouse, run: Run) -> Table:
    """Merge the changed groups of `fct_inventory_position`, and remove the emptied ones.

    Quantities are kept per pair of ids, by adding new movements and taking back corrected and
    deleted ones. Codes and costs are attached afterwards, so that they can change in any way.
    """
    stock = warehouse.table("silver/stock_by_id", "sku_id", "wh_id")
    movements = warehouse.replica(schema.INV_STOCK_MOVEMENTS)
    until = movements.table.last_label()
    deltas = compute_stock_deltas(movements.signed_changes(stock.last_label(), until))
    accumulate(stock, deltas, STOCK_MEASURES, until, delete_when="movement_count = 0")

    keys = ("sku_code", "wh_code")
    position = warehouse.table("gold/fct_inventory_position", *keys, nulls_match=True)
    skus = warehouse.history(schema.INV_SKU).open_versions()
    snapshot = stock_position(
        stock.read(), warehouse.current(schema.INV_WAREHOUSES), skus
    )
    merge_changed(position, snapshot, run, complete=True)
    return position


def _refresh_account_sums(warehouse: Warehouse, run: Run) -> Table:
    """Pre-aggregate opportunities by account and stage, so a region change updates few rows."""
    known_opportunities = warehouse.table("silver/known_opportunities", "opp_id")
    changes = warehouse.replica(schema.CRM_OPPORTUNITIES).changed_since(
        known_opportunities.last_label()
    )
    known_opportunities.merge(
        changes.filter(IS_WRITE).select(*schema.CRM_OPPORTUNITIES.columns), run.label
    )

    account_sums = warehouse.table(
        "silver/opportunities_by_account", "account_id", "stage"
    )
    since = account_sums.last_label()
    until = known_opportunities.last_label()
    amount_expr = f"CAST(amount_usd AS {WIDE_DOLLARS}) AS total_amount_usd"
    signed_rows = signed_changes(known_opportunities, since, until)
    contributions = signed_rows.selectExpr(
        *account_sums.keys, "sign", "1L AS opp_count", amount_expr
    )
    affected_ids = None
    if since:
        changed_accounts = warehouse.replica(schema.CRM_ACCOUNTS).changed_since(since)
        affected_ids = _ids("account_id", contributions, changed_accounts)
        contributions = union_all(
            [
                contributions,
                account_sums.read(among=affected_ids).withColumn("sign", F.lit(1)),
            ]
        )
    accounts = warehouse.current(schema.CRM_ACCOUNTS, wanted=affected_ids)
    account_sums.merge(
        enrich_opportunities(
            _aggregate_signed_measures(contributions, *account_sums.keys), accounts
        ),
        until,
    )
    return account_sums


def _aggregate_signed_measures(signed_rows: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum(if(sign > 0, {m}, -{m})) AS {m}") for m in OPPORTUNITY_MEASURES
    )
    return signed_rows.groupBy(*keys).agg(*sum_exprs)


def _ids(key: str, *dfs: DataFrame) -> DataFrame:
    return materialize(union_all(df.select(key) for df in dfs).distinct())


def _get_changed_orders(fact: Table, *tables: Table) -> DataFrame:
    """Return the order IDs written to any of `tables` since the fact's last run."""
    return _ids(
        "order_id", *(table.written_after(fact.last_label()) for table in tables)
    )


def _get_versions_to_refresh(
    warehouse: Warehouse, fact: Table, totals: Table
) -> DataFrame:
    """Return the open versions of non-deleted orders whose fact row is missing or stale.

    A fact row is stale if it predates the open version or its line totals have changed.
    """
    history = warehouse.history(schema.ORDERS)
    headers = warehouse.replica(schema.ORDERS)
    changed_ids = _get_changed_orders(fact, history.table, headers.table, totals)
    versions = filter_by_batch_keys(
        history.open_versions(changed_ids), headers.current(changed_ids), "order_id"
    )
    measures_expr = f"struct({', '.join(LINE_MEASURES)})"
    existing = fact.read(changed_ids).selectExpr(
        "order_id", "updated_at", f"{measures_expr} AS figures"
    )
    joined = with_line_totals(versions, totals.read(changed_ids)).join(
        existing, "order_id", "left"
    )
    pending_versions = joined.filter(
        f"valid_from > updated_at OR NOT {measures_expr} <=> figures"
    )
    return materialize(pending_versions.select(*versions.columns))


def _get_orders_to_restate(
    warehouse: Warehouse, fact: Table, totals: Table, first_orders_table: Table
) -> DataFrame:
    """Return the order IDs whose fact row may differ from a full rebuild.

    A changed order can also flip `is_repeat_customer` on its customer's old and new first order.
    No other orders are affected, so one change does not refresh all of a large customer's orders.
    """
    history = warehouse.history(schema.ORDERS)
    since = fact.last_label()
    changed_customers = warehouse.history(schema.CUSTOMERS).table.written_after(since)
    if not first_orders_table.has(since):
        return _ids("order_id", history.open_versions())
    return _ids(
        "order_id",
        *(table.written_after(since) for table in (history.table, totals)),
        signed_changes(first_orders_table, since).withColumnRenamed(
            "first_order_id", "order_id"
        ),
        semi_join_skewed(history.open_versions(), changed_customers, "customer_id"),
    )


def _get_new_rows(
    warehouse: Warehouse, source: schema.SourceTable, target: Table, run: Run
) -> DataFrame:
    """Return the non-deleted source rows that are not yet in the append-only `target`."""
    upserts = (
        warehouse.replica(source).changed_since(target.last_label()).filter(IS_WRITE)
    )
    return (
        materialize(find_new_rows(target, upserts, run)) if target.exists() else upserts
    )


def _get_parent_rows(
    warehouse: Warehouse, source: schema.SourceTable, children: DataFrame, target: Table
) -> DataFrame:
    """Return the parent rows needed to enrich `children`.

    The initial load of `target` needs nearly all of them, so it skips the key filter.
    """
    return warehouse.current(source, wanted=children if target.exists() else None)
