"""Predefined dimension, fact, report, listing and export queries over a directory of feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changeloom import schema
from changeloom.bronze.loading import backfill, build_backfilled_history
from changeloom.functions.money import WIDE_MONEY
from changeloom.functions.sql import register_functions
from changeloom.history.change_log import get_latest_versions
from changeloom.marts import (
    crm,
    documents,
    exports,
    gold,
    intermediate,
    inventory,
    listings,
    orders,
    payroll,
)
from changeloom.marts.calendar import build_covering_calendar
from changeloom.marts.categories import MAX_DEPTH, build_rule_closure
from changeloom.operators.closure import build_closure_table
from changeloom.operators.joins import union_all
from changeloom.operators.pivot import unpivot_sums, pivot_sums
from changeloom.runs import REPORT_RUN, REPORT_TIME, Run
from changeloom.session import run_concurrently, materialize, new_scratch_path
from changeloom.sources.feeds import Feeds
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse

# Positional arguments passed to the `listings` functions for each predefined listing.
ORDER_SEARCH_PARAMS = (
    ("Open", None, None, "ORDER_DATE", "DESC"),
    (None, "US", 500, "total_amount", "Asc"),
    ("Closed", "DE", None, "notes", "up"),
)
SALARY_REPORT_PARAMS = ((None, "SALARY"), (60000, "hire_date"), (90000, "Emp_Code"))
OPPORTUNITY_LIST_PARAMS = ((None,), ("North",))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension from history backfilled over three runs."""
    warehouse = build_backfilled_history(Feeds(spark, data_dir), [schema.CUSTOMERS])
    return gold.rebuild_customer_dimension(warehouse, REPORT_RUN).read()


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension, with categories, from history backfilled over three runs."""
    feeds = Feeds(spark, data_dir)
    warehouse = build_backfilled_history(feeds, [schema.PRODUCTS])
    warehouse.replica(schema.CATEGORIES).mirror(
        feeds.changes(schema.CATEGORIES), REPORT_RUN
    )
    return gold.rebuild_product_dimension(warehouse, REPORT_RUN).read()


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latest order versions with customer, value tier, prior orders and days to ship."""
    feeds = Feeds(spark, data_dir)
    versions = get_latest_versions(
        feeds.changes(schema.ORDERS), schema.ORDERS
    ).selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "total_amount",
        "coalesce(commit_ts, loaded_at) AS last_changed_at",
    )
    customers = feeds.current(schema.CUSTOMERS)
    return orders.enrich_orders(orders.with_prior_orders(versions), customers).select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_country",
        "order_date",
        "status",
        "total_amount",
        "last_changed_at",
        "days_to_ship",
        "order_value_tier",
        "prior_order_count",
        "is_repeat_customer",
    )


def fct_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals after three runs that each upsert only changed orders."""
    sources = [schema.ORDERS, schema.ORDER_ITEMS]
    return _replay_with_refresh(
        Feeds(spark, data_dir), sources, gold.refresh_order_totals_fact
    )


def fct_order_items_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line fact after three runs that each enrich and append only new lines."""
    return _replay_with_refresh(
        Feeds(spark, data_dir),
        schema.get_domain_tables("orders"),
        gold.append_line_fact,
    )


def payroll_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payroll summary after three runs that recompute only groups with new lines."""
    sources = schema.get_domain_tables("erp")
    summary = _replay_with_refresh(
        Feeds(spark, data_dir), sources, gold.refresh_payroll_summary
    )
    return summary.drop("dept_name")


def crm_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opportunity summary after three runs that include stage and region changes."""
    sources = [schema.CRM_ACCOUNTS, schema.CRM_OPPORTUNITIES]
    summary = _replay_with_refresh(
        Feeds(spark, data_dir), sources, gold.refresh_opportunity_summary
    )
    return summary.drop("avg_amount_usd")


def inventory_position_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock positions and values after three runs that include movement and cost changes."""

    def refresh(warehouse: Warehouse, run: Run) -> Table:
        warehouse.update_history([schema.INV_SKU], run)
        return gold.refresh_stock_position(warehouse, run)

    return _replay_with_refresh(
        Feeds(spark, data_dir), schema.get_domain_tables("inventory"), refresh
    )


def payroll_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payroll lines with net pay populated, joined to their run, employee and department."""
    tables = Feeds(spark, data_dir).snapshot(schema.get_domain_tables("erp"))
    return payroll.enrich_payroll_lines(
        tables.current(schema.ERP_PAYROLL_LINES),
        tables.current(schema.ERP_PAYROLL_RUNS),
        tables.current(schema.ERP_EMPLOYEES),
        tables.current(schema.ERP_DEPARTMENTS),
    )


def employees_with_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open employee versions after three runs, with department and budget."""
    sources = [schema.ERP_DEPARTMENTS, schema.ERP_EMPLOYEES]
    return intermediate.employees_in_force(
        build_backfilled_history(Feeds(spark, data_dir), sources)
    )


def opportunities_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open opportunity versions after three runs, with account name and region."""
    sources = [schema.CRM_ACCOUNTS, schema.CRM_OPPORTUNITIES]
    return intermediate.opportunities_in_force(
        build_backfilled_history(Feeds(spark, data_dir), sources)
    )


def orders_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar day with its date attributes, order count and order total."""
    current_orders = Feeds(spark, data_dir).current(schema.ORDERS)
    return orders.aggregate_daily_orders(
        current_orders, build_covering_calendar(current_orders, "order_date")
    )


def order_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's line count and formatted total using the registered SQL functions."""
    feeds = Feeds(spark, data_dir)
    register_functions(feeds.current(schema.ORDER_ITEMS))
    return feeds.current(schema.ORDERS).selectExpr(
        "order_id",
        "order_line_count(order_id) AS line_count",
        "format_money(total_amount) AS total_amount_fmt",
    )


def rpt_order_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their order, customer, product, category and formatted total."""
    return orders.order_line_detail(Feeds(spark, data_dir))


def rpt_customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, total spend, and first and last order dates for every customer."""
    return orders.customer_order_totals(Feeds(spark, data_dir))


def rpt_open_orders(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_TIME
) -> DataFrame:
    """Return open orders with their customer and age in days."""
    return orders.open_orders(Feeds(spark, data_dir), as_of)


def rpt_category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depth, up to five, at which two categories connect in the rule-based graph."""
    return build_rule_closure(Feeds(spark, data_dir).current(schema.CATEGORIES))


def category_tree_closure(
    spark: SparkSession, data_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Rebuild and return the closure table of the parent-child category hierarchy."""
    categories = Feeds(spark, data_dir).current(schema.CATEGORIES)
    closure = Warehouse.scratch(spark).table("gold/category_tree")
    closure.replace(
        build_closure_table(categories, "category_id", "parent_category_id", max_depth)
    )
    return closure.read()


def rpt_stock_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock movements with their warehouse and SKU, valued at current cost."""
    return inventory.stock_orders(Feeds(spark, data_dir))


def stock_value_at_period_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value stock movements at both the cost as of the movement date and the current cost."""
    feeds = Feeds(spark, data_dir)
    movements = feeds.current(schema.INV_STOCK_MOVEMENTS)
    return inventory.value_at_period_cost(movements, feeds.changes(schema.INV_SKU))


def search_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three order searches with different filters and sort orders."""
    rows = listings.materialize_searchable_orders(Feeds(spark, data_dir))
    return _union_listings(rows, listings.find_orders, ORDER_SEARCH_PARAMS, "search_no")


def dept_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three salary reports with different minimum salaries and sort columns."""
    rows = listings.materialize_searchable_employees(Feeds(spark, data_dir))
    return _union_listings(
        rows, listings.salary_listing, SALARY_REPORT_PARAMS, "report_no"
    )


def list_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List opportunities by descending amount, for all regions and for the North region."""
    rows = listings.materialize_searchable_opportunities(Feeds(spark, data_dir))
    return _union_listings(
        rows, listings.opportunity_listing, OPPORTUNITY_LIST_PARAMS, "list_no"
    )


def warehouse_movements(
    spark: SparkSession, data_dir: str, wh_code: str = "WH-004"
) -> DataFrame:
    """Return the stock movements for the given warehouse code."""
    return listings.get_warehouse_movements(Feeds(spark, data_dir), wh_code)


def order_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order totals per customer pivoted by status, and return the table unpivoted."""
    pivot_args = ("customer_id", "status", "total_amount")
    pivot_table = Warehouse.scratch(spark).table("gold/order_totals_by_status")
    current_orders = Feeds(spark, data_dir).current(schema.ORDERS)
    upcast_orders = current_orders.withColumn(
        "total_amount", current_orders.total_amount.cast(WIDE_MONEY)
    )
    pivot_table.replace(pivot_sums(upcast_orders, *pivot_args, fallback=orders.OPEN))
    return unpivot_sums(pivot_table.read(), *pivot_args)


def order_lines_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each order's lines as a JSON array."""
    return documents.order_json(Feeds(spark, data_dir))


def order_xml_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each order with its customer and lines as an XML document."""
    return documents.order_xml(Feeds(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON document per customer with all orders and lines, and return the nested rows."""
    customer_documents = documents.CustomerDocuments.of(
        Feeds(spark, data_dir)
    ).materialized()
    exports.write_customer_json(
        customer_documents, new_scratch_path(spark, "customer-documents")
    )
    return customer_documents.profiles()


def warehouse_stock_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an XML document of movements per warehouse, and return the movement elements."""
    feeds = Feeds(spark, data_dir)
    movement_elements = materialize(documents.build_warehouse_move_elements(feeds))
    output_path = new_scratch_path(spark, "warehouse-documents")
    exports.write_warehouse_xml(
        movement_elements, feeds.current(schema.INV_WAREHOUSES), output_path
    )
    return movement_elements


def activity_log_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 5, 1, 14)
) -> DataFrame:
    """Compare daily CRM activity in the log as of a past timestamp with the current log."""
    return crm.compare_activity_as_of(
        Feeds(spark, data_dir).read(schema.ACTIVITIES), as_of
    )


def account_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly CRM activity per account, including its contacts and opportunities."""
    feeds = Feeds(spark, data_dir)
    tables = feeds.snapshot(
        schema.get_domain_tables("crm"), columns={"account_id", "region"}
    )
    return crm.monthly_account_activity(feeds.read(schema.ACTIVITIES), tables)


def _replay_with_refresh(
    feeds: Feeds,
    sources: Sequence[schema.SourceTable],
    refresh: Callable[[Warehouse, Run], Table],
) -> DataFrame:
    """Replay the feeds, refresh a gold table after each run, and return its final contents."""
    warehouse = Warehouse.scratch(feeds.spark)
    *_, table = (refresh(warehouse, run) for run in backfill(feeds, warehouse, sources))
    return table.read()


def _union_listings(
    rows: DataFrame,
    listing_fn: Callable[..., DataFrame],
    param_sets: Sequence[tuple],
    index_column: str,
) -> DataFrame:
    """Run a listing for each parameter set and union the results, numbered by `index_column`."""
    results = run_concurrently(
        rows.sparkSession, (partial(listing_fn, rows, *params) for params in param_sets)
    )
    return union_all(
        result.selectExpr(f"{index} AS {index_column}", "*")
        for index, result in enumerate(results, start=1)
    )
