"""Dimensions, facts and reports for the orders domain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.money import WIDE_MONEY, format_money, line_total
from changeloom.functions.time import year_month
from changeloom.operators.joins import lookup
from changeloom.operators.ordered import number_rows
from changeloom.schema import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from changeloom.sources.feeds import Tables

OPEN, CLOSED = "Open", "Closed"
LINE_MEASURES = ("line_count", "total_quantity", "gross_revenue")
VALUE_TIER_SQL = """CASE
    WHEN total_amount < 100 THEN 'LOW'
    WHEN total_amount < 500 THEN 'MEDIUM'
    ELSE 'HIGH' END"""


def build_customer_dimension(open_versions: DataFrame) -> DataFrame:
    """Return one row per customer from the open history versions."""
    return open_versions.select(*CUSTOMERS.columns, "valid_from")


def build_product_dimension(
    open_versions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per product from the open history versions, left-joined to categories."""
    category_lookup = categories.selectExpr(
        "category_id", "category_name", "description AS category_description"
    )
    return lookup(open_versions, category_lookup, "category_id").select(
        "product_id",
        "sku",
        "product_name",
        "list_price",
        "is_active",
        *category_lookup.columns,
        "valid_from",
    )


def compute_line_deltas(signed_lines: DataFrame) -> DataFrame:
    """Return each line's delta to its order's LINE_MEASURES. A `sign` of -1 retracts the line."""
    signed_amount = F.when(F.col("sign") > 0, line_total()).otherwise(-line_total())
    return signed_lines.withColumn("gross_revenue", signed_amount).selectExpr(
        "order_id",
        "sign AS line_count",
        "sign * quantity AS total_quantity",
        "gross_revenue",
    )


def aggregate_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate LINE_MEASURES for each order that has lines."""
    deltas = compute_line_deltas(lines.selectExpr("*", "1L AS sign"))
    return deltas.groupBy("order_id").agg(*(F.sum(m).alias(m) for m in LINE_MEASURES))


def with_line_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the `aggregate_line_totals` columns, defaulting to zero for orders without lines."""
    measure_exprs = (f"coalesce({name}, 0) AS {name}" for name in LINE_MEASURES)
    return orders.join(totals, "order_id", "left").selectExpr(
        *orders.columns, *measure_exprs
    )


def enrich_orders(
    versions: DataFrame, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add customer details, value tier and days to ship to order versions.

    `versions` must include `last_changed_at`. `extra_columns` lists additional columns to select
    from `customers`.
    """
    customer_lookup = customers.selectExpr(
        "customer_id",
        "full_name AS customer_name",
        "email AS customer_email",
        "country AS customer_country",
        *extra_columns,
    )
    days_open_expr = "datediff(CAST(last_changed_at AS date), order_date)"
    return lookup(versions, customer_lookup, "customer_id").selectExpr(
        "*",
        f"{VALUE_TIER_SQL} AS order_value_tier",
        f"if(status = '{CLOSED}', {days_open_expr}, NULL) AS days_to_ship",
    )


def with_prior_orders(orders: DataFrame) -> DataFrame:
    """Add `prior_order_count` (the customer's earlier orders) and `is_repeat_customer`."""
    numbered = number_rows(
        orders,
        ["order_date", "order_id"],
        "prior_order_count",
        key="customer_id",
        start=0,
    )
    return numbered.selectExpr("*", "prior_order_count > 0 AS is_repeat_customer")


def first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's first order, used to identify repeat orders without a sort."""
    earliest_orders = orders.groupBy("customer_id").agg(
        F.expr("min(struct(order_date, order_id)) AS first")
    )
    return earliest_orders.selectExpr(
        "customer_id",
        "first.order_id AS first_order_id",
        "first.order_date AS first_order_date",
    )


def build_order_fact(
    open_versions: DataFrame,
    customer_first_orders: DataFrame,
    customers: DataFrame,
    totals: DataFrame,
) -> DataFrame:
    """Build one fact row per open order version.

    `customer_first_orders` and `totals` have the schemas returned by `first_orders` and
    `aggregate_line_totals`, respectively.
    """
    versions = open_versions.withColumnRenamed("valid_from", "last_changed_at")
    customer_lookup = customer_first_orders.join(customers, "customer_id", "left")
    return with_line_totals(
        enrich_orders(versions, customer_lookup, "first_order_id").select(
            "order_id",
            "customer_id",
            "customer_name",
            "customer_email",
            "customer_country",
            year_month("order_date").alias("order_month"),
            "order_date",
            "status",
            "total_amount",
            "order_value_tier",
            F.expr("order_id != first_order_id AS is_repeat_customer"),
            "days_to_ship",
        ),
        totals,
    )


def enrich_lines(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join order lines to their order, customer, product and category.

    Orders are joined to customers and products to categories first, so the lines, by far the
    largest table, are shuffled only twice. Line totals are computed after the joins because wide
    decimals are expensive to shuffle.
    """
    customer_lookup = customers.selectExpr(
        "customer_id",
        "customer_code",
        "full_name AS customer_name",
        "country AS customer_country",
    )
    headers = orders.select("order_id", "customer_id", "order_date", "status")
    headers = lookup(headers, customer_lookup, "customer_id", how=how)
    product_lookup = products.select("product_id", "sku", "product_name", "category_id")
    product_lookup = lookup(
        product_lookup,
        categories.select("category_id", "category_name"),
        "category_id",
        how=how,
    )
    lines_with_headers = lookup(
        lines.select(*ORDER_ITEMS.columns), headers, "order_id", how=how
    )
    return lookup(lines_with_headers, product_lookup, "product_id", how=how).withColumn(
        "line_total", line_total()
    )


def order_line_detail(tables: Tables) -> DataFrame:
    """Inner-join lines to their order, customer, product and category, and format the total."""
    source_dfs = map(
        tables.current, (ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS, CATEGORIES)
    )
    return enrich_lines(*source_dfs, how="inner").select(
        "order_item_id",
        "order_id",
        "order_date",
        "status",
        "customer_code",
        "customer_name",
        "sku",
        "product_name",
        "category_name",
        "quantity",
        "unit_price",
        "line_total",
        format_money("line_total").alias("line_total_fmt"),
    )


def customer_order_totals(tables: Tables) -> DataFrame:
    """Return the order count, total spend, and first and last order dates for every customer."""
    totals = (
        tables.current(ORDERS)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.col("total_amount").cast(WIDE_MONEY)).alias("spend"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        tables.current(CUSTOMERS)
        .join(totals, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "customer_code",
            "full_name",
            "email",
            "country",
            "coalesce(orders, 0) AS order_count",
            "coalesce(spend, 0) AS sum_order_totals",
            "first_order_date",
            "last_order_date",
        )
        .withColumn("sum_order_totals_fmt", format_money("sum_order_totals"))
    )


def open_orders(tables: Tables, as_of: date) -> DataFrame:
    """Return open orders that have a matching customer, with their age in days at `as_of`."""
    orders = (
        tables.current(ORDERS).filter(F.col("status") == OPEN).select(*ORDERS.columns)
    )
    customer_lookup = tables.current(CUSTOMERS).selectExpr(
        "customer_id", "customer_code", "full_name AS customer_name"
    )
    return lookup(orders, customer_lookup, "customer_id", how="inner").withColumns(
        {
            "total_amount_fmt": format_money("total_amount"),
            "days_open": F.expr(f"datediff(DATE '{as_of:%Y-%m-%d}', order_date)"),
        }
    )


def aggregate_daily_orders(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `order_count` and `order_total` to each calendar day, with zeros if it has no orders."""
    totals = orders.groupBy(F.col("order_date").alias("calendar_date")).agg(
        F.count("*").alias("orders"),
        F.sum(F.col("total_amount").cast(WIDE_MONEY)).alias("total"),
    )
    return calendar.join(totals, "calendar_date", "left").selectExpr(
        *calendar.columns,
        "coalesce(orders, 0) AS order_count",
        "coalesce(total, 0) AS order_total",
    )
