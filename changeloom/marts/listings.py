"""Filtered and sorted listings. Parameters are always treated as values, never as SQL text.

Sort order is returned as a 1-based `row_no` column, computed without a single-partition sort.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.marts.inventory import enrich_movements
from changeloom.marts.payroll import enrich_employees
from changeloom.operators.joins import lookup
from changeloom.operators.ordered import number_rows
from changeloom.schema import (
    CRM_ACCOUNTS,
    CRM_OPPORTUNITIES,
    CUSTOMERS,
    ERP_DEPARTMENTS,
    ERP_EMPLOYEES,
    INV_SKU,
    INV_STOCK_MOVEMENTS,
    INV_WAREHOUSES,
    ORDERS,
)
from changeloom.session import materialize
from changeloom.sources.feeds import Tables

# Allowed sort columns. The first is the default for a missing or unrecognized name.
ORDER_SORT_COLUMNS = ("order_date", "total_amount", "order_id", "status")
SALARY_SORT_COLUMNS = ("salary", "hire_date", "emp_code")


def materialize_searchable_orders(tables: Tables) -> DataFrame:
    """Materialize orders with a matching customer for reuse by `find_orders`."""
    customers = tables.current(CUSTOMERS).select(
        "customer_id", "customer_code", "country"
    )
    orders = lookup(tables.current(ORDERS), customers, "customer_id", how="inner")
    columns = (
        "order_id",
        "order_date",
        "status",
        "total_amount",
        "customer_code",
        "country",
    )
    return materialize(orders.select(*columns))


def find_orders(
    orders: DataFrame,
    status: str | None = None,
    country: str | None = None,
    min_total: Decimal | int | None = None,
    sort: str | None = None,
    direction: str | None = None,
) -> DataFrame:
    """List orders matching the filters, in descending order unless `direction` is 'asc'."""
    filtered = _filter_at_least(
        _filter_equal(orders, status=status, country=country), "total_amount", min_total
    )
    descending = (direction or "").lower() != "asc"
    return _add_row_numbers(
        filtered, _resolve_sort_column(sort, ORDER_SORT_COLUMNS), "order_id", descending
    )


def materialize_searchable_employees(tables: Tables) -> DataFrame:
    """Materialize employees with a matching department for reuse by `salary_listing`."""
    employees = tables.current(ERP_EMPLOYEES)
    departments = tables.current(ERP_DEPARTMENTS)
    enriched = enrich_employees(employees, departments, how="inner")
    columns = (
        "employee_id",
        "emp_code",
        "full_name",
        "dept_code",
        "salary",
        "hire_date",
    )
    return materialize(enriched.select(*columns))


def salary_listing(
    staff: DataFrame, min_salary: Decimal | int | None = None, sort: str | None = None
) -> DataFrame:
    """List employees earning at least `min_salary`, in ascending order of the sort column."""
    filtered = _filter_at_least(staff, "salary", min_salary)
    sort_column = _resolve_sort_column(sort, SALARY_SORT_COLUMNS)
    return _add_row_numbers(
        filtered, sort_column, "employee_id", descending=False
    ).drop("hire_date")


def materialize_searchable_opportunities(tables: Tables) -> DataFrame:
    """Materialize opportunities with a matching account for reuse by `opportunity_listing`."""
    accounts = tables.current(CRM_ACCOUNTS).select(
        "account_id", "account_code", "region"
    )
    opportunities = lookup(
        tables.current(CRM_OPPORTUNITIES), accounts, "account_id", how="inner"
    )
    columns = ("opp_id", "account_code", "title", "stage", "amount_usd", "region")
    return materialize(opportunities.select(*columns))


def opportunity_listing(
    opportunities: DataFrame, region: str | None = None
) -> DataFrame:
    """List opportunities by descending amount, optionally filtered by region."""
    filtered = _filter_equal(opportunities, region=region).drop("region")
    return _add_row_numbers(filtered, "amount_usd", "opp_id", descending=True)


def get_warehouse_movements(tables: Tables, wh_code: str) -> DataFrame:
    """Return movements with a matching SKU for the warehouses with the given code."""
    warehouses = tables.current(INV_WAREHOUSES).filter(
        F.col("wh_code") == F.lit(wh_code)
    )
    movements = tables.current(INV_STOCK_MOVEMENTS)
    skus = tables.current(INV_SKU)
    enriched = enrich_movements(movements, warehouses, skus, how="inner")
    return enriched.select("mov_id", "wh_code", "sku_code", "qty_change")


def _filter_equal(rows: DataFrame, **filters: str | None) -> DataFrame:
    for column, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(column) == F.lit(value))
    return rows


def _filter_at_least(
    rows: DataFrame, column: str, minimum: Decimal | int | None
) -> DataFrame:
    return rows if minimum is None else rows.filter(F.col(column) >= F.lit(minimum))


def _resolve_sort_column(requested: str | None, allowed: tuple[str, ...]) -> str:
    name = (requested or "").lower()
    return name if name in allowed else allowed[0]


def _add_row_numbers(
    rows: DataFrame, sort_column: str, id_column: str, descending: bool
) -> DataFrame:
    """Add `row_no` in sort order, always breaking ties by ascending ID.

    A descending sort uses the bitwise NOT of the ID to keep ties ascending.
    """
    with_tiebreaker = rows.selectExpr(
        "*", f"{'~' if descending else ''}{id_column} AS _tie"
    )
    numbered = number_rows(
        with_tiebreaker,
        [sort_column, "_tie"],
        "row_no",
        descending=descending,
        stored=True,
    )
    return numbered.select("row_no", *rows.columns)
