"""Daily smoke checks of procedures, their guard conditions, listings and functions on live data.

Procedure results are computed but never persisted, so no table is modified.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom import schema
from changeloom.audit import ERROR_ACTION, get_audit_table, failures_logged
from changeloom.functions.sql import summarize_number_series, register_functions
from changeloom.marts import listings
from changeloom.marts.documents import CustomerDocuments, order_json
from changeloom.marts.orders import CLOSED, OPEN, open_orders
from changeloom.operators.joins import children_of, union_all
from changeloom.operators.pivot import pivot_sums
from changeloom.procedures.catalog import PROCEDURES
from changeloom.procedures.effects import ProcedureResult
from changeloom.procedures.orders import refresh_totals
from changeloom.runs import Run
from changeloom.session import run_concurrently, materialize, create_literal_df
from changeloom.sources.feeds import FilteredTables, Tables
from changeloom.warehouse import Warehouse

SMOKE_EXCLUDED_TABLES = (
    schema.CATEGORIES,
    schema.ERP_PAYROLL_LINES,
    schema.CRM_CONTACTS,
)
SMOKE_CHECK_TABLES = tuple(
    table for table in schema.SOURCE_TABLES if table not in SMOKE_EXCLUDED_TABLES
)

# Sentinel values that match no real row.
UNKNOWN_ID = -(2**62)
UNKNOWN_CODE = "SMOKE TEST: no such code"

# Number of IDs sampled for the document checks.
SAMPLE_ID_COUNT = 10

CALL_SCHEMA = schema.FEED_SCHEMAS[schema.CALLS]
RESULT_SCHEMA = "check_name string, expected string, observed string, passed boolean"


class SmokeCheckError(RuntimeError):
    """Raised when one or more smoke checks fail."""


@dataclass(frozen=True)
class SmokeCheck:
    """A check against an expected value, or against a callable that computes it independently."""

    name: str
    expected: object
    observe: Callable[[], object]

    def result(self) -> dict[str, object]:
        """Run the check and return its report row. An exception fails only this check."""
        expected = self.expected
        try:
            expected = expected() if callable(expected) else expected
            observed = self.observe()
        except Exception as error:
            observed = f"{type(error).__name__}: {error}"
        return {
            "check_name": self.name,
            "expected": str(expected),
            "observed": str(observed),
            "passed": observed == expected,
        }


def run_smoke_checks(tables: Tables, run: Run) -> DataFrame:
    """Return one row per check with its expected value, observed value and pass/fail status."""
    register_functions(tables.current(schema.ORDER_ITEMS))
    checks = [
        *_build_procedure_checks(tables),
        *_build_guard_checks(tables),
        *_build_listing_checks(tables, run),
        *_build_utility_checks(tables, run),
    ]
    results = run_concurrently(tables.spark, (check.result for check in checks))
    return create_literal_df(tables.spark, results, RESULT_SCHEMA)


def raise_on_failed_checks(report: DataFrame) -> None:
    """Raise a single `SmokeCheckError` listing all failed checks in the report, if any."""
    if failed := report.filter("NOT passed").collect():
        raise SmokeCheckError(
            "; ".join(f"{row.check_name}: {row.observed}" for row in failed)
        )


def _build_procedure_checks(tables: Tables) -> Iterator[SmokeCheck]:
    def dry_run(procedure: str, **arguments: object) -> ProcedureResult:
        request = {"call_id": 1, "proc_name": procedure, **arguments}
        return PROCEDURES[procedure](
            tables, create_literal_df(tables.spark, [request], CALL_SCHEMA)
        )

    def expect_rejection(
        procedure: str, reason: str, **arguments: object
    ) -> SmokeCheck:
        name = f"{procedure} refuses a call as {reason}"
        return SmokeCheck(
            name, reason, lambda: dry_run(procedure, **arguments).rejects.first().reason
        )

    yield expect_rejection(
        "update_order", "not_found", order_id=UNKNOWN_ID, new_status=OPEN
    )
    yield expect_rejection("delete_order", "not_found", order_id=UNKNOWN_ID)
    yield expect_rejection(
        "append_lines", "not_found", order_id=UNKNOWN_ID, json_arg="[{}]"
    )
    yield expect_rejection(
        "update_stage", "not_found", opp_id=UNKNOWN_ID, new_status="Prospect"
    )
    yield expect_rejection("update_price", "not_found", product_id=UNKNOWN_ID, amount=1)
    yield expect_rejection("patch_products", "malformed", json_arg="[")
    yield expect_rejection("update_cost", "negative", sku_id=UNKNOWN_ID, amount=-1)
    yield expect_rejection("insert_movement", "invalid", sku_id=UNKNOWN_ID)
    yield SmokeCheck(
        "close_run reports an unknown run",
        "Not found",
        lambda: dry_run("close_run", run_id=UNKNOWN_ID).report.first().outcome,
    )
    account_json = json.dumps(
        [{"AccountCode": UNKNOWN_CODE, "Name": "Smoke test", "Region": "Test"}]
    )
    yield SmokeCheck(
        "merge_accounts inserts a new code",
        "INSERT",
        lambda: dry_run("merge_accounts", json_arg=account_json)
        .report.first()
        .merge_action,
    )
    yield SmokeCheck(
        "refresh_totals leaves no total on an order without lines",
        0,
        lambda: refresh_totals(tables)
        .report.filter("line_count = 0 AND new_total != 0")
        .count(),
    )


def _build_guard_checks(tables: Tables) -> Iterator[SmokeCheck]:
    """Yield checks that try to modify every protected row and expect no changes."""

    def count_changes(
        procedure: str, table: schema.SourceTable, predicate: str, *arguments: str
    ) -> int:
        protected_rows = tables.current(table).filter(predicate)
        requests = protected_rows.selectExpr(
            f"{table.key} AS call_id", table.key, *arguments
        )
        calls = union_all([create_literal_df(tables.spark, [], CALL_SCHEMA), requests])
        return PROCEDURES[procedure](tables, calls).changes[table].count()

    closed_args = ("delete_order", schema.ORDERS, f"status = '{CLOSED}'")
    won_args = (
        "update_stage",
        schema.CRM_OPPORTUNITIES,
        "stage = 'Won'",
        "'Lost' AS new_status",
    )
    yield SmokeCheck(
        "delete_order deletes no closed order", 0, lambda: count_changes(*closed_args)
    )
    yield SmokeCheck(
        "update_stage moves no won opportunity", 0, lambda: count_changes(*won_args)
    )


def _build_listing_checks(tables: Tables, run: Run) -> Iterator[SmokeCheck]:
    """Yield checks that reconcile each listing's valid row count with its source tables."""

    def expect_count(
        name: str, query: Callable[[], DataFrame], count_sql: str, source: DataFrame
    ) -> SmokeCheck:
        return SmokeCheck(
            name, source.count, lambda: query().selectExpr(count_sql).first()[0]
        )

    def exclude_orphans(
        child: schema.SourceTable, *parents: schema.SourceTable
    ) -> DataFrame:
        df = tables.current(child)
        for parent in parents:
            df = children_of(df, tables.current(parent), parent.key)
        return df

    def filter_to_highest_ids(df: DataFrame, key: str) -> FilteredTables:
        return FilteredTables(
            tables,
            materialize(df.select(key).orderBy(F.desc(key)).limit(SAMPLE_ID_COUNT)),
        )

    orders = tables.current(schema.ORDERS)
    numbered_count_sql = "if(max(row_no) > count(*), -1, count(DISTINCT row_no))"
    customer_orders = exclude_orphans(schema.ORDERS, schema.CUSTOMERS)
    open_customer_orders = customer_orders.filter(F.col("status") == OPEN)
    yield SmokeCheck("there are orders to list", False, customer_orders.isEmpty)
    yield expect_count(
        "open orders are all listed",
        lambda: open_orders(tables, run.at.date()),
        f"coalesce(sum(if(status = '{OPEN}', 1, -1)), 0)",
        open_customer_orders,
    )
    yield expect_count(
        "order search filters and numbers its rows",
        lambda: listings.find_orders(
            listings.materialize_searchable_orders(tables), status=OPEN
        ),
        numbered_count_sql,
        open_customer_orders,
    )
    yield expect_count(
        "salary report numbers its rows",
        lambda: listings.salary_listing(
            listings.materialize_searchable_employees(tables)
        ),
        numbered_count_sql,
        exclude_orphans(schema.ERP_EMPLOYEES, schema.ERP_DEPARTMENTS),
    )
    yield expect_count(
        "opportunity listing numbers its rows",
        lambda: listings.opportunity_listing(
            listings.materialize_searchable_opportunities(tables)
        ),
        numbered_count_sql,
        exclude_orphans(schema.CRM_OPPORTUNITIES, schema.CRM_ACCOUNTS),
    )
    warehouses = tables.current(schema.INV_WAREHOUSES)
    wh_code = warehouses.agg(F.min("wh_code")).first()[0]
    movements = exclude_orphans(schema.INV_STOCK_MOVEMENTS, schema.INV_SKU)
    yield expect_count(
        "a warehouse's movements are all listed",
        lambda: listings.get_warehouse_movements(tables, wh_code),
        "count(*)",
        children_of(
            movements, warehouses.filter(F.col("wh_code") == F.lit(wh_code)), "wh_id"
        ),
    )
    order_sample = filter_to_highest_ids(orders, "order_id")
    yield expect_count(
        "order JSON holds every line",
        lambda: order_json(order_sample),
        "coalesce(sum(json_array_length(lines_json)), 0)",
        children_of(
            exclude_orphans(schema.ORDER_ITEMS, schema.PRODUCTS),
            order_sample.ids,
            "order_id",
        ),
    )
    customer_sample = filter_to_highest_ids(customer_orders, "customer_id")
    yield expect_count(
        "a customer's profile holds every order",
        lambda: CustomerDocuments.of(customer_sample).profiles(),
        "coalesce(sum(size(order_list)), 0)",
        customer_sample.current(schema.ORDERS),
    )
    yield expect_count(
        "status pivot has one row per customer",
        lambda: pivot_sums(orders, "customer_id", "status", "total_amount", OPEN),
        "count(*)",
        orders.select("customer_id").distinct(),
    )


def _build_utility_checks(tables: Tables, run: Run) -> Iterator[SmokeCheck]:
    spark = tables.spark

    def build_query(expression: str) -> Callable[[], object]:
        return (
            lambda: spark.range(UNKNOWN_ID, UNKNOWN_ID + 1)
            .selectExpr(expression)
            .first()[0]
        )

    def simulate_failure() -> str:
        sandbox = Warehouse.scratch(spark)
        try:
            with failures_logged(sandbox, "smoke", run):
                raise ZeroDivisionError("Raised on purpose.")
        except ZeroDivisionError:
            return get_audit_table(sandbox).read().first().dml_action
        return "The error was not raised again."

    yield SmokeCheck(
        "format_money writes dollars and cents",
        "$9,750.00",
        build_query("format_money(9750)"),
    )
    yield SmokeCheck(
        "an unknown order has no lines", 0, build_query("order_line_count(id)")
    )
    series = summarize_number_series(spark, 10)
    yield SmokeCheck(
        "number series counts and sums", (10, 55), lambda: tuple(series.first())
    )
    yield SmokeCheck(
        "a failure is logged and raised again", ERROR_ACTION, simulate_failure
    )
