"""Procedures that update products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.money import WIDE_MONEY
from changeloom.operators.joins import lookup
from changeloom.operators.latest import get_latest_per_key
from changeloom.operators.ordered import Ordering, lag_row
from changeloom.procedures.effects import ProcedureResult, build_rejects, build_updates
from changeloom.procedures.requests import (
    ELEMENT_ORDER,
    explode_json_arg,
    last_non_null,
    join_target_rows,
)
from changeloom.schema import FLAG, ID, MONEY, PRODUCTS, Field
from changeloom.session import materialize
from changeloom.sources.feeds import Tables

PRICE_HISTORY = "audit/price_updates"

PRODUCT_CALLS = ("patch_products", "reprice_category")
PATCH_FIELDS = (
    Field("ProductId", ID),
    Field("NewPrice", MONEY),
    Field("IsActive", FLAG),
)


def reprice(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Adjust active product prices by the percentage in the latest call for each category.

    The report has one row per repriced product. The stored price is widened to avoid overflow.
    """
    active_products = tables.current(PRODUCTS).filter("is_active")
    matched = lookup(
        active_products, _get_latest_reprice_calls(calls), "category_id", how="inner"
    )
    targets = materialize(
        matched.withColumn("new_price", F.expr(_adjusted_price_sql("list_price")))
    )
    return ProcedureResult(
        targets.selectExpr("product_id", "list_price AS old_price", "new_price"),
        {PRODUCTS: build_updates(targets, PRODUCTS, list_price="new_price")},
    )


def update_prices(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Update list prices and record the old and new price for every accepted call."""
    valid_calls = calls.select("call_id", "product_id", "amount", "called_at").dropna(
        subset="amount"
    )
    final_prices = valid_calls.groupBy("product_id").agg(
        last_non_null("amount").alias("final_price")
    )
    targets = join_target_rows(final_prices, tables, PRODUCTS)

    call_order = Ordering.of(valid_calls, "product_id", ["call_id"])
    calls_with_prior = call_order.annotate(valid_calls, prior=lag_row("amount"))
    enriched_calls = lookup(
        calls_with_prior, targets.select("product_id", "list_price"), "product_id"
    )
    history = enriched_calls.filter("list_price IS NOT NULL").selectExpr(
        "call_id",
        "product_id",
        "coalesce(prior.amount, list_price) AS old_price",
        "amount AS new_price",
        "called_at AS changed_at",
    )
    unmatched_calls = lookup(
        valid_calls, targets.select("product_id"), "product_id", how="left_anti"
    )
    invalid_rejects = build_rejects(calls.filter("amount IS NULL"), "'invalid'")
    return ProcedureResult(
        history,
        {PRODUCTS: build_updates(targets, PRODUCTS, list_price="final_price")},
        journals={PRICE_HISTORY: history},
        rejects=invalid_rejects.unionByName(
            build_rejects(unmatched_calls, "'not_found'")
        ),
    )


def patch_products(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Apply sparse JSON patches, taking the last non-null price and active flag independently."""
    elements = explode_json_arg(calls, PATCH_FIELDS)
    patches = elements.groupBy("product_id").agg(
        last_non_null("new_price", ELEMENT_ORDER).alias("new_price"),
        last_non_null("is_active", ELEMENT_ORDER).alias("new_flag"),
        F.count("*").alias("patch_count"),
    )
    targets = join_target_rows(patches, tables, PRODUCTS)
    changes = build_updates(
        targets,
        PRODUCTS,
        list_price="coalesce(new_price, list_price)",
        is_active="coalesce(new_flag, is_active)",
    )
    return ProcedureResult(
        targets.select("product_id", "patch_count"),
        {PRODUCTS: changes},
        rejects=build_rejects(elements.filter("element_no IS NULL"), "'malformed'"),
    )


def process_product_calls(tables: Tables, calls: DataFrame) -> ProcedureResult:
    """Apply mixed PRODUCT_CALLS in call order and report the affected products.

    Only the latest reprice call per category applies, so each product's patches are split into
    those before and those after that call.
    """
    patch_calls, reprice_calls = (
        calls.filter(F.col("proc_name") == name) for name in PRODUCT_CALLS
    )
    elements = materialize(explode_json_arg(patch_calls, PATCH_FIELDS))
    products = lookup(
        tables.current(PRODUCTS),
        _get_latest_reprice_calls(reprice_calls),
        "category_id",
    )
    matched = lookup(
        elements, products.select("product_id", "bumped_by"), "product_id", how="inner"
    )
    phase_conditions = {
        "early": "call_id < bumped_by",
        "late": "bumped_by IS NULL OR call_id > bumped_by",
    }
    patches = matched.groupBy("product_id").agg(
        *(
            last_non_null(f"if({condition}, {column}, NULL)", ELEMENT_ORDER).alias(
                f"{phase}_{name}"
            )
            for phase, condition in phase_conditions.items()
            for name, column in (("price", "new_price"), ("flag", "is_active"))
        ),
        F.count("*").alias("patch_count"),
    )
    price_sql = "coalesce(early_price, list_price)"
    active_sql = "coalesce(early_flag, is_active)"
    changes = build_updates(
        products.join(patches, "product_id", "left").filter(
            "patch_count > 0 OR pct_bump != 0"
        ),
        PRODUCTS,
        list_price=f"coalesce(late_price, if({active_sql}, {_adjusted_price_sql(price_sql)}, NULL), {price_sql})",
        is_active=f"coalesce(late_flag, {active_sql})",
    )
    return ProcedureResult(
        changes.select("product_id", "list_price", "is_active"),
        {PRODUCTS: changes},
        rejects=build_rejects(elements.filter("element_no IS NULL"), "'malformed'"),
    )


def _get_latest_reprice_calls(calls: DataFrame) -> DataFrame:
    valid_calls = calls.selectExpr(
        "call_id AS bumped_by", "category_id", "pct_bump"
    ).dropna()
    return get_latest_per_key(valid_calls, ["category_id"], ["bumped_by"])


def _adjusted_price_sql(price_sql: str) -> str:
    """Return SQL for the adjusted price. Input precision above 27 would make Spark round twice."""
    return f"CAST(CAST({price_sql} AS decimal(27,4)) * (1 + pct_bump) AS {WIDE_MONEY})"
