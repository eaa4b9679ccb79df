"""Stock movements, positions and valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.money import calculate_amount
from changeloom.operators.as_of import join_as_of
from changeloom.operators.joins import lookup
from changeloom.operators.latest import IS_WRITE, get_current_rows
from changeloom.schema import INV_SKU, INV_STOCK_MOVEMENTS, INV_WAREHOUSES
from changeloom.sources.feeds import Tables

STOCK_MEASURES = {"current_qty": F.sum, "movement_count": F.sum}


def enrich_movements(
    movements: DataFrame, warehouses: DataFrame, skus: DataFrame, how: str = "left"
) -> DataFrame:
    """Join movements to their warehouse and SKU, and value them at the SKU's unit cost."""
    enriched = _join_warehouse_and_sku(
        movements.select(*INV_STOCK_MOVEMENTS.columns), warehouses, skus, how
    )
    return enriched.withColumn(
        "movement_value_usd", calculate_amount("qty_change", "unit_cost")
    )


def compute_stock_deltas(signed_movements: DataFrame) -> DataFrame:
    """Return each movement's delta to STOCK_MEASURES. A `sign` of -1 retracts the movement."""
    return signed_movements.selectExpr(
        "wh_id", "sku_id", "sign * qty_change AS current_qty", "sign AS movement_count"
    )


def stock_position(
    stock: DataFrame, warehouses: DataFrame, skus: DataFrame
) -> DataFrame:
    """Roll up per-ID quantities by warehouse code and SKU code, and value them at current cost."""
    max_exprs = (
        F.max(name).alias(name)
        for name in ("wh_location", "sku_description", "unit_cost")
    )
    return (
        _join_warehouse_and_sku(stock, warehouses, skus, "left")
        .groupBy("wh_code", "sku_code")
        .agg(*max_exprs, F.sum("current_qty").alias("current_qty"))
        .withColumn("stock_value_usd", calculate_amount("current_qty", "unit_cost"))
    )


def stock_orders(tables: Tables) -> DataFrame:
    """Return movements with a matching SKU and warehouse, valued at current cost."""
    source_dfs = map(tables.current, (INV_STOCK_MOVEMENTS, INV_WAREHOUSES, INV_SKU))
    return enrich_movements(*source_dfs, how="inner").drop("unit_cost")


def value_at_period_cost(movements: DataFrame, sku_changes: DataFrame) -> DataFrame:
    """Value each movement at both the cost as of its movement date and the current cost.

    Full-load rows and changes without a commit timestamp have no start time, so they also apply
    to earlier movements. A deleted SKU has a null cost.
    """
    cost_history = sku_changes.selectExpr(
        "sku_id",
        "if(op IS NULL, NULL, commit_ts) AS since",
        f"struct(commit_ts, seqno, if({IS_WRITE}, unit_cost, NULL) AS cost) AS state",
    )
    current_costs = get_current_rows(sku_changes, "sku_id").selectExpr(
        "sku_id", "unit_cost AS current_cost"
    )
    facts = movements.select("mov_id", "sku_id", "mov_date", "qty_change")
    return lookup(
        join_as_of(facts, cost_history, "sku_id", "mov_date", "mov_id"),
        current_costs,
        "sku_id",
    ).select(
        *facts.columns,
        F.col("state.cost").alias("period_cost"),
        calculate_amount("qty_change", "state.cost").alias("period_value"),
        "current_cost",
        calculate_amount("qty_change", "current_cost").alias("current_value"),
    )


def _join_warehouse_and_sku(
    rows: DataFrame, warehouses: DataFrame, skus: DataFrame, how: str
) -> DataFrame:
    warehouse_lookup = warehouses.select("wh_id", "wh_code", "wh_location")
    sku_lookup = skus.selectExpr(
        "sku_id", "sku_code", "descr AS sku_description", "unit_cost"
    )
    return lookup(
        lookup(rows, warehouse_lookup, "wh_id", how=how), sku_lookup, "sku_id", how=how
    )
