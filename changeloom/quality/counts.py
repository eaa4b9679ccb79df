"""Row count checks: minimum thresholds, freshness, layer coverage and post-deployment summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom import schema
from changeloom.functions.money import WIDE_MONEY, format_money_sql
from changeloom.marts.orders import OPEN, order_line_detail
from changeloom.operators.joins import union_all
from changeloom.operators.latest import IS_WRITE, POSITION
from changeloom.runs import Run
from changeloom.schema import HISTORY_TABLES, SOURCE_TABLES, SourceTable
from changeloom.session import create_literal_df
from changeloom.sources.feeds import Feeds, Tables
from changeloom.warehouse import Warehouse

COVERAGE_LAYERS = ("RAW", "BRONZE", "SILVER", "GOLD")

# Source tables mapped to the gold tables that have the same grain.
GOLD_TABLES = {
    schema.CUSTOMERS: "gold/dim_customers",
    schema.PRODUCTS: "gold/dim_products",
    schema.ORDERS: "gold/fct_orders",
    schema.ORDER_ITEMS: "gold/fct_order_items",
}

MAIN_TABLES = (
    schema.CUSTOMERS,
    schema.PRODUCTS,
    schema.ORDERS,
    schema.ORDER_ITEMS,
    schema.ERP_EMPLOYEES,
    schema.CRM_OPPORTUNITIES,
    schema.INV_STOCK_MOVEMENTS,
)


class MinimumRowCountError(RuntimeError):
    """Raised when one or more tables are below their minimum row count."""


def get_row_counts(
    tables: Tables,
    sources: Sequence[SourceTable] = SOURCE_TABLES,
    minimums: Mapping[SourceTable, int] | None = None,
) -> DataFrame:
    """Return each table's `row_count` and required `minimum`, which defaults to 1."""
    thresholds = [
        {"source_table": t.name, "minimum": (minimums or {}).get(t, 1)} for t in sources
    ]
    counts = (
        tables.stacked(sources)
        .groupBy("source_table")
        .agg(F.count("*").alias("row_count"))
    )
    expected = create_literal_df(
        tables.spark, thresholds, "source_table string, minimum bigint"
    )
    return expected.join(counts, "source_table", "left").fillna({"row_count": 0})


def enforce_min_row_counts(counts: DataFrame) -> None:
    """Raise a single error listing every table that `get_row_counts` reports below its minimum."""
    below_minimum = counts.filter("row_count < minimum").collect()
    if below_minimum:
        messages = (
            f"{r.source_table} has {r.row_count} rows, needs {r.minimum}"
            for r in below_minimum
        )
        raise MinimumRowCountError("; ".join(sorted(messages)))


def compute_freshness(
    tables: Tables, run: Run, sources: Sequence[SourceTable] = MAIN_TABLES
) -> DataFrame:
    """Return each table's row count and latest commit and load timestamps."""
    metrics = (
        tables.stacked(sources)
        .groupBy("source_table")
        .agg(
            F.count("*").alias("row_count"),
            F.max("commit_ts").alias("max_commit_ts"),
            F.max("loaded_at").alias("max_loaded_at"),
        )
    )
    report = create_table_names_df(tables.spark, sources).join(
        metrics, "source_table", "left"
    )
    return report.fillna({"row_count": 0}).withColumn("run_ts", run.time)


def rebuild_ingestion_audit(
    warehouse: Warehouse, tables: Tables, run: Run
) -> DataFrame:
    """Overwrite `audit_ingestion` with freshness metrics for the main tables, and return it."""
    audit = warehouse.table("gold/audit_ingestion")
    audit.replace(compute_freshness(tables, run))
    return audit.read()


def predict_layer_counts(feeds: Feeds) -> DataFrame:
    """Compute the expected row counts per layer for an initial load, without running it."""
    counts = (
        feeds.stacked_changes(SOURCE_TABLES)
        .groupBy("row_id", "source_table")
        .agg(
            F.count("*").alias("changes"),
            F.expr(f"max_by({IS_WRITE}, {POSITION}) AS survives"),
        )
        .groupBy("source_table")
        .agg(F.sum("changes").alias("landed"), F.count_if("survives").alias("merged"))
    )

    def build_merged_count_sql(sources: Sequence[SourceTable]) -> str:
        return (
            f"if(source_table IN {tuple(table.name for table in sources)}, merged, 0)"
        )

    count_exprs = (
        "landed",
        "merged",
        build_merged_count_sql(HISTORY_TABLES),
        build_merged_count_sql([*GOLD_TABLES]),
    )
    stack_args = ", ".join(
        f"'{layer}', {expr}" for layer, expr in zip(COVERAGE_LAYERS, count_exprs)
    )
    return counts.selectExpr(
        "source_table", f"stack(4, {stack_args}) AS (layer, row_count)"
    )


def get_stored_layer_counts(raw_feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Return row counts per source table and warehouse layer, skipping tables not yet written."""
    layer_tables = [
        *(("BRONZE", t, warehouse.replica(t).table, IS_WRITE) for t in SOURCE_TABLES),
        *(("SILVER", t, warehouse.history(t).table, "true") for t in HISTORY_TABLES),
        *(
            ("GOLD", t, warehouse.table(name), "true")
            for t, name in GOLD_TABLES.items()
        ),
    ]
    raw_layer = raw_feeds.stacked_changes(SOURCE_TABLES).selectExpr(
        "source_table", "'RAW' AS layer"
    )
    downstream_layers = (
        table.read()
        .filter(condition)
        .selectExpr(f"'{t.name}' AS source_table", f"'{layer}' AS layer")
        for layer, t, table, condition in layer_tables
        if table.exists()
    )
    rows = union_all([raw_layer, *downstream_layers])
    return rows.groupBy("source_table", "layer").agg(F.count("*").alias("row_count"))


def coverage(layer_counts: DataFrame) -> DataFrame:
    """Return counts for every table and layer, with each layer's percentage of non-empty tables."""
    table_layer_pairs = create_table_names_df(
        layer_counts.sparkSession, SOURCE_TABLES
    ).selectExpr(f"explode(array{COVERAGE_LAYERS}) AS layer", "source_table")
    non_empty_count_sql = "count_if(row_count > 0) OVER (PARTITION BY layer)"
    return (
        table_layer_pairs.join(layer_counts, ["layer", "source_table"], "left")
        .fillna({"row_count": 0})
        .selectExpr(
            "*", f"100 * {non_empty_count_sql} / {len(SOURCE_TABLES)} AS coverage_pct"
        )
    )


def build_deployment_summary(tables: Tables) -> DataFrame:
    """Build a one-row post-load summary: counts, grand total and the first three order lines."""
    tables_by_metric = {
        "category_count": schema.CATEGORIES,
        "customer_count": schema.CUSTOMERS,
        "product_count": schema.PRODUCTS,
        "order_count": schema.ORDERS,
        "line_count": schema.ORDER_ITEMS,
    }
    sort_columns = ("order_id", "sku", "order_item_id")
    sample_lines = order_line_detail(tables).orderBy(*sort_columns).limit(3)
    line_structs = sample_lines.select(F.struct(*sort_columns).alias("line"))
    grand_total_sql = f"sum(CAST(total_amount AS {WIDE_MONEY}))"
    return union_all(
        [tables.stacked([*tables_by_metric.values()]), line_structs]
    ).selectExpr(
        *(
            f"count_if(source_table = '{table.name}') AS {name}"
            for name, table in tables_by_metric.items()
        ),
        f"count_if(status = '{OPEN}') AS open_order_count",
        f"{grand_total_sql} AS grand_total",
        f"{format_money_sql(grand_total_sql)} AS grand_total_fmt",
        "sort_array(collect_list(line)).order_item_id AS first_lines",
    )


def create_table_names_df(
    spark: SparkSession, sources: Sequence[SourceTable]
) -> DataFrame:
    """Create one row per table name, so that reports also include empty tables."""
    return create_literal_df(
        spark, [{"source_table": t.name} for t in sources], "source_table string"
    )
