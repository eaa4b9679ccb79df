"""Predefined data quality checks and monitoring reports over a feed directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom import schema
from changeloom.operators.joins import union_all
from changeloom.quality import counts, data_tests, monitoring, reconcile
from changeloom.quality.constraints import (
    CONSTRAINED_COLUMNS,
    find_constraint_violations,
)
from changeloom.quality.data_tests import (
    WARN,
    accepted_values,
    not_null,
    relationship,
    unique,
)
from changeloom.runs import REPORT_RUN, REPORT_TIME, Run
from changeloom.session import materialize
from changeloom.sources.feeds import Feeds
from changeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDER_STATUSES = ("Open", "Shipped", "Closed", "Cancelled", "On Hold")

REPLICA_TESTS = (
    *not_null("CUSTOMERS", "email", severity=WARN),
    *not_null("ORDERS", "customer_id"),
    *unique("CUSTOMERS", "customer_code"),
    *unique("PRODUCTS", "sku"),
    *unique("ORDERS", "order_id"),
    *unique("ORDER_ITEMS", "order_item_id"),
    *relationship("ORDERS", "customer_id", "CUSTOMERS"),
    *relationship("ORDER_ITEMS", "order_id", "ORDERS"),
    *relationship("ORDER_ITEMS", "product_id", "PRODUCTS"),
    *accepted_values("ORDERS", "status", ORDER_STATUSES),
)


def data_tests_report(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Test the order replicas and write the report, then raise on errors if `enforce` is set."""
    feeds = Feeds(spark, data_dir)
    tables = {
        table.name: feeds.current(table) for table in schema.get_domain_tables("orders")
    }
    results = Warehouse.scratch(spark).table("audit/test_results")
    results.append(data_tests.run_tests(tables, REPLICA_TESTS).drop("rows_seen"))
    log.info("The test report is in %s.", results.path)
    if enforce:
        data_tests.raise_on_errors(results.read())
    return results.read()


def failed_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and invalid value of every replica row that fails a data test."""
    sources = {t.name: t for t in schema.get_domain_tables("orders") if not t.is_lookup}
    tested_columns = {test.column for test in REPLICA_TESTS}
    snapshot = Feeds(spark, data_dir).snapshot([*sources.values()], tested_columns)
    tables = {name: snapshot.current(table) for name, table in sources.items()}
    return union_all(
        data_tests.get_failing_rows(tables, test).select(
            *(F.lit(value).alias(name) for name, value in test.names.items()),
            F.col(sources[test.table].key).alias("row_id"),
            F.col(test.column).cast("string").alias("bad_value"),
        )
        for test in REPLICA_TESTS
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replica rows that violate the source's unique, foreign key or check constraints."""
    tables = Feeds(spark, data_dir).snapshot(schema.SOURCE_TABLES, CONSTRAINED_COLUMNS)
    return find_constraint_violations(tables)


def row_count_report(
    spark: SparkSession,
    data_dir: str,
    min_row_counts: Mapping[schema.SourceTable, int] | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Return each replica's row count. With `enforce`, raise if any is below its minimum."""
    counts_df = counts.get_row_counts(Feeds(spark, data_dir), minimums=min_row_counts)
    if enforce:
        counts_df = materialize(counts_df)
        counts.enforce_min_row_counts(counts_df)
    return counts_df.selectExpr(
        "'BRONZE' AS layer",
        "source_table",
        "row_count",
        "if(row_count = 0, 'WARN: empty', 'PASS') AS status",
        "row_count >= minimum AS meets_minimum",
    )


def audit_ingestion(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild and return the size and freshness audit table for the seven main replicas."""
    warehouse = Warehouse.scratch(spark)
    return counts.rebuild_ingestion_audit(
        warehouse, Feeds(spark, data_dir), Run.scheduled(as_of)
    )


def layer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected initial-load row counts by table and layer, with table coverage per layer."""
    return counts.coverage(counts.predict_layer_counts(Feeds(spark, data_dir)))


def deploy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a post-load sanity check: table counts, open orders, grand total and first lines."""
    return counts.build_deployment_summary(Feeds(spark, data_dir))


def reconcile_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per source table between the replica and the sync ingestion path."""
    feeds = Feeds(spark, data_dir)
    comparison_df = materialize(
        reconcile.compare_counts(feeds, feeds.read(schema.SYNC_RECORDS))
    )
    shortfalls = reconcile.count_shortfalls(comparison_df)
    log.info(
        "On the sync path %(missing)d tables are missing, %(under)d are under.",
        shortfalls,
    )
    return comparison_df


def reconcile_path_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer across the two ingestion paths and list the mismatched columns."""
    feeds = Feeds(spark, data_dir)
    columns = ("customer_code", "full_name", "email", "country")
    return reconcile.compare_rows(
        feeds, feeds.read(schema.SYNC_RECORDS), schema.CUSTOMERS, columns
    )


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log row, byte and error counts per envelope load and source table, and return the log."""
    warehouse = Warehouse.scratch(spark)
    envelopes_df = Feeds(spark, data_dir).read(schema.ENVELOPES)
    return (
        monitoring.log_loads(warehouse, envelopes_df, REPORT_RUN)
        .read()
        .drop("updated_at")
    )


def recent_landed_events(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the most recently landed change events across all feeds."""
    return monitoring.get_latest_arrivals(
        monitoring.read_arrivals(Feeds(spark, data_dir)), limit
    )


def load_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of commit-to-landing lag per feed and month."""
    return monitoring.compute_lag_percentiles(
        monitoring.read_arrivals(Feeds(spark, data_dir))
    )


def daily_changed_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of changed keys, per load date and cumulative."""
    return monitoring.estimate_daily_key_churn(Feeds(spark, data_dir))
