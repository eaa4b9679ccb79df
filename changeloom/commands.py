"""Job entry points for schedulers. Jobs take paths and plain values, and write tables.

Every public function is also a `python -m changeloom` subcommand, with its parameters as options.
If a job returns a DataFrame, the caller is responsible for displaying or writing it. All jobs
except `bulk_load` and `export` are safe to rerun with the same arguments after an interruption.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changeloom import schema
from changeloom.bronze.loading import get_unmerged_feeds
from changeloom.bronze.new_columns import backfill_column, with_optional_column
from changeloom.marts import documents, exports
from changeloom.plans.domains import DOMAINS
from changeloom.plans.hourly import (
    RETRY_WAIT_SECONDS,
    HourlyRun,
    get_landed_feeds,
    read_run_metadata,
)
from changeloom.plans.lake import Lake
from changeloom.plans.models import verify_models
from changeloom.plans.shared_reports import build_shared_reports
from changeloom.plans.smoke import raise_on_failed_checks, run_smoke_checks
from changeloom.plans.views import publish_views
from changeloom.plans.write_back import SOURCES, WRITE_BACK, merge_and_write_back
from changeloom.procedures.catalog import apply_calls
from changeloom.procedures.change_tasks import AUDIT_TASKS, run_tasks
from changeloom.quality import counts, monitoring, reconcile
from changeloom.quality.constraints import find_constraint_violations
from changeloom.quality.data_tests import DataTestError
from changeloom.queries import discover_queries
from changeloom.runs import Run
from changeloom.session import create_literal_df
from changeloom.sources.database import Database, Extract, KeyRanges
from changeloom.sources.feeds import FilteredTables, Feeds
from changeloom.sources.lake import read_combined
from changeloom.sources.landing import land_new_files, get_raw_table
from changeloom.sources.sync import load_syncs
from changeloom.storage.table import Table
from changeloom.streaming.jobs import STREAM_JOBS
from changeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# Key column for each export type. One document is written per key.
EXPORT_KEYS = {
    "order-json": "order_id",
    "order-xml": "order_id",
    "customer-json": "customer_id",
    "warehouse-xml": "wh_id",
}


def hourly(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    at: datetime,
    domains: Sequence[str] = tuple(DOMAINS),
    retry_wait: float = RETRY_WAIT_SECONDS,
) -> DataFrame:
    """Land new files, run the domain pipelines and shared reports, and return the run metadata."""
    dwh = Warehouse(spark, warehouse)
    run = Run.scheduled(at)
    HourlyRun(Feeds(spark, feeds), dwh, run, retry_wait).execute(
        [DOMAINS[d] for d in domains]
    )
    metadata_df = read_run_metadata(dwh)
    return metadata_df.filter(metadata_df.run_id == run.label)


def run_domain(
    spark: SparkSession,
    domain: str,
    feeds: str,
    warehouse: str,
    at: datetime,
    strict: bool = False,
) -> None:
    """Build one domain's bronze, history and gold tables from its feeds, and run its data tests."""
    job = DOMAINS[domain]
    errors = job.run(
        Feeds(spark, feeds), Warehouse(spark, warehouse), Run.scheduled(at)
    )
    if errors and strict:
        raise DataTestError("; ".join(errors))


def reports(spark: SparkSession, warehouse: str, at: datetime) -> None:
    """Build and test the calendar and shared reports. Must follow the same run's orders job."""
    build_shared_reports(Warehouse(spark, warehouse), Run.scheduled(at))


def land(spark: SparkSession, feeds: str, target: str, state: str) -> None:
    """Incrementally append new change files to a single raw table."""
    feed_paths = {feed: Feeds(spark, feeds).path(feed) for feed in schema.CHANGE_FEEDS}
    land_new_files(feed_paths, get_raw_table(spark, target), state)


def stream(
    spark: SparkSession,
    job: str,
    feeds: str,
    warehouse: str,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job over the unprocessed files in its feed."""
    stream_job = STREAM_JOBS[job]
    feed_path = Feeds(spark, feeds).path(stream_job.feed)
    stream_job.run(feed_path, Warehouse(spark, warehouse), continuous, files_per_batch)


def call(
    spark: SparkSession, procedure: str, feeds: str, warehouse: str, at: datetime
) -> DataFrame:
    """Apply a procedure's new calls to the replicas and report the results."""
    calls_df = Feeds(spark, feeds).read(schema.CALLS)
    return apply_calls(
        procedure, Warehouse(spark, warehouse), calls_df, Run.scheduled(at)
    ).report


def write_back(spark: SparkSession, feeds: str, warehouse: str, at: datetime) -> None:
    """Merge orders and payroll, then write back totals and statuses reconciled with line items."""
    dwh = Warehouse(spark, warehouse)
    run = Run.scheduled(at)
    unmerged_feeds = get_unmerged_feeds(
        Feeds(spark, feeds), dwh, SOURCES, WRITE_BACK, run
    )
    merge_and_write_back(unmerged_feeds, dwh, run)


def audit_changes(spark: SparkSession, warehouse: str, at: datetime) -> None:
    """Log order and list price changes since the last run, regardless of their origin."""
    run_tasks(AUDIT_TASKS, Warehouse(spark, warehouse), Run.scheduled(at))


def add_column(
    spark: SparkSession,
    source: str,
    warehouse: str,
    table: str,
    column: str,
    column_type: str,
) -> None:
    """Backfill a newly declared replica column from the raw table at `source`."""
    source_table = {t.name: t for t in schema.TYPED_TABLES}[table.upper()]
    replica = Warehouse(spark, warehouse).replica(
        with_optional_column(source_table, column, column_type)
    )
    backfill_column(replica, get_raw_table(spark, source), column)


def sync(spark: SparkSession, feeds: str, target: str) -> None:
    """Append the secondary ingestion path's new syncs to history and publish the latest records."""
    load_syncs(Feeds(spark, feeds).read(schema.SYNC_RECORDS), target)


def extract(
    spark: SparkSession,
    source: str,
    table: str,
    target: str,
    at: datetime,
    range_column: str | None = None,
    range_count: int = KeyRanges.count,
    mark_column: str | None = None,
    jdbc_options: str | None = None,
) -> None:
    """Extract a source table in full, or incrementally if a high-water mark column is given."""
    key_ranges = (
        KeyRanges(range_column, range_count, bounds=None) if range_column else None
    )
    extractor = Extract(
        _open_database(spark, source, jdbc_options), table, target, key_ranges
    )
    if mark_column:
        extractor.incremental(mark_column, at.date())
        extractor.land(get_raw_table(spark, f"{target}/raw"))
    else:
        extractor.full(at.date())


def bulk_load(
    spark: SparkSession,
    source: str,
    connection: str,
    table: str,
    jdbc_options: str | None = None,
) -> None:
    """Append all change files under a directory to one wide table, merging their schemas."""
    _open_database(spark, connection, jdbc_options).append(
        table, read_combined(spark, source)
    )


def lake_ingest(spark: SparkSession, source: str, lake: str) -> None:
    """Copy new change files for allowlisted tables into the lake's raw layer."""
    log.info("Copied %d files.", Lake(spark, lake).ingest(source))


def lake_silver(spark: SparkSession, lake: str, at: datetime) -> None:
    """Build the lake's silver layer by deduplicating raw data to one row per key."""
    Lake(spark, lake).build_silver(at.date())


def lake_gold(spark: SparkSession, lake: str) -> None:
    """Build the lake's dimensions and order fact table from its silver layer."""
    Lake(spark, lake).build_gold()


def lake_catalog(
    spark: SparkSession, source: str, lake: str, database: str = "lake"
) -> None:
    """Ingest, deduplicate and copy to gold, registering each layer's tables in the catalog."""
    Lake(spark, lake).run_catalogued(source, database)


def export(
    spark: SparkSession,
    kind: str,
    warehouse: str,
    target: str,
    ids: Sequence[int] | None = None,
) -> None:
    """Export order, customer or warehouse documents to a new directory, for all or selected IDs."""
    tables = Warehouse(spark, warehouse)
    key = EXPORT_KEYS[kind]
    if ids:
        tables = FilteredTables(
            tables,
            create_literal_df(
                spark, [{key: row_id} for row_id in ids], f"{key} bigint"
            ),
        )
    if kind == "customer-json":
        exports.write_customer_json(
            documents.CustomerDocuments.of(tables).materialized(), target
        )
    elif kind == "warehouse-xml":
        warehouses_df = tables.current(schema.INV_WAREHOUSES)
        exports.write_warehouse_xml(
            documents.build_warehouse_move_elements(tables), warehouses_df, target
        )
    elif kind == "order-json":
        exports.write_order_json(tables, target)
    else:
        exports.write_order_xml(tables, target)


def check_models(
    spark: SparkSession, warehouse: str, at: datetime, strict: bool = False
) -> DataFrame:
    """Test the keys and referential integrity of the staging, intermediate and report models."""
    report_df = verify_models(Warehouse(spark, warehouse), Run.scheduled(at))
    if strict and (failures := report_df.filter("outcome != 'PASS'").collect()):
        raise DataTestError(
            "; ".join(f"{row.layer} {row.source_table}" for row in failures)
        )
    return report_df


def validate(spark: SparkSession, warehouse: str, minimum: int = 1) -> DataFrame:
    """Enforce minimum replica row counts, then report counts, grand total and the first lines."""
    dwh = Warehouse(spark, warehouse)
    min_row_counts = dict.fromkeys(schema.SOURCE_TABLES, minimum)
    counts.enforce_min_row_counts(counts.get_row_counts(dwh, minimums=min_row_counts))
    return counts.build_deployment_summary(dwh)


def monitor(spark: SparkSession, feeds: str, warehouse: str, at: datetime) -> DataFrame:
    """Log new envelope loads, then recompute and report the main replicas' size and freshness."""
    dwh = Warehouse(spark, warehouse)
    run = Run.scheduled(at)
    monitoring.log_loads(dwh, Feeds(spark, feeds).read(schema.ENVELOPES), run)
    return counts.rebuild_ingestion_audit(dwh, dwh, run)


def constraints(spark: SparkSession, warehouse: str) -> DataFrame:
    """List replica rows that violate the source's constraints."""
    return find_constraint_violations(Warehouse(spark, warehouse))


def coverage(spark: SparkSession, feeds: str, warehouse: str) -> DataFrame:
    """Report the row counts loaded by the hourly runs, per source table and layer."""
    dwh = Warehouse(spark, warehouse)
    landed_feeds = get_landed_feeds(Feeds(spark, feeds), dwh)
    return counts.coverage(counts.get_stored_layer_counts(landed_feeds, dwh))


def reconcile_paths(spark: SparkSession, feeds: str, warehouse: str) -> DataFrame:
    """Compare replica row counts with those of the secondary ingestion path."""
    sync_records_df = Feeds(spark, feeds).read(schema.SYNC_RECORDS)
    return reconcile.compare_counts(Warehouse(spark, warehouse), sync_records_df)


def smoke(spark: SparkSession, warehouse: str, at: datetime) -> DataFrame:
    """Smoke test procedures, listings and functions with safe arguments, raising on any failure."""
    report_df = run_smoke_checks(Warehouse(spark, warehouse), Run.scheduled(at))
    raise_on_failed_checks(report_df)
    return report_df


def sql(spark: SparkSession, statement: str, warehouse: str, at: datetime) -> DataFrame:
    """Run a SQL statement over the warehouse's views. 'SHOW VIEWS' lists them."""
    publish_views(Warehouse(spark, warehouse), at.date())
    return spark.sql(statement)


def query(spark: SparkSession, name: str, feeds: str) -> DataFrame:
    """Run a predefined query over a feed directory."""
    return discover_queries()[name](spark, feeds)


def compact(spark: SparkSession, target: str) -> None:
    """Compact a table into even ranges and log superseded paths. Requires no concurrent writers."""
    table = Table.stored_at(spark, target)
    table.compact()
    for path in table.superseded():
        log.info("Superseded: %s", path)


def _open_database(
    spark: SparkSession, location: str, options_file: str | None
) -> Database:
    options = (
        json.loads(Path(options_file).read_text(encoding="utf-8"))
        if options_file
        else {}
    )
    return Database(spark, location, options)
