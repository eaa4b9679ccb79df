"""Predefined bronze merge and staging queries over a feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.bronze.lateness import find_late_changes
from changeloom.bronze.loading import (
    backfill,
    split_load_windows,
    merge_tables,
    read_typed_changes,
)
from changeloom.bronze.replica import merge_above_watermark
from changeloom.bronze.staging import stage, stage_payroll_lines
from changeloom.operators.joins import union_all
from changeloom.operators.net_changes import compute_net_changes
from changeloom.runs import REPLAY_TIMES, REPORT_RUN, REPORT_TIME, Run
from changeloom.schema import (
    CRM_CONTACTS,
    CUSTOMERS,
    ERP_PAYROLL_LINES,
    ERP_PAYROLL_RUNS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SOURCE_TABLES,
)
from changeloom.sources.feeds import Feeds, labelled
from changeloom.warehouse import Warehouse


def bronze_merge_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all 15 replicas in two runs and return the CDC metadata of every stored row."""
    warehouse = Warehouse.scratch(spark)
    for run, batch in split_load_windows(Feeds(spark, data_dir), REPLAY_TIMES[-2:]):
        merge_tables(batch, warehouse, SOURCE_TABLES, run)
    replicas_df = warehouse.stacked(SOURCE_TABLES)
    return replicas_df.select("source_table", "row_id", "seqno", "op", "commit_ts")


def bronze_merge_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders after three merges, each using the target's latest commit as its watermark."""
    feeds = Feeds(spark, data_dir)
    target = Warehouse.scratch(spark).table("bronze/orders", ORDERS.key)
    for run, batch in split_load_windows(feeds):
        cumulative_feeds = feeds.loaded_between(None, batch.loaded_before)
        merge_above_watermark(target, cumulative_feeds, ORDERS, run)
    return target.read().select(
        *ORDERS.columns, "seqno", "op", "commit_ts", "merged_at"
    )


def bronze_merge_late_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after three incremental merges and an idempotent replay of the second."""
    replica = Warehouse.scratch(spark).replica(CUSTOMERS)
    first, second, third = split_load_windows(Feeds(spark, data_dir))
    _, second_batch = second
    for run, batch in (
        first,
        second,
        third,
        (Run(REPORT_TIME, "replay"), second_batch),
    ):
        replica.merge(batch.changes(CUSTOMERS), run)
    return replica.current().select(
        *CUSTOMERS.columns, "seqno", "commit_ts", "merged_at"
    )


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving order changes, flagging those that are the latest for their key."""
    return find_late_changes(Feeds(spark, data_dir).changes(ORDERS), ORDERS.key)


def net_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net order inserts and deletes between the second-to-last run and the current state."""
    feeds = Feeds(spark, data_dir)
    previous_df = feeds.loaded_between(None, REPLAY_TIMES[-2]).current(ORDERS)
    return compute_net_changes(
        previous_df, feeds.current(ORDERS).select(*ORDERS.columns), ORDERS.key
    )


def net_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product replica's net changes since the first of three runs."""
    warehouse = Warehouse.scratch(spark)
    first_run, *_ = backfill(Feeds(spark, data_dir), warehouse, [PRODUCTS])
    return warehouse.replica(PRODUCTS).net_changes_since(first_run.label)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last loaded version of each order line, with missing totals computed."""
    staged_df = stage(Feeds(spark, data_dir).changes(ORDER_ITEMS), ORDER_ITEMS)
    return staged_df.select(*ORDER_ITEMS.columns, "commit_ts", "loaded_at")


def stg_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each contact by effective time."""
    staged_df = stage(Feeds(spark, data_dir).changes(CRM_CONTACTS), CRM_CONTACTS)
    return staged_df.select(*CRM_CONTACTS.columns, "effective_ts")


def stg_payroll_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payroll line's last loaded version, with net pay, run month and run status."""
    feeds = Feeds(spark, data_dir)
    staged_df = stage_payroll_lines(
        feeds.changes(ERP_PAYROLL_LINES), feeds.changes(ERP_PAYROLL_RUNS)
    )
    return staged_df.select(
        *ERP_PAYROLL_LINES.columns, "run_month", "run_status", "loaded_at"
    )


def stg_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change selected per key, with its effective time, for all 15 staging views."""
    feeds = Feeds(spark, data_dir)
    changes = read_typed_changes(
        feeds, Warehouse.scratch(spark), SOURCE_TABLES, REPORT_RUN
    )
    columns = ("source_table", "row_id", "seqno", "effective_ts")
    return union_all(
        labelled(stage(df, t), t).select(*columns) for t, df in changes.items()
    )
