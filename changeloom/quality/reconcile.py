"""Reconcile the merged replicas against the sync ingestion path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.quality.counts import get_row_counts
from changeloom.schema import SourceTable
from changeloom.sources.feeds import Tables
from changeloom.sources.sync import get_latest_synced_rows


def compare_counts(tables: Tables, sync_records_df: DataFrame) -> DataFrame:
    """Compare row counts per source table across both ingestion paths, with a 'TOTAL' row.

    The sync path keeps every version of a row, so having more rows than the replica is 'OK'.
    """
    sync_counts_df = sync_records_df.groupBy("source_table").agg(
        F.count("*").alias("records")
    )
    status_sql = """CASE
        WHEN source_table IS NULL THEN NULL
        WHEN sync_count IS NULL THEN 'MISSING'
        WHEN sync_count >= bronze_count THEN 'OK'
        ELSE 'UNDER' END"""
    return (
        get_row_counts(tables)
        .join(sync_counts_df, "source_table", "left")
        .rollup("source_table")
        .agg(
            F.sum("row_count").alias("bronze_count"),
            F.sum("records").alias("sync_count"),
        )
        .selectExpr(
            "coalesce(source_table, 'TOTAL') AS source_table",
            "bronze_count",
            "if(source_table IS NULL, coalesce(sync_count, 0), sync_count) AS sync_count",
            f"{status_sql} AS status",
        )
    )


def count_shortfalls(comparison_df: DataFrame) -> dict[str, int]:
    """Count the tables that `compare_counts` reports as 'MISSING' or 'UNDER' on the sync path."""
    count_exprs = (
        "count_if(status = 'MISSING') AS missing",
        "count_if(status = 'UNDER') AS under",
    )
    return comparison_df.selectExpr(*count_exprs).first().asDict()


def compare_rows(
    tables: Tables,
    sync_records_df: DataFrame,
    table: SourceTable,
    columns: Sequence[str],
) -> DataFrame:
    """Return the match status and mismatched columns for every key on either ingestion path."""
    struct_sql = f"struct({', '.join(columns)})"
    replica_df = tables.current(table).selectExpr(table.key, f"{struct_sql} AS replica")
    synced_df = get_latest_synced_rows(sync_records_df, table).selectExpr(
        table.key, f"{struct_sql} AS synced", "sync_id"
    )
    status_sql = """CASE
        WHEN synced IS NULL THEN 'ONLY_REPLICA'
        WHEN replica IS NULL THEN 'ONLY_SYNC'
        WHEN replica <=> synced THEN 'SAME'
        ELSE 'DIFFERENT' END"""
    mismatches_sql = ", ".join(
        f"if(status != 'DIFFERENT' OR replica.{name} <=> synced.{name}, NULL, '{name}')"
        for name in columns
    )
    return (
        replica_df.join(synced_df, table.key, "full")
        .selectExpr("*", f"{status_sql} AS status")
        .withColumn(
            "differing_columns", F.expr(f"array_compact(array({mismatches_sql}))")
        )
        .select(table.key, "status", "differing_columns", "sync_id")
    )
