"""Secondary ingestion path: periodic syncs that append changed rows but do not capture deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.json import (
    build_object_schema,
    cast_variant,
    read_fields,
    with_parsed_json,
)
from changeloom.operators.latest import get_latest_per_key
from changeloom.schema import (
    CRM_ACCOUNTS,
    CUSTOMERS,
    ERP_EMPLOYEES,
    ORDERS,
    PRODUCTS,
    SourceTable,
)
from changeloom.sources.envelopes import case_by_source_sql
from changeloom.storage.incremental import accumulate
from changeloom.storage.table import Table

SYNCED_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ERP_EMPLOYEES, CRM_ACCOUNTS)
RECORD_ORDER = ("sync_id", "emitted_at", "record_id")


def load_syncs(records_df: DataFrame, root: str) -> DataFrame:
    """Append new records to `<root>/history` and merge them incrementally into `<root>/latest`.

    Returns the latest record per source table and row ID, with its record and sync counts.
    """
    spark = records_df.sparkSession
    history_table = get_sync_history_table(spark, f"{root}/history")
    latest_table = Table(spark, f"{root}/latest", keys=["row_id", "source_table"])
    append_syncs(history_table, records_df)
    updates_df = _get_latest_per_sync(
        history_table.written_after(latest_table.last_label())
    )
    measures = {"last": F.max, "record_count": F.sum, "syncs": _collect_array_union}
    accumulate(latest_table, updates_df, measures, history_table.last_label())
    return latest_table.read().select(
        "source_table",
        "row_id",
        "last.record_id",
        "last.sync_id",
        "last.payload",
        "record_count",
        F.size("syncs").cast("long").alias("sync_count"),
    )


def get_sync_history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of all synced records, partitioned by source table and sync ID."""
    return Table(spark, path, ["record_id"], partition_by=["source_table", "sync_id"])


def append_syncs(history_table: Table, records_df: DataFrame) -> None:
    """Append records not yet in the history table, even if their sync spans several files."""
    if history_table.exists():
        existing_df = history_table.read(among=records_df.select("record_id"))
        records_df = records_df.join(existing_df, "record_id", "left_anti")
    label = f"load-{history_table.versions.count() + 1}"
    history_table.append(
        records_df.hint("rebalance", *history_table.partition_by), label
    )


def get_latest_synced_rows(records_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest synced version of each row in a table, with typed columns and `sync_id`."""
    table_records_df = records_df.filter(F.col("source_table") == table.name)
    typed_df = with_parsed_json(
        table_records_df, "payload", build_object_schema(table.fields), "_json"
    ).selectExpr(*RECORD_ORDER, *read_fields("_json", table.fields))
    latest_df = get_latest_per_key(
        typed_df.filter(f"{table.key} IS NOT NULL"), [table.key], RECORD_ORDER
    )
    return latest_df.select(*table.columns, "sync_id")


def _get_latest_per_sync(records_df: DataFrame) -> DataFrame:
    """Return each row's latest record per sync as `last`, dropping unknown tables and bad IDs."""
    key_fields = {table: table.fields[0] for table in SYNCED_TABLES}
    id_exprs = {
        table: cast_variant(f"_json.{key.source_name}", key.type)
        for table, key in key_fields.items()
    }
    latest_record = F.max(F.struct(*RECORD_ORDER, "payload"))
    return (
        with_parsed_json(
            records_df, "payload", build_object_schema(key_fields.values()), "_json"
        )
        .withColumn("row_id", F.expr(case_by_source_sql(id_exprs)))
        .filter("row_id IS NOT NULL")
        .groupBy("row_id", "source_table", "sync_id")
        .agg(latest_record.alias("last"), F.count("*").alias("record_count"))
        .withColumn("syncs", F.array("sync_id"))
    )


def _collect_array_union(arrays: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))
