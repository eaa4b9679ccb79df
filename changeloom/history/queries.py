"""Predefined history jobs that read from a directory of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.audit import log_field_changes
from changeloom.bronze.loading import build_backfilled_history
from changeloom.history.change_log import rebuild_history, build_stage_intervals
from changeloom.operators.joins import union_all
from changeloom.runs import REPORT_RUN
from changeloom.schema import (
    CRM_OPPORTUNITIES,
    CUSTOMERS,
    ERP_EMPLOYEES,
    HISTORY_TABLES,
    ORDERS,
    PRODUCTS,
)
from changeloom.session import materialize
from changeloom.sources.feeds import Feeds, labelled
from changeloom.warehouse import Warehouse


def scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer versions after three snapshot runs. A delete closes the open version."""
    history = build_backfilled_history(Feeds(spark, data_dir), [CUSTOMERS]).history(
        CUSTOMERS
    )
    return history.versions().drop("seqno")


def scd2_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order versions after three snapshot runs. A delete leaves the version open."""
    history = build_backfilled_history(Feeds(spark, data_dir), [ORDERS]).history(ORDERS)
    return history.versions().drop("seqno")


def scd2_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions from all seven history tables after three snapshot runs."""
    warehouse = build_backfilled_history(Feeds(spark, data_dir), HISTORY_TABLES)
    columns = ("source_table", "row_id", "valid_from", "valid_to", "seqno")
    return union_all(
        labelled(warehouse.history(table).versions(), table).select(*columns)
        for table in HISTORY_TABLES
    )


def product_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full product history from the change log, including changes between snapshots."""
    versions = rebuild_history(Feeds(spark, data_dir).changes(PRODUCTS), PRODUCTS)
    return versions.select(
        "product_id", "version_no", "sku", *PRODUCTS.tracked, "valid_from", "valid_to"
    )


def opportunity_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opportunity's sales stage history, with the days spent in each stage."""
    return build_stage_intervals(
        materialize(Feeds(spark, data_dir).changes(CRM_OPPORTUNITIES))
    )


def employee_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the field-level audit trail of employees, partitioned by date."""
    changes = materialize(Feeds(spark, data_dir).changes(ERP_EMPLOYEES))
    return log_field_changes(
        Warehouse.scratch(spark), changes, ERP_EMPLOYEES, REPORT_RUN
    ).read()
