"""End-to-end jobs that each run against a new warehouse or lake and return their main result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changeloom.bronze.loading import split_load_windows, merge_tables
from changeloom.functions.money import WIDE_MONEY
from changeloom.marts import gold
from changeloom.operators.joins import union_all
from changeloom.plans.domains import (
    CRM_DOMAIN,
    ERP_DOMAIN,
    INVENTORY_DOMAIN,
    ORDERS_DOMAIN,
    DomainJob,
)
from changeloom.plans.hourly import HourlyRun, read_run_metadata
from changeloom.plans.lake import LAKE_TABLES, Lake, get_staging_name
from changeloom.plans.models import MODEL_TESTS, verify_models
from changeloom.plans.shared_reports import build_shared_reports
from changeloom.plans.smoke import SMOKE_CHECK_TABLES, run_smoke_checks
from changeloom.plans.views import get_view_definitions
from changeloom.plans.write_back import merge_and_write_back
from changeloom.runs import REPLAY_TIMES, REPORT_RUN
from changeloom.schema import SOURCE_TABLES
from changeloom.session import run_concurrently, new_scratch_path
from changeloom.sources.feeds import Feeds
from changeloom.warehouse import Warehouse

# The column summed to compute each shared report's control total.
CONTROL_TOTALS = {
    "rpt_order_line_detail": "line_total",
    "rpt_open_orders": "total_amount",
    "rpt_customer_order_totals": "sum_order_totals",
}


def orders_domain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the orders dimensions and facts from change feeds; return the order fact."""
    return _build_main_mart(ORDERS_DOMAIN, Feeds(spark, data_dir))


def orders_domain_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders job twice on the same tables; return the final order fact."""
    warehouse = Warehouse.scratch(spark)
    for run, window_feeds in split_load_windows(
        Feeds(spark, data_dir), REPLAY_TIMES[-2:]
    ):
        ORDERS_DOMAIN.run(window_feeds, warehouse, run)
    return warehouse.table(ORDERS_DOMAIN.main_mart).read()


def recalc_write_back_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three merges, each with a write-back; return the order fact and staged payroll lines."""
    warehouse = Warehouse.scratch(spark)
    for run, window_feeds in split_load_windows(Feeds(spark, data_dir)):
        fact = merge_and_write_back(window_feeds, warehouse, run)
    lines = get_view_definitions(warehouse, REPORT_RUN.at.date())[
        "stg_erp_payroll_lines"
    ]()
    orders = fact.read().selectExpr(
        "'fct_orders'", "order_id", "status", "total_amount"
    )
    payroll = lines.selectExpr(
        "'stg_payroll_lines'", "line_id", "run_status", "gross_pay"
    )
    combined = orders.union(payroll).toDF("model", "row_id", "status", "amount")
    return combined.withColumn("amount", combined.amount.cast(WIDE_MONEY))


def model_tests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test results for all staging, intermediate and report models for each of two runs."""
    warehouse = Warehouse.scratch(spark)
    journal_writers = (
        gold.append_line_fact,
        gold.append_payroll_journal,
        gold.append_movement_journal,
    )
    for run, window_feeds in split_load_windows(
        Feeds(spark, data_dir), REPLAY_TIMES[-2:]
    ):
        merge_tables(window_feeds, warehouse, SOURCE_TABLES, run)
        update_history = partial(warehouse.update_history, SOURCE_TABLES, run)
        run_concurrently(
            spark,
            [
                update_history,
                *(partial(append, warehouse, run) for append in journal_writers),
            ],
        )
        verify_models(warehouse, run)
    return warehouse.table(MODEL_TESTS).read()


def erp_domain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payroll job from raw envelopes; return the summary by month and department."""
    return _build_main_mart(ERP_DOMAIN, Feeds(spark, data_dir))


def crm_domain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CRM job from raw envelopes; return the opportunity summary by region and stage."""
    return _build_main_mart(CRM_DOMAIN, Feeds(spark, data_dir))


def inventory_domain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory job from change feeds; return the stock position per warehouse and SKU."""
    return _build_main_mart(INVENTORY_DOMAIN, Feeds(spark, data_dir))


def common_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders job and shared reports; return each report's row count and control total."""
    warehouse = Warehouse.scratch(spark)
    ORDERS_DOMAIN.run(Feeds(spark, data_dir), warehouse, REPORT_RUN)
    return union_all(
        report.selectExpr(
            f"'{name}' AS model",
            "count(*) AS row_count",
            f"coalesce(sum(CAST({CONTROL_TOTALS.get(name, 0)} AS {WIDE_MONEY})), 0) AS amount",
        )
        for name, report in build_shared_reports(warehouse, REPORT_RUN).items()
    )


def hourly_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds, run all domains and the shared reports; return the run metadata."""
    warehouse = Warehouse.scratch(spark)
    HourlyRun(Feeds(spark, data_dir), warehouse, REPORT_RUN).execute()
    return read_run_metadata(warehouse).select(
        "domain_name", "layer", "rows_loaded", "run_id", "status"
    )


def operations_smoke_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test procedures, listings and functions with safe arguments; return a row per check."""
    return run_smoke_checks(
        Feeds(spark, data_dir).snapshot(SMOKE_CHECK_TABLES), REPORT_RUN
    )


def lake_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake's silver layer from the four order feeds; return the union of its tables."""
    lake = _build_silver_lake(Feeds(spark, data_dir))
    silver_rows = union_all(
        lake.silver(t).selectExpr(
            f"'{get_staging_name(t)}' AS silver_table", f"{t.key} AS row_id", "*"
        )
        for t in LAKE_TABLES
    )
    return silver_rows.select(
        "silver_table", "row_id", "seqno", "commit_ts", "load_dt", "line_total"
    )


def lake_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake's dimensions and order fact from its silver layer; return the fact."""
    lake = _build_silver_lake(Feeds(spark, data_dir))
    lake.build_gold()
    return lake.table("gold/fct_orders").read()


def _build_main_mart(domain: DomainJob, feeds: Feeds) -> DataFrame:
    warehouse = Warehouse.scratch(feeds.spark)
    domain.run(feeds, warehouse, REPORT_RUN)
    return warehouse.table(domain.main_mart).read().drop("updated_at")


def _build_silver_lake(feeds: Feeds) -> Lake:
    lake = Lake(feeds.spark, new_scratch_path(feeds.spark, "lake"))
    lake.build_silver(
        REPORT_RUN.at.date(), {t: feeds.path(t.feed) for t in LAKE_TABLES}
    )
    return lake
