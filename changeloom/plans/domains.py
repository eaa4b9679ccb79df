"""The four domain jobs: bronze merge, history, gold, then data tests and a row count check."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from changeloom.bronze.loading import merge_tables, get_unmerged_feeds
from changeloom.marts import gold
from changeloom.quality.counts import enforce_min_row_counts
from changeloom.quality.data_tests import (
    WARN,
    DataTest,
    describe_failures,
    not_null,
    primary_key,
    relationship,
    run_tests,
)
from changeloom.runs import Run
from changeloom.schema import SourceTable, get_domain_tables
from changeloom.session import run_concurrently, scratch_scope
from changeloom.sources.feeds import Feeds
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS = "audit/test_results"


def run_and_record_tests(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    run: Run,
) -> list[str]:
    """Run tests, store the results, and return one message per error. No rows are removed."""
    results = warehouse.table(TEST_RESULTS)
    results.append(
        run_tests(tables, tests).withColumn("tested_at", run.time), run.label
    )
    errors = describe_failures(results.written_by(run.label))
    for error in errors:
        log.warning("Data test failed: %s", error)
    return errors


@dataclass(frozen=True)
class DomainJob:
    """The job for one business domain. Every step is idempotent for a given run.

    Attributes:
        marts: The functions that refresh its gold tables and journals, with the main mart first.
        tests: Data tests to run on top of the primary key tests on replicas and open versions.
    """

    name: str
    marts: Mapping[str, Callable[[Warehouse, Run], Table]]
    tests: Sequence[DataTest]

    @property
    def sources(self) -> tuple[SourceTable, ...]:
        return get_domain_tables(self.name)

    @property
    def main_mart(self) -> str:
        return next(iter(self.marts))

    def run(self, feeds: Feeds, warehouse: Warehouse, run: Run) -> list[str]:
        """Run all steps for the unmerged files and return any data test errors."""
        self.load_bronze(
            get_unmerged_feeds(feeds, warehouse, self.sources, self.name, run),
            warehouse,
            run,
        )
        self.load_silver(warehouse, run)
        self.load_gold(warehouse, run)
        errors = self.verify(warehouse, run)
        warehouse.mark_finished(self.name, run)
        return errors

    def load_bronze(self, feeds: Feeds, warehouse: Warehouse, run: Run) -> None:
        """Merge the feeds into the domain's replicas, parent tables first."""
        merge_tables(feeds, warehouse, self.sources, run)

    def load_silver(self, warehouse: Warehouse, run: Run) -> None:
        """Update the domain's history tables from their replicas."""
        warehouse.update_history(self.sources, run)

    def load_gold(self, warehouse: Warehouse, run: Run) -> None:
        """Refresh the domain's gold tables concurrently."""
        jobs = (partial(refresh, warehouse, run) for refresh in self.marts.values())
        with scratch_scope(warehouse.spark):
            run_concurrently(warehouse.spark, jobs)

    def verify(self, warehouse: Warehouse, run: Run) -> list[str]:
        """Run the data tests and return their errors. Raise if any replica is empty."""
        tables = {name: warehouse.table(name).read() for name in self.marts}
        tests = [*self.tests]
        for source in self.sources:
            layers = {"bronze": warehouse.current(source)}
            if source.tracked:
                layers["silver"] = warehouse.history(source).open_versions()
            for layer, df in layers.items():
                tables[name := f"{layer}/{source.name.lower()}"] = df
                tests += primary_key(name, source.key)
        step = run.step(self.name)
        errors = run_and_record_tests(warehouse, tables, tests, step)

        # Reuse the replica row counts computed by the primary key tests.
        results = warehouse.table(TEST_RESULTS).written_by(step.label)
        row_counts = results.filter(
            "test_kind = 'unique' AND source_table LIKE 'bronze/%'"
        )
        source = "upper(substring_index(source_table, '/', -1)) AS source_table"
        enforce_min_row_counts(
            row_counts.selectExpr(source, "rows_seen AS row_count", "1 AS minimum")
        )
        return errors


ORDERS_DOMAIN = DomainJob(
    "orders",
    marts={
        "gold/fct_orders": gold.refresh_order_fact,
        "gold/fct_order_items": gold.append_line_fact,
        "gold/dim_customers": gold.rebuild_customer_dimension,
        "gold/dim_products": gold.rebuild_product_dimension,
    },
    tests=(
        *not_null("bronze/customers", "email", severity=WARN),
        *not_null("bronze/orders", "customer_id"),
        *not_null("bronze/order_items", "order_id", "product_id"),
        *relationship("bronze/orders", "customer_id", "bronze/customers"),
        *relationship("bronze/order_items", "order_id", "bronze/orders"),
        *relationship("bronze/order_items", "product_id", "bronze/products"),
        *primary_key("gold/dim_customers", "customer_id"),
        *primary_key("gold/dim_products", "product_id"),
        *primary_key("gold/fct_orders", "order_id"),
        *primary_key("gold/fct_order_items", "order_item_id"),
        *relationship("gold/fct_orders", "customer_id", "gold/dim_customers"),
        *relationship("gold/fct_order_items", "order_id", "gold/fct_orders"),
        *relationship("gold/fct_order_items", "product_id", "gold/dim_products"),
    ),
)
ERP_DOMAIN = DomainJob(
    "erp",
    marts={"gold/fct_payroll_summary": gold.refresh_payroll_summary},
    tests=(
        *not_null("bronze/erp_payroll_lines", "employee_id"),
        *primary_key("gold/fct_payroll_summary", "run_month", "dept_code"),
    ),
)
CRM_DOMAIN = DomainJob(
    "crm",
    marts={"gold/fct_opportunity_summary": gold.refresh_opportunity_summary},
    tests=primary_key("gold/fct_opportunity_summary", "region", "stage"),
)
INVENTORY_DOMAIN = DomainJob(
    "inventory",
    marts={
        "gold/fct_inventory_position": gold.refresh_stock_position,
        "silver/movement_journal": gold.append_movement_journal,
    },
    tests=(
        *primary_key("gold/fct_inventory_position", "wh_code", "sku_code"),
        *primary_key("silver/movement_journal", "mov_id"),
    ),
)

DOMAINS = {
    job.name: job for job in (ORDERS_DOMAIN, ERP_DOMAIN, CRM_DOMAIN, INVENTORY_DOMAIN)
}
