"""Data tests for the views and journals between bronze and gold, as exposed to SQL users."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom import schema
from changeloom.plans.views import get_view_definitions
from changeloom.quality.data_tests import DataTest, primary_key, relationship, run_tests
from changeloom.runs import Run
from changeloom.session import create_literal_df
from changeloom.warehouse import Warehouse

MODEL_TESTS = "audit/model_tests"
STAGING = "staging"
INTERMEDIATE = "intermediate"
REPORT = "report"


@dataclass(frozen=True)
class Model:
    """A published view with one row per source id, and the parent staging tables it references."""

    layer: str
    source: schema.SourceTable
    view: str
    parents: tuple[schema.SourceTable, ...] = ()

    @property
    def tests(self) -> list[DataTest]:
        fk_tests = (
            relationship(self.view, p.key, _get_view_name("stg", p))
            for p in self.parents
        )
        return sum(fk_tests, primary_key(self.view, self.source.key))


def _get_view_name(prefix: str, table: schema.SourceTable) -> str:
    return f"{prefix}_{table.name.lower()}"


_STAGED_PARENTS = {
    schema.ORDERS: (schema.CUSTOMERS,),
    schema.ORDER_ITEMS: (schema.ORDERS, schema.PRODUCTS),
}
MODELS = (
    *(
        Model(
            STAGING, table, _get_view_name("stg", table), _STAGED_PARENTS.get(table, ())
        )
        for table in schema.SOURCE_TABLES
        if table not in (schema.CATEGORIES, schema.ERP_PAYROLL_RUNS)
    ),
    *(
        Model(INTERMEDIATE, table, _get_view_name("int", table))
        for table in schema.HISTORY_TABLES
        if table is not schema.INV_SKU
    ),
    Model(INTERMEDIATE, schema.ORDER_ITEMS, "fct_order_items"),
    Model(INTERMEDIATE, schema.ERP_PAYROLL_LINES, "silver_payroll_journal"),
    Model(INTERMEDIATE, schema.INV_STOCK_MOVEMENTS, "silver_movement_journal"),
    Model(REPORT, schema.INV_STOCK_MOVEMENTS, "rpt_stock_orders"),
)


def verify_models(
    warehouse: Warehouse, run: Run, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Test the models, then store and return one result row per model. No rows are removed."""
    definitions = get_view_definitions(warehouse, run.at.date())
    views = {model.view: definitions[model.view]() for model in models}
    results = run_tests(views, [test for model in models for test in model.tests])

    records = [
        {"view": m.view, "layer": m.layer, "source_table": m.source.name}
        for m in models
    ]
    models_df = create_literal_df(
        warehouse.spark, records, "view string, layer string, source_table string"
    )
    is_pk_test = "test_kind != 'relationships'"
    report = (
        models_df.join(results.withColumnRenamed("source_table", "view"), "view")
        .groupBy(run.time.alias("run_at"), "layer", "source_table")
        .agg(
            F.expr(f"sum(if({is_pk_test}, rows_seen, 0)) AS row_count"),
            F.expr(f"sum(if({is_pk_test}, failures, 0)) AS key_failures"),
            F.expr(f"sum(if({is_pk_test}, 0, failures)) AS orphans"),
            F.expr("if(sum(failures) = 0, 'PASS', 'ERROR') AS outcome"),
        )
    )
    audit_table = warehouse.table(MODEL_TESTS)
    audit_table.append(report, run.label)
    return audit_table.written_by(run.label)
