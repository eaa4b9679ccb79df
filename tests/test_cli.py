"""Tests for CLI commands as invoked by a scheduler or user."""

import runpy
import shlex
from datetime import datetime
from pathlib import Path

import pytest

from changeloom import cli, schema
from changeloom.quality.counts import MinimumRowCountError
from changeloom.quality.data_tests import DataTestError
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse
from tests.builders import (
    FeedFolder,
    call,
    make_change,
    collect_sorted_rows,
    run_at,
    write_parquet,
)

AT = "--at 2025-01-02T03:00"


@pytest.fixture(scope="module")
def run(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield lambda command: cli.main(shlex.split(command))


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = FeedFolder(spark, tmp_path_factory.mktemp("feeds"))
    for table in schema.SOURCE_TABLES:
        # The email address is synthetic test data.
        folder.put(table, 1, email="someone@example.com", status="Open")
    folder.deliver(schema.CALLS, [call(1, "update_cost", sku_id=1, amount=-1)])
    return folder.root


@pytest.fixture(scope="module")
def loaded(run, feeds, tmp_path_factory):
    """Return the root path of a warehouse populated by one hourly run."""
    root = tmp_path_factory.mktemp("warehouse")
    run(f"hourly --feeds {feeds} --warehouse {root} {AT}")
    return root


@pytest.fixture
def result(run, spark, tmp_path_factory):
    def run_and_read_output(command):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        run(f"{command} --output {output_path}")
        return spark.read.parquet(str(output_path))

    return run_and_read_output


def test_run_time_with_offset_is_converted_to_utc():
    assert cli.run_time("2025-01-01T02:00+02:00") == datetime(2025, 1, 1)


@pytest.mark.parametrize(
    "line", ["", "run-domain sales", "hourly --feeds x", "query nothing"]
)
def test_invalid_commands_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2


def test_sql_command_exposes_all_layers_and_functions(result, loaded):
    statement = """
        SELECT format_money(gross_revenue), order_line_count(order_id), i.order_value_tier,
            day_name, days_open, (SELECT count(*) FROM audit_runs WHERE status = 'SUCCESS') AS runs,
            (SELECT max(net_pay) FROM stg_erp_payroll_lines) AS net_pay
        FROM fct_orders f JOIN int_orders i USING (order_id) JOIN rpt_open_orders USING (order_id)
        JOIN silver_orders USING (order_id) JOIN dim_date ON calendar_date = f.order_date"""
    (row,) = collect_sorted_rows(result(f'sql "{statement}" --warehouse {loaded} {AT}'))
    assert (*row[:-1], float(row[-1])) == ("$10.00", 1, "LOW", "Wednesday", 1, 12, 9.2)


def test_warehouse_coverage_matches_coverage_computed_from_feeds(result, feeds, loaded):
    columns = ("layer", "source_table", "row_count", "coverage_pct")
    actual_df = result(f"coverage --feeds {feeds} --warehouse {loaded}")
    expected_df = result(f"query layer_coverage --feeds {feeds}")
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


def test_validation_commands_on_loaded_warehouse(run, result, feeds, loaded, capsys):
    run(f"validate --warehouse {loaded}")
    assert "$10.00" in capsys.readouterr().out
    with pytest.raises(MinimumRowCountError):
        run(f"validate --warehouse {loaded} --minimum 2")
    assert result(f"constraints --warehouse {loaded}").isEmpty()
    reconciliation_df = result(f"reconcile-paths --feeds {feeds} --warehouse {loaded}")
    assert reconciliation_df.filter("status = 'MISSING'").count() == 15


def test_monitor_logs_load_events_and_reports_freshness(spark, result, feeds, loaded):
    audit_df = result(f"monitor --feeds {feeds} --warehouse {loaded} {AT}")
    assert (
        collect_sorted_rows(audit_df, "row_count", "run_ts")
        == [(1, datetime(2025, 1, 2, 3))] * 7
    )
    assert Warehouse(spark, str(loaded)).table("audit/load_events").read().count() == 7


def test_smoke_and_reports_commands_leave_tables_unchanged(run, loaded):
    files_before = set(loaded.rglob("*"))
    run(f"smoke --warehouse {loaded} {AT}")
    run(f"reports --warehouse {loaded} {AT}")
    assert set(loaded.rglob("*")) == files_before


def test_procedure_calls_are_applied_to_warehouse(result, feeds, loaded):
    report_df = result(f"call update_cost --feeds {feeds} --warehouse {loaded} {AT}")
    assert collect_sorted_rows(report_df) == [(1, 1, "negative", 10)]


@pytest.mark.parametrize(
    "kind", ["order-json", "order-xml", "customer-json", "warehouse-xml"]
)
def test_documents_are_exported(run, loaded, tmp_path, kind):
    run(f"export {kind} --warehouse {loaded} --target {tmp_path}/out --ids 1 2")
    assert any(file.stat().st_size for file in tmp_path.rglob("part-*"))


def test_check_models_write_back_and_audit_changes_commands(run, result, feeds, loaded):
    report_df = result(f"check-models --warehouse {loaded} {AT} --strict")
    assert collect_sorted_rows(report_df, "row_count", "outcome") == [(1, "PASS")] * 23
    run(f"write-back --feeds {feeds} --warehouse {loaded} {AT}")
    run(f"audit-changes --warehouse {loaded} {AT}")
    assert len(list(loaded.glob("state/tasks/*"))) == 4


def test_undeclared_column_is_landed_and_can_be_backfilled(run, inbox, warehouse):
    file = Path(inbox.feeds.path(schema.INV_SKU.feed), "new.parquet")
    rows = [
        make_change(schema.INV_SKU, row_id, op, shelf_no=4)
        for row_id, op in ((1, "I"), (2, "D"))
    ]
    write_parquet(
        file, rows, f"{schema.FEED_SCHEMAS[schema.INV_SKU.feed]}, shelf_no int"
    )
    root = warehouse.root
    run(f"land --feeds {inbox.root} --target {root}/raw --state {root}/state")
    warehouse.replica(schema.INV_SKU).merge(
        inbox.feeds.changes(schema.INV_SKU), run_at(1)
    )
    column_args = "--table inv_sku --column shelf_no --column-type int"
    run(f"add-column --source {root}/raw --warehouse {root} {column_args}")
    assert collect_sorted_rows(
        warehouse.current(schema.INV_SKU), "sku_id", "shelf_no"
    ) == [(1, 4)]


def test_strict_run_fails_after_writing_tables(run, inbox, warehouse):
    for table in schema.get_domain_tables("inventory"):
        inbox.put(table, 2)
    with pytest.raises(DataTestError):
        run(
            f"run-domain inventory --feeds {inbox.root} --warehouse {warehouse.root} {AT} --strict"
        )
    assert warehouse.table("gold/fct_inventory_position").read().count() == 1


def test_land_compact_stream_and_sync_commands(run, spark, feeds, tmp_path):
    run(f"land --feeds {feeds} --target {tmp_path}/raw --state {tmp_path}/state")
    run(f"compact --target {tmp_path}/raw")
    (folder,) = Table(spark, f"{tmp_path}/raw").folders()
    assert spark.read.parquet(folder).count() == 13

    run(f"stream bronze_orders --feeds {feeds} --warehouse {tmp_path}")
    assert Warehouse(spark, str(tmp_path)).current(schema.ORDERS).count() == 1
    run(f"sync --feeds {feeds} --target {tmp_path}/sync")
    assert Table(spark, f"{tmp_path}/sync/latest").read().isEmpty()


def test_lake_pipeline_from_source_files_to_gold(run, spark, tmp_path):
    source = tmp_path / "source"
    lake = tmp_path / "lake"
    for table in schema.get_domain_tables("orders")[1:]:
        file = Path(source, "sales", table.name.lower(), "a.parquet")
        write_parquet(file, [make_change(table, 1)], schema.FEED_SCHEMAS[table.feed])
    for _ in range(2):
        run(f"lake-ingest --source {source} --lake {lake}")
        run(f"lake-silver --lake {lake} {AT}")
        run(f"lake-gold --lake {lake}")
    fact_df = spark.read.parquet(f"{lake}/gold/fct_orders")
    assert collect_sorted_rows(fact_df, "order_id", "total_items", "gross_revenue") == [
        (1, 1, 10)
    ]


def test_lake_catalog_handles_new_rows_and_schema_evolution(run, spark, tmp_path):
    ddl = schema.FEED_SCHEMAS[schema.ORDERS.feed]
    for hour, file_schema in enumerate((ddl, f"{ddl}, channel string")):
        rows = [make_change(schema.ORDERS, 1, at=hour, channel="web")]
        write_parquet(tmp_path / f"source/orders/{hour}.parquet", rows, file_schema)
        run(
            f"lake-catalog --source {tmp_path}/source --lake {tmp_path}/lake --database shop"
        )
    assert spark.table("shop.raw_orders").count() == 2
    assert collect_sorted_rows(
        spark.table("shop.gold_fct_orders"), "order_id", "channel"
    ) == [(1, "web")]


def test_bulk_load_and_extract_round_trip(run, spark, feeds, tmp_path):
    run(
        f"bulk-load --source {feeds}/cdc_orders.parquet --connection {tmp_path}/db --table orders"
    )
    for mode, option in (("full", "--range-column"), ("incremental", "--mark-column")):
        extract_args = f"--target {tmp_path}/{mode} {option} order_id"
        run(f"extract --source {tmp_path}/db --table orders {extract_args} {AT}")
    full_extract_df = spark.read.parquet(f"{tmp_path}/full/whole")
    for df in (full_extract_df, Table(spark, f"{tmp_path}/incremental/rows").read()):
        assert collect_sorted_rows(df, "order_id", "CAST(ingest_date AS string)") == [
            (1, "2025-01-02")
        ]


def test_readme_library_example_runs(spark, feeds, tmp_path, monkeypatch):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = readme.split("```python")[1].split("```")[0]
    script = tmp_path / "example.py"
    script.write_text(
        example.replace("/data/feeds", feeds).replace("/data/wh", f"{tmp_path}/wh")
    )
    monkeypatch.setattr("changeloom.session.build_session", lambda: spark)
    script_globals = runpy.run_path(str(script))
    assert (
        script_globals["failed_tests"] == [] and script_globals["orders"].count() == 1
    )
