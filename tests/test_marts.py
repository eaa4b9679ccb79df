"""Tests for incremental fact tables, listings and document exports."""

import json
from datetime import date
from xml.etree import ElementTree

import pytest

from changeloom import schema
from changeloom.bronze.loading import backfill, merge_tables
from changeloom.marts import gold, listings, queries
from changeloom.marts.calendar import build_calendar
from changeloom.marts.documents import (
    CustomerDocuments,
    order_json,
    order_xml,
    build_warehouse_move_elements,
)
from changeloom.marts.exports import (
    write_customer_json,
    write_order_json,
    write_order_xml,
    write_warehouse_xml,
)
from changeloom.marts.orders import (
    first_orders,
    aggregate_line_totals,
    build_order_fact,
)
from changeloom.operators import lists
from changeloom.runs import Run
from changeloom.sources.feeds import FilteredTables
from tests.builders import (
    assert_same_rows,
    make_change,
    at_hour,
    collect_sorted_rows,
    run_at,
)

ORDER_SOURCES = [schema.CUSTOMERS, schema.ORDERS, schema.ORDER_ITEMS]


def read_output_lines(output_dir):
    return [
        line
        for file in output_dir.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]


def test_restated_order_fact_matches_full_rebuild(awkward, warehouse):
    for run in backfill(awkward.feeds, warehouse, ORDER_SOURCES):
        warehouse.update_history(ORDER_SOURCES, run)
        fact_table = gold.refresh_order_fact(warehouse, run, restate=True)
    orders_df = warehouse.history(schema.ORDERS).open_versions()
    rebuilt_df = build_order_fact(
        orders_df,
        first_orders(orders_df),
        warehouse.history(schema.CUSTOMERS).open_versions(),
        aggregate_line_totals(warehouse.current(schema.ORDER_ITEMS)),
    )
    assert_same_rows(fact_table.read(), rebuilt_df)


def test_reassigned_order_updates_repeat_flags_for_both_customers(inbox, warehouse):
    def make_order_update(row_id, customer_id, day, at=0, **overrides):
        values = {
            "customer_id": customer_id,
            "order_date": date(2025, 1, day),
            **overrides,
        }
        return make_change(schema.ORDERS, row_id, "U", at, **values)

    inbox.add(
        schema.ORDERS,
        make_order_update(1, 10, 1),
        make_order_update(2, 10, 2),
        make_order_update(3, 10, 3),
        make_order_update(4, 20, 4),
    )
    inbox.add(schema.ORDERS, make_order_update(1, 20, 1, at=1.5, notes="moved"))
    for run in backfill(
        inbox.feeds, warehouse, ORDER_SOURCES, [at_hour(1), at_hour(2)]
    ):
        warehouse.update_history(ORDER_SOURCES, run)
        fact_table = gold.refresh_order_fact(warehouse, run, restate=True)
    rewritten_rows = collect_sorted_rows(
        fact_table.written_by(run.label), "order_id", "is_repeat_customer"
    )
    assert rewritten_rows == [(1, False), (2, False), (4, True)]


def test_out_of_order_run_defers_changes_to_next_run(inbox, warehouse):
    for amount, hour in enumerate((2, 1, 3)):
        if hour < 3:
            inbox.put(schema.ORDERS, 1, "U", amount, total_amount=amount)
        merge_tables(inbox.feeds, warehouse, ORDER_SOURCES, run_at(hour))
        warehouse.update_history(ORDER_SOURCES, run_at(hour))
        fact_table = gold.refresh_order_fact(warehouse, run_at(hour))
    versions_df = warehouse.history(schema.ORDERS).versions()
    assert collect_sorted_rows(versions_df, "hour(valid_from)", "hour(valid_to)") == [
        (2, 3),
        (3, None),
    ]
    assert collect_sorted_rows(fact_table.read(), "total_amount") == [(1,)]


def test_fact_refresh_catches_up_after_missed_run_and_rewrites_only_changed_orders(
    inbox, warehouse
):
    inbox.add(
        schema.ORDERS, *(make_change(schema.ORDERS, row_id) for row_id in (1, 2, 3))
    )
    inbox.put(schema.ORDER_ITEMS, 1, order_id=1)
    inbox.put(schema.ORDER_ITEMS, 1, "U", 1.5, order_id=2)
    for run in backfill(
        inbox.feeds, warehouse, ORDER_SOURCES[1:], [at_hour(1), at_hour(2), at_hour(3)]
    ):
        if run.at != at_hour(2):
            fact_table = gold.refresh_order_totals_fact(warehouse, run)
    assert collect_sorted_rows(
        fact_table.read(), "order_id", "line_count", "hour(updated_at)"
    ) == [
        (1, 0, 3),
        (2, 1, 3),
        (3, 0, 1),
    ]


def test_line_totals_apply_each_replica_write_exactly_once(inbox, warehouse):
    replica = warehouse.replica(schema.ORDER_ITEMS)
    for hour, label in enumerate(
        ("scheduled run", "stream batch", "procedure"), start=1
    ):
        inbox.put(schema.ORDER_ITEMS, 1, "U", hour, quantity=hour)
        replica.merge(
            inbox.feeds.changes(schema.ORDER_ITEMS), Run(at_hour(hour), label)
        )
        if label != "stream batch":
            gold.refresh_line_totals(warehouse)
    assert collect_sorted_rows(gold.refresh_line_totals(warehouse).read()) == [
        (1, 1, 3, 30)
    ]


def test_calendar_uses_iso_weeks_and_sunday_based_day_of_week(spark):
    calendar_df = build_calendar(spark, date(2024, 12, 29), date(2024, 12, 30))
    assert collect_sorted_rows(
        calendar_df, "date_sk", "year_week", "day_name", "day_of_week", "is_weekend"
    ) == [
        (20241229, "2024-W52", "Sunday", 0, True),
        (20241230, "2025-W01", "Monday", 1, False),
    ]


def test_calendar_join_preserves_all_orders(spark, inbox):
    for row_id, year in enumerate((2019, 2025, 2036)):
        inbox.put(schema.ORDERS, row_id, order_date=date(year, 6, 1))
    assert collect_sorted_rows(
        queries.orders_by_calendar_day(spark, inbox.root), "sum(order_count)"
    ) == [(3,)]


def test_search_parameters_are_safe_from_sql_injection(inbox):
    # These SQL injection payloads are synthetic test data.
    status = "x' OR '1'='1"
    sort = "order_id; DROP TABLE orders"
    inbox.put(schema.CUSTOMERS, 1)
    inbox.put(schema.ORDERS, 1)
    for row_id, day in ((2, 1), (3, 2), (4, 2)):
        inbox.put(schema.ORDERS, row_id, status=status, order_date=date(2025, 1, day))
    result_df = listings.find_orders(
        listings.materialize_searchable_orders(inbox.feeds), status, sort=sort
    )
    assert collect_sorted_rows(result_df, "row_no", "order_id") == [
        (1, 3),
        (2, 4),
        (3, 2),
    ]


def test_order_json_optionally_keeps_null_fields(inbox):
    for table in (schema.PRODUCTS, schema.ORDERS, schema.ORDER_ITEMS):
        inbox.put(table, 1)
    for keep_nulls in (False, True):
        (line,) = json.loads(order_json(inbox.feeds, keep_nulls).first().lines_json)
        assert ("line_total" in line) == keep_nulls


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Reduce the block size so small documents span multiple blocks, as very large ones do."""
    monkeypatch.setattr(lists, "BLOCK_BITS", 1)


@pytest.mark.usefixtures("tiny_blocks")
def test_export_writes_one_json_line_per_customer_with_complete_arrays(
    awkward, tmp_path
):
    documents = CustomerDocuments.of(awkward.feeds).materialized()
    write_customer_json(documents, str(tmp_path / "out"))
    actual = [
        (
            doc["customer"]["customer_id"],
            [order["order_id"] for order in doc["orders"]],
            [item["order_item_id"] for item in doc["items"]],
        )
        for doc in map(json.loads, read_output_lines(tmp_path / "out"))
    ]
    id_columns = ("customer_id", "order_list.order_id", "item_list.order_item_id")
    assert sorted(actual) == collect_sorted_rows(documents.profiles(), *id_columns)


def test_export_excludes_deleted_customer_with_orphaned_orders(inbox, tmp_path):
    inbox.put(schema.CUSTOMERS, 1, "D")
    inbox.add(
        schema.ORDERS, *(make_change(schema.ORDERS, row_id) for row_id in range(5))
    )
    write_customer_json(CustomerDocuments.of(inbox.feeds), str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == []


@pytest.mark.usefixtures("tiny_blocks")
def test_exported_orders_match_query_results(awkward, tmp_path):
    write_order_json(awkward.feeds, str(tmp_path / "json"))
    json_docs = map(json.loads, read_output_lines(tmp_path / "json"))
    rows = order_json(awkward.feeds).collect()
    assert {doc["order_id"]: doc["lines"] for doc in json_docs} == {
        row[0]: json.loads(row[2]) for row in rows
    }

    write_order_xml(awkward.feeds, str(tmp_path / "xml"))
    xml_docs = map(ElementTree.canonicalize, read_output_lines(tmp_path / "xml"))
    rows = order_xml(awkward.feeds).collect()
    assert sorted(xml_docs) == sorted(
        ElementTree.canonicalize(row.order_xml) for row in rows
    )


def test_documents_can_be_filtered_by_id(spark, awkward):
    all_rows = collect_sorted_rows(order_json(awkward.feeds).filter("line_count > 0"))
    ids_df = spark.createDataFrame([all_rows[0][:1]] * 2, "order_id bigint")
    assert (
        collect_sorted_rows(order_json(FilteredTables(awkward.feeds, ids_df)))
        == all_rows[:1]
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_export_writes_one_well_formed_xml_document_per_warehouse(inbox, tmp_path):
    reasons = ["a > b", "", "two\nlines", "<&>", *map(str, range(300))]
    warehouses = schema.INV_WAREHOUSES
    movements = schema.INV_STOCK_MOVEMENTS
    inbox.add(warehouses, make_change(warehouses, 1), make_change(warehouses, 2))
    inbox.put(schema.INV_SKU, 1)
    inbox.add(
        movements,
        *(
            make_change(movements, row_id, reason=reason)
            for row_id, reason in enumerate(reasons)
        ),
    )
    output_dir = tmp_path / "xml"
    write_warehouse_xml(
        build_warehouse_move_elements(inbox.feeds),
        inbox.feeds.current(warehouses),
        str(output_dir),
    )

    (populated_doc_path,), (empty_doc_path,) = (
        output_dir.glob(f"wh_id={wh_id}/part-*") for wh_id in (1, 2)
    )
    assert [
        movement.findtext("Reason")
        for movement in ElementTree.parse(populated_doc_path).getroot()
    ] == reasons
    assert empty_doc_path.read_text() == "<Warehouse></Warehouse>"
