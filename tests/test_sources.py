"""Tests for envelope routing, raw landing, lake copies, database extracts and sync ingestion."""

import json
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from changeloom import schema
from changeloom.sources.database import Database, Extract, KeyRanges
from changeloom.sources.envelopes import parse_changes, route, select_valid_changes
from changeloom.sources.lake import copy_to_lake, read_combined
from changeloom.sources.landing import from_raw, land_new_files, get_raw_table, to_raw
from changeloom.sources.sync import load_syncs, get_sync_history_table
from tests.builders import (
    assert_same_rows,
    make_change,
    make_df,
    at_hour,
    collect_sorted_rows,
    run_at,
    write_parquet,
)

ORDERS_FEED = schema.ORDERS.feed
# Dummy URL and credentials; the tests never open a connection.
JDBC_URL = "jdbc:example://host/sales"
JDBC_LOGIN = {"user": "reader", "password": "made-up"}


def make_envelopes_df(spark, *payloads):
    rows = [
        (seqno, "I", at_hour(0), at_hour(0), payload)
        for seqno, payload in enumerate(payloads, start=1)
    ]
    return make_df(spark, rows, schema.FEED_SCHEMAS[schema.ENVELOPES])


def test_envelopes_are_parsed_per_source_or_quarantined(spark, warehouse):
    # All payloads are synthetic, including the malformed ones.
    payloads = (
        '{"RunId":"5","RunMonth":"2025-01","Status":"Draft","Extra":{"RunId":6}}',
        '{"RunId":5,"RunMonth":"2025-01","CreatedAt":"n/a"}',
        '{"ContactId":1,"AccountId":2,"Email":"e","FullName":"n","IsPrimary":true,'
        '"AccountCode":"c"}',
        '{"runid":5,"RunMonth":"2025-01"}',
        '{"RunId":5,"RunMonth":"2025-01","Sta',
    )
    store = warehouse.routed_envelopes("erp")
    routed_df = store.store(route(make_envelopes_df(spark, *payloads)), run_at(1))
    assert collect_sorted_rows(
        routed_df, "seqno", "source_table", "outcome", "row_id", "bad_field"
    ) == [
        (1, "ERP_PAYROLL_RUNS", "valid", 5, None),
        (2, "ERP_PAYROLL_RUNS", "invalid", None, "Status"),
        (3, "CRM_ACCOUNTS", "invalid", None, "Name"),
        (3, "CRM_CONTACTS", "valid", 1, None),
        (4, "NONE", "unrouted", None, None),
        (5, "NONE", "unrouted", None, None),
    ]
    payroll_runs_df = select_valid_changes(routed_df, schema.ERP_PAYROLL_RUNS)
    assert collect_sorted_rows(payroll_runs_df, *schema.ERP_PAYROLL_RUNS.columns) == [
        (5, "2025-01", "Draft", None)
    ]
    assert collect_sorted_rows(store.quarantine(), "seqno", "payload") == list(
        enumerate(payloads[1:], start=2)
    )


def test_routing_matches_escaped_field_names(spark):
    escaped_df = make_envelopes_df(
        spark, '{"Run\\u0049d":5,"RunMonth":"2025-01","Status":"Draft"}'
    )
    assert collect_sorted_rows(
        parse_changes(escaped_df, schema.ERP_PAYROLL_RUNS), "run_id"
    ) == [(5,)]


def test_parsing_ignores_duplicate_keys_in_unknown_fields_and_rounds_amounts(spark):
    payload = (
        '{"DeptId":1,"DeptCode":"d","DeptName":"n","BudgetUsd":1.235,"X":{"a":1,"a":2}}'
    )
    changes_df = parse_changes(
        make_envelopes_df(spark, payload), schema.ERP_DEPARTMENTS
    )
    assert collect_sorted_rows(changes_df, "budget_usd") == [(Decimal("1.24"),)]


@pytest.mark.parametrize("layout", ["2025/01/{:02d}", "load_date=2025-01-{:02d}"])
def test_load_window_prunes_date_partitions(inbox, layout):
    def get_file_path(day):
        return Path(inbox.feeds.path(ORDERS_FEED), layout.format(day), "a.parquet")

    for day in range(1, 5):
        rows = [make_change(schema.ORDERS, day, at=24 * day - 20)]
        write_parquet(get_file_path(day), rows, schema.FEED_SCHEMAS[ORDERS_FEED])
    inbox.put(schema.ORDERS, 9, at=30)
    # Corrupt the files outside the window so that the scan fails if it opens them.
    for day in (1, 4):
        get_file_path(day).write_bytes(b"unreadable")
    window = inbox.feeds.loaded_between(at_hour(25), at_hour(72))
    assert collect_sorted_rows(window.changes(schema.ORDERS), "order_id") == [
        (2,),
        (3,),
        (9,),
    ]


@pytest.mark.parametrize("feed", schema.CHANGE_FEEDS)
def test_raw_round_trip_is_lossless(awkward, feed):
    source_df = awkward.feeds.read(feed)
    assert_same_rows(from_raw(to_raw(source_df, feed).repartition(1), feed), source_df)


def test_files_land_exactly_once_after_interruption(spark, tmp_path, stopping_at):
    source_dir = tmp_path / "files"
    raw_table = get_raw_table(spark, str(tmp_path / "raw"))
    first = make_change(schema.ORDERS, 1)
    second = make_change(schema.ORDERS, 2)

    def land_files():
        land_new_files(
            {ORDERS_FEED: str(source_dir)}, raw_table, str(tmp_path / "state")
        )

    ddl = schema.FEED_SCHEMAS[ORDERS_FEED]
    write_parquet(source_dir / "2025/01/01/a.parquet", [first, first], ddl)
    write_parquet(source_dir / "awsdms_status/a.parquet", [["running"]], "seqno string")
    land_files()
    write_parquet(source_dir / "2025/01/02/a.parquet", [second], ddl)
    # A late-arriving file may keep an old modification time when it is copied in.
    os.utime(source_dir / "2025/01/02/a.parquet", (86_400, 86_400))
    with stopping_at("raw"):
        land_files()
    land_files()
    land_files()
    assert collect_sorted_rows(from_raw(raw_table.read(), ORDERS_FEED), "order_id") == [
        (1,),
        (1,),
        (2,),
    ]


def test_landing_without_files_creates_empty_raw_table(spark, tmp_path):
    raw_table = get_raw_table(spark, str(tmp_path / "raw"))
    land_new_files(
        {ORDERS_FEED: str(tmp_path / "files")}, raw_table, str(tmp_path / "state")
    )
    assert from_raw(raw_table.read(), ORDERS_FEED).isEmpty()


def test_read_combined_handles_schema_drift(spark, tmp_path):
    write_parquet(tmp_path / "old [1]/a.parquet", [(1, "x")], "id bigint, name string")
    write_parquet(
        tmp_path / "new/deep/a.parquet", [(True, 2)], "flag boolean, ID bigint"
    )
    write_parquet(tmp_path / "new/awsdms_status/a.parquet", [["text"]], "id string")
    write_parquet(tmp_path / "old [1]/awsdms_log.parquet", [["text"]], "id string")
    combined_df = read_combined(spark, str(tmp_path))
    assert collect_sorted_rows(combined_df, "id", "name", "flag") == [
        (1, "x", None),
        (2, None, True),
    ]


def test_lake_copy_includes_only_new_files_of_allowed_tables(spark, tmp_path):
    source_dir = tmp_path / "source"
    lake_dir = tmp_path / "lake"
    for folder in ("sales/orders/2025/01 a%", "customers", "sales/skus", "orders_old"):
        write_parquet(source_dir / folder / "a.parquet", [[1]], "id bigint")
    write_parquet(source_dir / "customers/empty.parquet", [], "id bigint")
    assert [copy_to_lake(spark, str(source_dir), str(lake_dir)) for _ in range(2)] == [
        3,
        0,
    ]

    lake_files = lake_dir.rglob("*.parquet")
    copied = {
        str(file.relative_to(lake_dir)): pq.read_table(file).to_pydict()
        for file in lake_files
    }
    assert copied == {
        "customers/a.parquet": {"id": [1]},
        "customers/empty.parquet": {"id": []},
        "orders/2025/01 a%/a.parquet": {"id": [1]},
    }


def test_lake_copy_rejects_empty_source_and_path_collisions(spark, tmp_path):
    source_dir = tmp_path / "source"
    lake_dir = str(tmp_path / "lake")
    write_parquet(source_dir / "skus/a.parquet", [[1]], "id bigint")
    with pytest.raises(FileNotFoundError):
        copy_to_lake(spark, str(source_dir), lake_dir)
    for folder in ("orders", "sales/orders"):
        write_parquet(source_dir / folder / "a.parquet", [[1]], "id bigint")
    with pytest.raises(FileExistsError):
        copy_to_lake(spark, str(source_dir), lake_dir)


@pytest.fixture
def extract(spark, tmp_path):
    return Extract(
        Database(spark, str(tmp_path / "source")), "moves", str(tmp_path / "lake")
    )


def write_source(extract, values, data_type="bigint"):
    file = Path(extract.source.location, extract.table, "rows.parquet")
    write_parquet(file, [[value] for value in values], f"id {data_type}")


def test_full_extract_overwrites_previous_snapshot(extract):
    for day, ids in ((1, [1, 2]), (2, [2, 10**12])):
        write_source(extract, ids)
        extract.full(date(2025, 1, day))
    assert collect_sorted_rows(extract.whole.read()) == [
        (2, "2025-01-02"),
        (10**12, "2025-01-02"),
    ]
    assert collect_sorted_rows(
        extract.source.spark.read.parquet(extract.whole.path), "id"
    ) == [(2,), (10**12,)]


@pytest.mark.parametrize("stop", ["lake/rows", "lake/marks", "landed"])
def test_incremental_extract_recovers_from_interruption(
    spark, tmp_path, extract, stopping_at, stop
):
    raw_table = get_raw_table(spark, str(tmp_path / "landed"))

    def extract_and_land(day):
        extract.incremental("id", date(2025, 1, day))
        extract.land(raw_table)

    write_source(extract, [2, 9])
    extract_and_land(1)
    write_source(extract, [2, 5, 9, 10])
    with stopping_at(stop):
        extract_and_land(2)
    extract_and_land(2)
    assert collect_sorted_rows(extract.rows.read(), "id", "day(ingest_date)") == [
        (2, 1),
        (9, 1),
        (10, 2),
    ]
    assert sorted(
        json.loads(row.payload)["id"] for row in raw_table.read().collect()
    ) == [2, 9, 10]
    assert extract.mark() == "10"


def test_incremental_extract_supports_timestamp_watermark(extract):
    timestamps = [at_hour(0.000_001), at_hour(0.000_002)]
    for source_values in ([], timestamps[:1], timestamps, timestamps):
        write_source(extract, source_values, schema.TIME)
        extract.incremental("id", date(2025, 1, 1))
    assert collect_sorted_rows(extract.rows.read(), "id") == [
        (timestamp,) for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    ("bounds", "expected"), [((1, 100), ("1", "100")), (None, ("6", "900"))]
)
def test_jdbc_read_is_partitioned_by_key_range(spark, monkeypatch, bounds, expected):
    load_calls = []
    source_df = make_df(spark, [[2], [6], [900]], "id bigint")
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, **options: load_calls.append(options) or source_df,
    )
    source = Database(spark, JDBC_URL, JDBC_LOGIN)
    assert collect_sorted_rows(
        source.read("moves", KeyRanges("id", 8, bounds), "id > 5")
    ) == [(6,), (900,)]

    expected_options = {
        "format": "jdbc",
        "dbtable": "moves",
        "partitionColumn": "id",
        "numPartitions": 8,
    }
    assert load_calls[-1].items() >= (expected_options | JDBC_LOGIN).items()
    assert (load_calls[-1]["lowerBound"], load_calls[-1]["upperBound"]) == expected
    assert JDBC_LOGIN["password"] not in repr(source)


def test_jdbc_write_appends_in_batches(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: save_calls.append(options)
    )
    Database(spark, JDBC_URL).append("wide", spark.range(1))
    assert (
        save_calls[0].items()
        >= {"url": JDBC_URL, "mode": "append", "batchsize": "10000"}.items()
    )


def test_file_backed_table_supports_schema_evolution(spark, tmp_path):
    target = Database(spark, str(tmp_path))
    target.append("wide", make_df(spark, [(1, "x")], "id bigint, name string"))
    target.append("wide", make_df(spark, [(True, 2)], "flag boolean, id bigint"))
    assert collect_sorted_rows(target.read("wide")) == [(1, "x", None), (2, None, True)]


def test_sync_records_are_appended_exactly_once_across_partial_deliveries(
    inbox, tmp_path
):
    def make_record(record_id, sync_id, payload):
        return record_id, sync_id, "ORDERS", at_hour(sync_id), payload

    root = str(tmp_path / "sync")
    first_sync = [
        make_record(1, 1, '{"OrderId":7}'),
        make_record(2, 1, '{"OrderId":7}'),
        make_record(3, 1, "{"),
    ]
    for records in (
        first_sync[:1],
        [make_record(4, 2, '{"OrderId":"7"}')],
        first_sync[1:],
        [],
    ):
        inbox.deliver(schema.SYNC_RECORDS, records)
        latest_df = load_syncs(inbox.feeds.read(schema.SYNC_RECORDS), root)
    assert (
        get_sync_history_table(latest_df.sparkSession, f"{root}/history").read().count()
        == 4
    )
    columns = ("row_id", "record_id", "record_count", "sync_count")
    assert collect_sorted_rows(latest_df, *columns) == [(7, 4, 3, 2)]
