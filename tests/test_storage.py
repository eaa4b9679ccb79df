"""Tests for atomic, idempotent table writes and scratch space cleanup."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from changeloom.session import (
    RANGE_BYTES,
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from changeloom.storage import files
from changeloom.storage.folder import Folder
from changeloom.storage.incremental import accumulate, append_new_rows, merge_changed
from changeloom.storage.table import SMALL_APPENDS, Table
from tests.builders import make_df, at_hour, collect_sorted_rows, run_at


@pytest.fixture
def table(warehouse):
    return warehouse.table("gold/things", "id", nulls_match=True)


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, rows, "id bigint, value bigint")


def test_merge_upserts_and_deletes_by_key(table, things):
    table.merge(things((1, 10), (2, 20), (None, 30)), "a")
    table.merge(
        things((2, None), (None, 31), (4, 40)), "b", delete_when="value IS NULL"
    )
    table.merge(things((2, 22), (4, None)), "c", delete_when="value IS NULL")

    assert collect_sorted_rows(table.read()) == [(None, 31), (1, 10), (2, 22)]
    assert (
        collect_sorted_rows(table.as_of("b"))
        == collect_sorted_rows(table.before("c"))
        == [(None, 31), (1, 10), (4, 40)]
    )
    assert collect_sorted_rows(table.written_after("a")) == [(None, 31), (2, 22)]
    assert table.before("a") is None


def test_append_is_idempotent_per_label(table, things):
    for value in (1, 2):
        table.append(things((value, value)), "load 1/2.5")
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert table.labels() == ["load 1/2.5"]


def test_interrupted_write_preserves_previous_version(table, things, stopping_at):
    table.replace(things((1, 1)), "a")
    with stopping_at("things"):
        table.merge(things((1, 2)), "b")
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.merge(things((1, 3)), "b")
    assert collect_sorted_rows(table.read()) == [(1, 3)]


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError, match="things"):
        table.read()


def test_compaction_preserves_rows(table, things):
    table.merge(things((1, 1), (2, 2), (3, 3)), "a")
    table.merge(things((1, None), (2, 20)), "b", delete_when="value IS NULL")
    table.merge(things((2, 200)), "c")
    table.compact()

    assert len(table.folders()) == 1 and table.last_label() == "c"
    assert collect_sorted_rows(table.read()) == [(2, 200), (3, 3)]
    assert collect_sorted_rows(table.written_after("b")) == [(2, 200)]
    assert table.superseded() and all(
        Path(folder).exists() for folder in table.superseded()
    )


def test_folder_count_and_marker_reads_stay_bounded_after_concurrent_appends(
    spark, table, monkeypatch
):
    appends = (
        partial(table.append, spark.range(n, n + 1, 1, 1), f"load {n}")
        for n in range(50)
    )
    run_concurrently(spark, appends)
    calls = []
    for name in ("list_names", "read_text"):
        original = getattr(files, name)
        monkeypatch.setattr(
            files, name, lambda *args, f=original: calls.append(f) or f(*args)
        )
    table.append(spark.range(50, 51), "last")
    table.append(spark.range(99), "load 0")

    assert len(calls) <= 10 and {call.__name__ for call in calls} == {"read_text"}
    assert len(table.folders()) <= SMALL_APPENDS
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(51)]
    assert collect_sorted_rows(table.written_by("load 7")) == [(7,)]


def test_writes_support_new_columns_and_type_widening(spark, table):
    narrow_ddl = "id bigint, amount decimal(18,4)"
    wide_ddl = "id bigint, amount decimal(38,4), tag string"
    table.append(make_df(spark, [(1, 5)], narrow_ddl), "a")
    table.append(make_df(spark, [(2, 10**20, "x")], wide_ddl), "b")
    table.merge(make_df(spark, [(3, 7)], narrow_ddl), "c")
    assert collect_sorted_rows(table.read()) == [
        (1, 5, None),
        (2, 10**20, "x"),
        (3, 7, None),
    ]
    assert (
        collect_sorted_rows(table.written_after("a"))
        == collect_sorted_rows(table.read())[1:]
    )


def test_folder_contains_only_last_completed_write(
    spark, tmp_path, things, stopping_at
):
    folder = Folder(spark, str(tmp_path / "out"))
    for df in (things((1, 1)), things((2, 2))):
        folder.replace(df)
    with stopping_at("_staged"):
        folder.replace(things((3, 3)))
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == [(2, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, tmp_path.glob("_earlier/*")))
    ) == [(1, 1)]


def test_reopened_table_preserves_partitioning(spark, warehouse, things):
    original_table = warehouse.table("audit/things", "id", partition_by=["value"])
    original_table.append(things())
    original_table.append(things((1, 7), (2, None)))
    reopened_table = Table.stored_at(spark, original_table.path)
    reopened_table.compact()
    assert "value=7" in files.list_names(spark, *reopened_table.folders())
    assert collect_sorted_rows(reopened_table.read()) == [(1, 7), (2, None)]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_batch_reads_and_rewrites_only_matching_key_ranges(spark, tmp_path, kind):
    session = spark.newSession()
    session.conf.set(RANGE_BYTES, 60_000)
    table = Table(session, str(tmp_path / "things"), ["id"], nulls_match=True)

    def make_batch(*ids):
        ids_df = make_df(session, [[row_id] for row_id in ids], "id bigint")
        return ids_df.selectExpr(f"CAST(id AS {kind}) AS id", "-1L AS value")

    table.merge(
        session.range(50_000).selectExpr(f"CAST(id AS {kind}) AS id", "id AS value"),
        "a",
    )
    range_folders = set(table.folders())
    table.merge(make_batch(None, -(2**63), 40_000, 2**63 - 1), "b")
    assert (
        len(range_folders) >= 10 and 1 <= len(range_folders - set(table.folders())) <= 4
    )
    assert collect_sorted_rows(table.read(), "count(*)", "count_if(value < 0)") == [
        (50_003, 4)
    ]

    matched_df = table.read(among=make_batch(None, 7, 40_000, 60_000).select("id"))
    assert collect_sorted_rows(matched_df, "CAST(id AS bigint)", "value") == [
        (None, -1),
        (7, 7),
        (40_000, -1),
    ]
    assert len({Path(file).parent for file in matched_df.inputFiles()}) <= 4


def test_new_rows_are_appended_without_rewriting_existing_files(table, things):
    append_new_rows(table, things((1, 1), (None, 2)), run_at(1))
    existing_files = set(table.read().inputFiles())
    for hour in (2, 3):
        append_new_rows(table, things((1, 9), (None, 9), (3, 3)), run_at(hour))
    assert collect_sorted_rows(table.read()) == [(None, 2), (1, 1), (3, 3)]
    assert existing_files < set(table.read().inputFiles())


@pytest.mark.parametrize("complete", [False, True])
def test_only_changed_rows_are_merged_and_timestamped(table, things, complete):
    merge_changed(table, things((None, 1), (2, None), (3, 3)), run_at(1))
    merge_changed(
        table, things((None, 5), (2, None), (4, 4)), run_at(2), complete=complete
    )
    target_only_rows = [] if complete else [(3, 3, at_hour(1))]
    assert collect_sorted_rows(table.read()) == [
        (None, 5, at_hour(2)),
        (2, None, at_hour(1)),
        *target_only_rows,
        (4, 4, at_hour(2)),
    ]
    assert table.written_by(run_at(2).label).count() == 2


def test_accumulate_is_idempotent_per_label(table, things):
    batches = {"a": things((1, 5), (1, 2), (2, 3)), "b": things((1, 1), (2, -3))}
    for label in ("a", "b", "b"):
        accumulate(
            table, batches[label], {"value": F.sum}, label, delete_when="value = 0"
        )
    assert collect_sorted_rows(table.read()) == [(1, 8)]


def test_list_names_preserves_special_characters(spark, tmp_path):
    names = ["a,b", "c d%20", "é{}"]
    for name in (*names, ".hidden"):
        (tmp_path / name).touch()
    assert files.list_names(spark, str(tmp_path)) == names
    assert files.list_names(spark, str(tmp_path / "missing")) == []


def test_scratch_scope_removes_only_its_own_files(spark, things):
    unscoped_df = materialize(things((1, 1)))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(things((2, 2)))])
        folder = scoped_df.inputFiles()[0].rpartition("/")[0]
        assert files.list_names(spark, folder)
    assert files.list_names(spark, folder) == []
    assert collect_sorted_rows(unscoped_df) == [(1, 1)]


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "rows")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
