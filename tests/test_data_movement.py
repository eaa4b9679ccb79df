"""Tests for shuffle and write volume, measured with Spark task metrics."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changeloom import schema
from changeloom.operators.latest import last_changes_by_block
from changeloom.quality.data_tests import primary_key, relationship, run_tests
from changeloom.session import RANGE_BYTES
from changeloom.sources.feeds import Feeds
from changeloom.sources.landing import get_raw_table
from changeloom.storage import files
from changeloom.storage.id_sets import join_ids
from changeloom.storage.incremental import append_new_rows
from changeloom.storage.table import Table
from changeloom.warehouse import Warehouse
from tests.builders import make_change, make_df, collect_sorted_rows, run_at

ROWS = 100_000


@pytest.fixture
def session(spark):
    """Return a session with a low broadcast threshold to simulate batches too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


@contextmanager
def measured(spark):
    """Yield a Counter that is populated on exit with the total metrics of the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark may have evicted skipped stages from the status store.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
            rows_written=stage.outputRecords(),
            bytes_written=stage.outputBytes(),
        )


def things(session, start, end, step=1):
    return session.range(start, end, step, 2).selectExpr(
        "id", "md5(string(id)) AS value"
    )


@pytest.mark.parametrize("room, folders", [(1.2, 2), (5, 1)])
def test_merge_shuffles_and_rewrites_each_row_once(session, tmp_path, room, folders):
    table = Table(session, str(tmp_path / "things"), ["id"])
    table.merge(things(session, 0, ROWS), "a")
    session.conf.set(
        RANGE_BYTES, int(room * files.get_folder_size(session, table.path))
    )
    with measured(session) as metrics:
        table.merge(things(session, ROWS - 10_000, ROWS + 50_000), "b")

    assert len(table.folders()) >= folders
    assert collect_sorted_rows(table.read(), "count(*)", "count(DISTINCT id)") == [
        (150_000, 150_000)
    ]
    assert metrics["rows_written"] == 60_000 + 150_000
    assert metrics["rows_shuffled"] < 60_000 + ROWS + 100


@pytest.mark.parametrize("nulls_match", [False, True])
def test_merge_preserves_duplicate_keys_and_unmatched_null_keys(
    spark, tmp_path, nulls_match
):
    table = Table(spark, str(tmp_path / "things"), ["id", "tag"], nulls_match)
    ddl = "id bigint, tag string, value int"
    duplicates = [(2, "a", 0), (2, "a", 0)]
    changes = [(1, None, 1), (3, "a", 1), (3, "a", 2)]
    table.merge(make_df(spark, [(1, None, 0), *duplicates, (3, "a", 0)], ddl), "a")
    table.merge(make_df(spark, changes, ddl), "b")
    unmatched = [] if nulls_match else [(1, None, 0)]
    assert Counter(collect_sorted_rows(table.read())) == Counter(
        [*unmatched, *duplicates, *changes]
    )


def test_key_checks_return_exact_counts_without_shuffling_every_id(session):
    edge_case_ids = [
        -(2**63),
        -17,
        -1,
        -1,
        0,
        15,
        15,
        16,
        ROWS,
        2**63 - 1,
        2**63 - 1,
        None,
    ]
    child_df = session.range(ROWS).union(
        make_df(session, [[n] for n in edge_case_ids], "id bigint")
    )
    tables = {"child": child_df, "parent": session.range(-1, ROWS)}
    tests = [*primary_key("child", "id"), *relationship("child", "id", "parent")]
    with measured(session) as metrics:
        report = collect_sorted_rows(
            run_tests(tables, tests), "test_kind", "rows_seen", "failures"
        )
    assert report == [
        ("not_null", 1, 1),
        ("relationships", ROWS + 11, 5),
        ("unique", ROWS + 11, 5),
    ]
    assert metrics["rows_shuffled"] < ROWS / 4


def test_landed_payloads_are_smaller_than_default_parquet(session, tmp_path):
    payloads_df = things(session, 0, ROWS).selectExpr(
        "to_json(struct(*)) AS payload", "'THINGS' AS source_table"
    )
    with measured(session) as baseline_metrics:
        payloads_df.write.parquet(str(tmp_path / "plain"))
    with measured(session) as landing_metrics:
        get_raw_table(session, str(tmp_path / "raw")).append(payloads_df)
    assert landing_metrics["bytes_written"] < 0.7 * baseline_metrics["bytes_written"]


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_packed_id_join_matches_regular_join(spark, how):
    ids = [None, -(2**63), -65, -64, -1, 0, 31, 32, 63, 63, 64, 2**40, 2**63 - 1]
    df = make_df(
        spark, [[n] for n in [*ids, -63, -2, 1, 62, 127, 2**63 - 2]], "id bigint"
    )
    ids_df = make_df(spark, [[n] for n in [*ids, 5]], "id bigint")
    assert collect_sorted_rows(join_ids(df, ids_df, "id", how)) == collect_sorted_rows(
        df.join(ids_df, "id", how)
    )


def test_large_batch_lookup_does_not_shuffle_table(session, tmp_path):
    table = Table(session, str(tmp_path / "things"), ["id"])
    table.merge(things(session, 0, ROWS), "a")
    ids_df = session.range(0, ROWS, 2)
    with measured(session) as metrics:
        for matched_df in (table.read(among=ids_df), table.candidates("b", ids_df)):
            assert collect_sorted_rows(matched_df, "count(value)", "max(id % 2)") == [
                (ROWS // 2, 0)
            ]
    assert metrics["rows_shuffled"] < ROWS / 10


def test_large_initial_load_is_range_partitioned_by_key(session, tmp_path):
    session.conf.set(RANGE_BYTES, 2**20)
    table = Table(session, str(tmp_path / "things"), ["id"])
    table.merge(things(session, 0, ROWS).repartition(4, "value"), "a")
    data_files = [
        file for folder in table.folders() for file in Path(folder).glob("*.parquet")
    ]
    ids_per_file = sorted(
        pq.ParquetFile(file).read()["id"].to_pylist() for file in data_files
    )
    assert len(table.folders()) > 2
    assert sum(ids_per_file, []) == list(range(ROWS))


def test_initial_load_colocates_adjacent_ids(session, inbox):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = [block * 1024 + n for block in range(200) for n in range(10)]
    inbox.add(schema.ORDERS, *(make_change(schema.ORDERS, row_id) for row_id in ids))
    orders_df = Warehouse.loaded(Feeds(session, inbox.root), [schema.ORDERS]).current(
        schema.ORDERS
    )
    assert collect_sorted_rows(orders_df, "order_id") == [(row_id,) for row_id in ids]
    assert (
        orders_df.selectExpr("order_id DIV 1024", "input_file_name()")
        .distinct()
        .count()
        < 300
    )


def test_initial_load_reduces_skewed_key_before_shuffle(session):
    changes_df = session.range(ROWS).selectExpr(
        "if(id < 100, id * 1000, 7) AS key", "id AS seqno", "id % 2 AS commit_ts"
    )
    with measured(session) as metrics:
        latest_changes = collect_sorted_rows(
            last_changes_by_block(changes_df, "key"), "key", "seqno"
        )
    assert latest_changes == sorted(
        [(7, ROWS - 1), *((n * 1000, n) for n in range(100))]
    )
    assert metrics["rows_shuffled"] < 200


def test_append_does_not_shuffle_new_rows(session, tmp_path):
    table = Table(session, str(tmp_path / "things"), ["id"])
    append_new_rows(table, things(session, 0, ROWS), run_at(1))
    with measured(session) as metrics:
        append_new_rows(table, things(session, 0, 2 * ROWS, 2), run_at(2))
    assert collect_sorted_rows(table.read(), "count(*)", "count(DISTINCT id)") == [
        (150_000, 150_000)
    ]
    assert metrics["rows_shuffled"] < ROWS / 10
