"""Tests for fetching rows by storage location."""

from collections import Counter
from pathlib import Path

import pytest

from changeloom.llm.corpus import CheckpointStore
from changeloom.llm.locations import (
    LOCATION_COLUMNS,
    STRIPE_ROWS,
    fetch_by_location,
    with_row_locations,
    join_by_doc_id,
)
from tests.llm.samples import documents, collect_sorted_tuples

ROWS = 3 * STRIPE_ROWS


@pytest.fixture
def folder(spark, tmp_path):
    """Write two Parquet files of 1.5 stripes each to a path that requires URI escaping."""
    path = f"{tmp_path}/50% of é"
    spark.range(ROWS, numPartitions=2).selectExpr(
        "id", "string(id) AS text"
    ).write.parquet(path)
    return path


@pytest.fixture
def steps(spark):
    with CheckpointStore(spark) as checkpoints:
        yield checkpoints


def test_batches_return_each_requested_row_once_with_extra_columns_and_no_shuffle(
    spark, folder, steps
):
    located_df = with_row_locations(spark.read.parquet(folder), steps)
    requested_df = located_df.filter("id % 7 = 0").selectExpr(
        *LOCATION_COLUMNS, "id % 2 AS note"
    )
    batches = list(
        fetch_by_location(
            located_df, requested_df.union(requested_df), steps, wave_stripes=3
        )
    )
    actual = sorted(
        row
        for batch in batches
        for row in collect_sorted_tuples(batch.select("id", "text", "note"))
    )
    assert len(batches) == 2 and actual == [
        (n, str(n), n % 2) for n in range(0, ROWS, 7)
    ]
    assert (
        "Exchange hash"
        not in batches[0]._jdf.queryExecution().executedPlan().toString()
    )


def test_skips_files_without_requested_rows(spark, folder, steps):
    located_df = with_row_locations(spark.read.parquet(folder), steps)
    requested_df = steps.store(
        "wanted", located_df.filter("id = 5").select(*LOCATION_COLUMNS)
    )
    # Deliberately corrupt the second file so that any attempt to read it fails.
    max(Path(folder).glob("part-*")).write_bytes(b"no Parquet")
    assert [
        collect_sorted_tuples(batch.select("text"))
        for batch in fetch_by_location(located_df, requested_df, steps)
    ] == [[("5",)]]


def test_in_memory_and_non_parquet_inputs_are_checkpointed_first(
    spark, tmp_path, steps
):
    spark.range(10).write.json(f"{tmp_path}/json")
    for source_df in (spark.range(10), spark.read.json(f"{tmp_path}/json")):
        located_df = with_row_locations(source_df, steps)
        (batch,) = fetch_by_location(
            located_df, located_df.filter("id > 7").select(*LOCATION_COLUMNS), steps
        )
        assert collect_sorted_tuples(batch.select("id")) == [(8,), (9,)]


def test_preserves_unmatched_outer_join_rows(spark, folder, steps):
    joined_df = spark.read.parquet(folder).join(spark.range(-1, 1), "id", "right")
    located_df = with_row_locations(joined_df, steps)
    (batch,) = fetch_by_location(
        located_df, located_df.select(*LOCATION_COLUMNS), steps
    )
    assert collect_sorted_tuples(batch.select("id")) == [(-1,), (0,)]


def test_empty_request_yields_no_batches(spark, steps):
    located_df = with_row_locations(spark.range(3), steps)
    assert not list(
        fetch_by_location(
            located_df, located_df.filter("id < 0").select(*LOCATION_COLUMNS), steps
        )
    )


@pytest.mark.parametrize("how", ["semi", "anti", "inner"])
def test_join_by_doc_id_matches_spark_join_and_plans_one_broadcast_join(
    spark, folder, how
):
    docs = spark.read.parquet(folder).selectExpr(
        "nullif(id DIV 2, 14) AS doc_id", "text AS row"
    )
    ids_df = spark.range(-7, ROWS, 7).selectExpr(
        "id AS doc_id", "nullif(id % 3, 0) AS note"
    )
    result_df = join_by_doc_id(docs, ids_df, how, wave_stripes=3)
    expected_df = docs.join(ids_df, "doc_id", how)
    assert result_df.columns == expected_df.columns
    assert Counter(result_df.collect()) == Counter(expected_df.collect())
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1


def test_join_by_doc_id_distinguishes_documents_exploded_from_one_row(spark, folder):
    source_df = spark.read.parquet(folder).filter("id < 3")
    docs = source_df.selectExpr("explode(array(2 * id, 2 * id + 1)) AS doc_id", "text")
    assert collect_sorted_tuples(
        join_by_doc_id(docs, spark.range(1, 3).toDF("doc_id"))
    ) == [(1, "0"), (2, "1")]


def test_join_by_doc_id_with_no_ids_preserves_schema(spark):
    docs = documents(spark, [(1, "a")])
    result_df = join_by_doc_id(docs, spark.range(0).toDF("doc_id"))
    assert result_df.dtypes == docs.dtypes and result_df.isEmpty()
