"""Test that each built-in query matches its reference SQL and expected schema.

The sample feeds run with default settings, and the edge-case feeds with small key ranges.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from changeloom.expected import load_expected_sql
from changeloom.queries import discover_queries
from changeloom.session import RANGE_BYTES
from tests.builders import SMALL_RANGE_BYTES
from tests.comparing import assert_matches_query_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_expected_sql(query)]
MAX_CONCURRENT_QUERIES = 5
RESULT_COLUMN_LINES = (
    Path(__file__)
    .with_name("result_columns.txt")
    .read_text(encoding="utf-8")
    .splitlines()
)
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in RESULT_COLUMN_LINES if not line.startswith("#")
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward):
    """Run the selected comparisons concurrently, since small queries leave most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward.root}

    def compare(dataset, name):
        query = QUERIES[name]
        data_dir = data_dirs[dataset]
        session = spark.newSession()
        if dataset == "awkward":
            session.conf.set(RANGE_BYTES, SMALL_RANGE_BYTES)
        result_df = query(session, data_dir)
        assert_matches_query_sql(query, result_df, data_dir)
        if name in EXPECTED_COLUMNS:
            assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]

    selected_cases = [
        (item.callspec.params["feeds"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, feeds, name):
    comparisons[feeds, name].result()


def test_only_approximate_queries_and_smoke_run_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "daily_changed_keys_approx",
        "load_lag_percentiles",
        "operations_smoke_run",
    }


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
