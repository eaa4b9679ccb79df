"""Compare query results with reference results computed by DuckDB from the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from changeloom.expected import load_expected_sql
from changeloom.queries import Query
from changeloom.schema import FEED_SCHEMAS

DOUBLE_DIGITS = 6


def connect_with_feed_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each feed's file or directory."""
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        path = Path(data_dir, f"{feed}.parquet")
        file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {feed} AS FROM read_parquet('{file_pattern}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` matches `sql` in column names, column order and rows (as a multiset)."""
    with connect_with_feed_views(data_dir) as connection:
        connection.register("actual", result.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        assert connection.table("expected").columns == result.columns

        columns = ", ".join(
            (
                f'round("{name}", {DOUBLE_DIGITS})'
                if data_type == "double"
                else f'"{name}"'
            )
            for name, data_type in result.dtypes
        )

        def fetch_diff_rows(left: str, right: str) -> list[tuple]:
            diff_sql = (
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            return connection.execute(diff_sql).fetchmany(5)

        unexpected = fetch_diff_rows("actual", "expected")
        missing = fetch_diff_rows("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_matches_query_sql(query: Query, result: DataFrame, data_dir: str) -> None:
    """Assert that `result` matches the query's reference SQL, regardless of how it was computed."""
    assert_matches_sql(result, load_expected_sql(query), data_dir)
