"""Helpers for building small test DataFrames and feed files."""

from __future__ import annotations

import itertools
import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeloom import schema
from changeloom.runs import Run
from changeloom.sources.feeds import Feeds

START_TIME = datetime(2025, 1, 1)
SMALL_RANGE_BYTES = 5000
DEFAULTS_BY_TYPE = {
    schema.ID: 1,
    schema.INT: 1,
    schema.TEXT: "x",
    schema.FLAG: True,
    schema.DATE: START_TIME.date(),
    schema.TIME: START_TIME,
    schema.MONEY: Decimal(10),
    schema.DOLLARS: Decimal(10),
}

_seqnos = itertools.count(1)


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at_hour(hour: float) -> datetime:
    return START_TIME + timedelta(hours=hour)


def run_at(hour: int) -> Run:
    return Run.scheduled(at_hour(hour))


def make_arrow_table(rows: Iterable[Mapping | Sequence], ddl: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], ddl: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def write_parquet(path: Path, rows: Iterable[Mapping | Sequence], ddl: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, ddl), path)


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    collected = (rows.selectExpr(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    expected_counts = Counter(map(repr, expected.collect()))
    assert expected_counts, "The comparison is empty."
    assert (
        Counter(map(repr, actual.select(*expected.columns).collect()))
        == expected_counts
    )


def make_change(
    table: schema.SourceTable,
    row_id: int,
    op: str | None = "I",
    at: float | None = 0,
    loaded: float | None = None,
    **values: object,
) -> dict:
    """Build a change record, using defaults for any required columns not in `values`.

    `at` and `loaded` are the commit and load times, in hours after `START_TIME`.
    """
    defaults = {
        f.name: None if f.optional else DEFAULTS_BY_TYPE[f.type] for f in table.fields
    }
    return {
        "seqno": next(_seqnos),
        "op": op,
        "commit_ts": None if at is None else at_hour(at),
        "loaded_at": at_hour((at or 0) if loaded is None else loaded),
        **defaults,
        table.key: row_id,
        **values,
    }


def to_json_value(value: object) -> str:
    """Serialise a value to JSON in the source systems' format."""
    if isinstance(value, datetime):
        value = value.isoformat(timespec="milliseconds")
    elif isinstance(value, date):
        value = value.isoformat()
    return f"{value:f}" if isinstance(value, Decimal) else json.dumps(value)


def to_json_object(fields: Mapping[str, object]) -> str:
    return (
        "{"
        + ",".join(f'"{name}":{to_json_value(v)}' for name, v in fields.items())
        + "}"
    )


def wrap_in_envelope(table: schema.SourceTable, row: Mapping) -> dict:
    """Convert a typed change record to a raw envelope with a JSON payload."""
    return {
        **row,
        "payload": to_json_object({f.source_name: row[f.name] for f in table.fields}),
    }


def call(call_id: int, proc_name: str, **arguments: object) -> dict:
    return {
        "call_id": call_id,
        "proc_name": proc_name,
        "called_at": at_hour(0),
        **arguments,
    }


class FeedFolder:
    """A landing directory of initially empty feeds, to which tests add one file at a time."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.root = str(root)
        self.feeds = Feeds(spark, self.root)
        self._file_numbers = itertools.count()
        for feed in schema.FEED_SCHEMAS:
            self.deliver(feed, [])

    def deliver(self, feed: str, rows: Iterable[Mapping]) -> None:
        path = Path(
            self.feeds.path(feed), f"part-{next(self._file_numbers):04d}.parquet"
        )
        write_parquet(path, rows, schema.FEED_SCHEMAS[feed])

    def add(self, table: schema.SourceTable, *changes: Mapping) -> None:
        """Write changes to a table's feed, wrapping them in envelopes if required."""
        rows = (
            [wrap_in_envelope(table, row) for row in changes]
            if table.is_enveloped
            else changes
        )
        self.deliver(table.feed, rows)

    def put(self, table: schema.SourceTable, *args: object, **values: object) -> None:
        """Build a single change with `make_change` and write it to the table's feed."""
        self.add(table, make_change(table, *args, **values))
