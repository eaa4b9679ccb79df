"""Validation of source constraints on replicas, which cannot enforce them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from changeloom.operators.joins import children_of, lookup, union_all
from changeloom.schema import SOURCE_TABLES, SourceTable
from changeloom.sources.feeds import Tables

CONSTRAINED_COLUMNS = frozenset(
    column
    for table in SOURCE_TABLES
    for column in (table.key, table.code, *table.parents, *table.checks)
    if column
)


def find_constraint_violations(
    tables: Tables, sources: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Return one row per current record and violated unique, foreign key or check constraint.

    Each table is scanned once per constraint, two columns at a time, so pass stored tables.
    """
    return union_all(
        invalid_rows.selectExpr(
            f"'{table.name}' AS source_table",
            f"{table.key} AS row_id",
            f"'{column}' AS column_name",
            f"'{violation}' AS violation",
        )
        for table in sources
        for violation, column, invalid_rows in _iter_table_violations(tables, table)
    )


def find_duplicates(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows whose non-null value in `column` occurs more than once."""
    return children_of(rows, rows.groupBy(column).count().filter("count > 1"), column)


def _iter_table_violations(
    tables: Tables, table: SourceTable
) -> Iterator[tuple[str, str, DataFrame]]:
    rows = tables.current(table)
    if table.code:
        yield "unique", table.code, find_duplicates(rows, table.code)
    for column, parent in table.parents.items():
        parent_keys = tables.current(parent).selectExpr(f"{parent.key} AS {column}")
        yield "foreign_key", column, lookup(rows, parent_keys, column, how="left_anti")
    for column, condition in table.checks.items():
        yield "check", column, rows.filter(f"NOT ({condition})")
