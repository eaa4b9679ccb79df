"""Declarative column tests: not null, unique, relationships and accepted values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from changeloom.operators.joins import lookup, union_all
from changeloom.quality.constraints import find_duplicates
from changeloom.session import create_literal_df

WARN, ERROR = "warn", "error"

# Integers that differ only in this many low-order bits are aggregated into one row.
BLOCK_BITS = 4

DECLARATION_SCHEMA = "test_no int, source_table string, column_name string, test_kind string, severity string"


class DataTestError(RuntimeError):
    """Raised when tests with severity 'error' fail."""


@dataclass(frozen=True)
class DataTest:
    """A test on one or more comma-separated columns. Create it with the factory functions below."""

    table: str
    column: str
    kind: str
    severity: str = ERROR
    parent: tuple[str, str] | None = None
    values: tuple[object, ...] = ()

    @property
    def value(self) -> str:
        """The SQL expression under test. Multi-column tests treat null like any other value."""
        return f"to_json(struct({self.column}))" if "," in self.column else self.column

    @property
    def names(self) -> dict[str, str]:
        """The fields that identify the test in reports."""
        return {
            "source_table": self.table,
            "column_name": self.column,
            "test_kind": self.kind,
        }


def not_null(table: str, *columns: str, severity: str = ERROR) -> list[DataTest]:
    """Define tests that count one failure per row with a null value."""
    return [DataTest(table, column, "not_null", severity) for column in columns]


def unique(table: str, *columns: str, severity: str = ERROR) -> list[DataTest]:
    """Define tests that count one failure per duplicated value."""
    return [DataTest(table, column, "unique", severity) for column in columns]


def primary_key(table: str, *columns: str) -> list[DataTest]:
    """Define tests that each column is non-null and that their combination is unique."""
    return not_null(table, *columns) + unique(table, ", ".join(columns))


def relationship(
    table: str,
    column: str,
    parent: str,
    parent_column: str | None = None,
    severity: str = ERROR,
) -> list[DataTest]:
    """Define a test that counts one failure per row whose non-null key is not in the parent."""
    target = (parent, parent_column or column)
    return [DataTest(table, column, "relationships", severity, parent=target)]


def accepted_values(
    table: str, column: str, values: Sequence[object], severity: str = ERROR
) -> list[DataTest]:
    """Define a test that counts one failure per distinct non-null value not in `values`."""
    return [DataTest(table, column, "accepted_values", severity, values=tuple(values))]


def run_tests(tables: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test, with its `failures` and an `outcome` of 'PASS', 'WARN' or 'ERROR'.

    `rows_seen` counts the rows relevant to a test, so it sums to the table's row count across a
    key's tests. Each table is scanned once, and all tests share one aggregation by value. No joins
    between tables are needed, and skewed values are partially aggregated before the shuffle.
    """
    metrics = (
        _count_value_occurrences(_select_test_values(tables, tests))
        .groupBy("test_no")
        .agg(
            F.expr("count(*) AS distinct_values"),
            F.expr("count_if(uses > 1) AS repeated_values"),
            F.expr("sum(if(has_parent, 0, uses)) AS unmatched_rows"),
            F.expr("sum(uses) AS rows_seen"),
        )
    )
    declarations = [
        {"test_no": test_no, **t.names, "severity": t.severity}
        for test_no, t in enumerate(tests)
    ]
    failures_sql = """CASE test_kind
        WHEN 'unique' THEN repeated_values
        WHEN 'accepted_values' THEN distinct_values
        ELSE unmatched_rows END"""
    return (
        create_literal_df(metrics.sparkSession, declarations, DECLARATION_SCHEMA)
        .join(metrics, "test_no", "left")
        .fillna(0)
        .selectExpr(
            *tests[0].names, "severity", "rows_seen", f"{failures_sql} AS failures"
        )
        .selectExpr("*", "if(failures = 0, 'PASS', upper(severity)) AS outcome")
    )


def get_failing_rows(tables: Mapping[str, DataFrame], test: DataTest) -> DataFrame:
    """Return the rows that fail a test, so they can be inspected and fixed."""
    candidates = tables[test.table].filter(_is_relevant_to_test(test))
    if test.kind == "unique":
        candidates_with_value = candidates.withColumn("_value", F.expr(test.value))
        return find_duplicates(candidates_with_value, "_value").drop("_value")
    if test.parent:
        parent, column = test.parent
        parent_keys = tables[parent].select(F.col(column).alias(test.column)).distinct()
        return lookup(candidates, parent_keys, test.column, how="left_anti")
    return candidates


def describe_failures(report: DataFrame, outcome: str = "ERROR") -> list[str]:
    """Return a message for each test in the report with the given outcome."""
    return sorted(
        f"{row.test_kind} on {row.source_table}.{row.column_name}: {row.failures}"
        for row in report.filter(F.col("outcome") == outcome).collect()
    )


def raise_on_errors(report: DataFrame) -> None:
    """Raise `DataTestError` if any test has the outcome 'ERROR'. Warnings are ignored."""
    if errors := describe_failures(report):
        raise DataTestError("; ".join(errors))


def _is_relevant_to_test(test: DataTest) -> Column:
    if test.kind == "accepted_values":
        return F.col(test.column).isNotNull() & ~F.col(test.column).isin(*test.values)
    return F.expr(
        f"{test.value} IS {'NULL' if test.kind == 'not_null' else 'NOT NULL'}"
    )


def _select_test_values(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Unpivot each test's relevant values, with integers in `number` and other types in `text`."""
    flag_columns = defaultdict(dict)
    stack_args = defaultdict(list)
    for test_no, test in enumerate(tests):
        column_refs = [
            (test.table, test.column),
            *([test.parent] if test.parent else []),
        ]
        as_number = all(
            _is_integer(tables[table], column) for table, column in column_refs
        )
        flag_columns[test.table][f"_counts_{test_no}"] = _is_relevant_to_test(test)
        stack_args[test.table].append(
            f"{test_no}, _counts_{test_no}, false, {_value_columns_sql(test.value, as_number)}"
        )
        if test.parent:
            parent, column = test.parent
            stack_args[parent].append(
                f"{test_no}, true, true, {_value_columns_sql(column, as_number)}"
            )
    output_columns = "test_no, counts, is_parent, number, text"
    return union_all(
        tables[name]
        .withColumns(flag_columns[name])
        .selectExpr(
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({output_columns})"
        )
        .filter("counts")
        for name, row_exprs in stack_args.items()
    )


def _count_value_occurrences(test_values: DataFrame) -> DataFrame:
    """Return one row per test and value, with its occurrence count (`uses`) and `has_parent` flag.

    Adjacent integers are packed into one row, with a counter each, to shuffle fewer rows.
    """
    slots = range(2**BLOCK_BITS)
    counters_sql = ", ".join(f"count_if(used_slot = {slot})" for slot in slots)
    values_with_slot = test_values.selectExpr(
        "*", f"int(coalesce(number & {slots[-1]}, 0)) AS slot"
    )
    return (
        values_with_slot.selectExpr("*", "if(is_parent, -1, slot) AS used_slot")
        .groupBy(F.shiftright("number", BLOCK_BITS), "text", "test_no")
        .agg(
            F.expr(f"array({counters_sql}) AS counters"),
            F.expr("bit_or(shiftleft(int(is_parent), slot)) AS parents"),
        )
        .selectExpr("test_no", "parents", "posexplode(counters) AS (slot, uses)")
        .selectExpr("test_no", "uses", "bit_get(parents, slot) = 1 AS has_parent")
        .filter("uses > 0 OR has_parent")
    )


def _is_integer(rows: DataFrame, column: str) -> bool:
    return column in rows.columns and isinstance(
        rows.schema[column].dataType, IntegralType
    )


def _value_columns_sql(column: str, as_number: bool) -> str:
    number_sql, text_sql = (column, "NULL") if as_number else ("NULL", column)
    return f"CAST({number_sql} AS bigint), CAST({text_sql} AS string)"
