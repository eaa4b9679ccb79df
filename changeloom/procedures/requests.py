"""Helpers for parsing procedure call arguments and looking up their target rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.json import build_object_schema, read_fields, with_parsed_json
from changeloom.schema import Field, SourceTable
from changeloom.session import materialize
from changeloom.sources.feeds import Tables

# JSON array elements are applied in this order.
ELEMENT_ORDER = ("call_id", "element_no")


def explode_json_arg(
    calls: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each call's `json_arg` array into typed rows, numbered from 1 in `element_no`.

    Missing and unparseable fields are null. A call whose argument is not a JSON array produces a
    single row with null fields and a null `element_no`, so that it can be rejected.
    """
    parsed = with_parsed_json(calls, "json_arg", "array<variant>", "_array")
    return (
        parsed.filter("_array IS NULL OR size(_array) > 0")
        .selectExpr("call_id", *keep, "posexplode_outer(_array) AS (_index, _element)")
        .selectExpr(
            "*",
            f"try_variant_get(_element, '$', '{build_object_schema(fields)}') AS _json",
        )
        .selectExpr(
            "call_id", "_index + 1 AS element_no", *keep, *read_fields("_json", fields)
        )
    )


def last_non_null(value_sql: str, order_by: Sequence[str] = ("call_id",)) -> Column:
    """Aggregate to the last non-null value, using partial aggregation before the shuffle."""
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    return F.expr(f"max_by({value_sql}, if({value_sql} IS NOT NULL, {sort_key}, NULL))")


def join_target_rows(
    requests: DataFrame, tables: Tables, table: SourceTable
) -> DataFrame:
    """Join requests (one row per id) to their current target rows, dropping unmatched ids."""
    return materialize(tables.current(table, wanted=requests).join(requests, table.key))
