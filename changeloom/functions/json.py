"""Strictly typed parsing of untrusted JSON, and lossless serialization.

JSON is parsed once into a VARIANT, which preserves each value's JSON type. A value is valid only
if it matches its declared type and is in range; quoted numbers are also accepted. A decimal is in
range if its integer part fits: extra decimal places are rounded HALF_UP, as in any cast.
Expressions are built as SQL strings because a payload needs hundreds of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.schema import DATE, FLAG, ID, INT, TEXT, TIME, Field

# Patterns that a JSON string must match to be cast to another type.
INTEGER_PATTERN = r"-?\d+"
DECIMAL_PATTERN = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"

# Spark's default JSON timestamp format truncates to milliseconds.
LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def build_object_schema(fields: Iterable[Field]) -> str:
    """Return the struct DDL for a JSON object, with each of the given fields typed as VARIANT."""
    return f"struct<{', '.join(f'{field.source_name}: variant' for field in fields)}>"


def with_parsed_json(
    rows: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into `output_col`, giving null unless it is one value matching `schema`.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with its own hash as a sentinel, and accepted only if the second element is
    that hash. The single-element `explode` stops Catalyst from re-parsing in each later filter.

    For duplicate keys, the last value is kept. Spark only supports this through a session config,
    which this function enables; otherwise any nested duplicate would invalidate the whole input.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_expr = f"try_parse_json(concat('[', {json_col}, ',', CAST(xxhash64({json_col}) AS string), ']'))"
    is_fully_parsed = (
        f"try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({json_col})"
    )
    value_expr = (
        f"if({is_fully_parsed}, try_variant_get(_sealed, '$[0]', '{schema}'), NULL)"
    )
    return (
        rows.selectExpr("*", f"{wrapped_expr} AS _sealed")
        .selectExpr("*", f"explode(array({value_expr})) AS {output_col}")
        .drop("_sealed")
    )


def is_present(variant_col: str) -> str:
    """Return a SQL predicate that is true if a VARIANT field is neither missing nor JSON null."""
    return f"({variant_col} IS NOT NULL AND NOT is_variant_null({variant_col}))"


def cast_variant(variant_col: str, data_type: str) -> str:
    """Return SQL that casts a VARIANT field to `data_type`, giving null if missing or invalid."""
    type_expr = f"schema_of_variant({variant_col})"
    direct_cast = f"try_cast({variant_col} AS {data_type})"
    if data_type in (TEXT, FLAG):
        return f"if({type_expr} = '{data_type.upper()}', {direct_cast}, NULL)"
    if data_type in (DATE, TIME):
        return _cast_if_matches(
            variant_col,
            data_type,
            DATE_PATTERN if data_type == DATE else TIMESTAMP_PATTERN,
        )
    if data_type in (ID, INT):
        string_cast = _cast_if_matches(variant_col, data_type, INTEGER_PATTERN)
        return f"CASE {type_expr} WHEN 'BIGINT' THEN {direct_cast} WHEN 'STRING' THEN {string_cast} END"
    string_cast = _cast_if_matches(variant_col, data_type, DECIMAL_PATTERN)
    return f"CASE {type_expr} WHEN 'STRING' THEN {string_cast} WHEN 'BOOLEAN' THEN NULL ELSE {direct_cast} END"


def read_fields(parsed_col: str, fields: Iterable[Field]) -> list[str]:
    """Return select expressions that cast parsed fields and alias them to their warehouse names."""
    return [
        f"{cast_variant(f'{parsed_col}.{f.source_name}', f.type)} AS {f.name}"
        for f in fields
    ]


def json_object(field_exprs: Mapping[str, str]) -> Column:
    """Build a JSON object from field names and their SQL expressions, omitting null fields."""
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in field_exprs.items())
    return F.to_json(F.expr(f"named_struct({struct_args})"), LOSSLESS_JSON_OPTIONS)


def _cast_if_matches(variant_col: str, data_type: str, pattern: str) -> str:
    string_expr = f"CAST({variant_col} AS string)"
    return rf"if({string_expr} RLIKE r'\A{pattern}\z', try_cast({string_expr} AS {data_type}), NULL)"
