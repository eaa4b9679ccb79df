"""Dynamic pivot, with columns derived from the data, and the matching unpivot."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.session import materialize

# Column metadata key that stores the original, unsanitized pivot value.
PIVOT_VALUE = "pivot_value"


def pivot_sums(
    rows: DataFrame, key: str, pivot_col: str, value_col: str, fallback: str
) -> DataFrame:
    """Sum `value_col` per key, with one column per distinct `pivot_col` value in sorted order.

    Values that differ only in case or punctuation get column names with numeric suffixes. For
    empty input, the only pivoted column is `fallback`. Raises ValueError if the number of distinct
    values exceeds `spark.sql.pivotMaxValues`.
    """
    sums = materialize(
        rows.groupBy(key, pivot_col).agg(F.sum(value_col).alias(value_col))
    )
    max_values = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = sums.select(pivot_col).dropna().distinct().take(max_values + 1)
    if len(distinct_rows) > max_values:
        raise ValueError(
            f"{pivot_col} has more than {max_values} values; raise spark.sql.pivotMaxValues."
        )
    pivot_values = sorted(row[0] for row in distinct_rows) or [fallback]
    names = _make_unique_column_names(pivot_values, taken=key)
    pivoted = (
        sums.groupBy(key)
        .pivot(pivot_col, pivot_values)
        .sum(value_col)
        .toDF(key, *names)
    )
    columns = [
        F.col(n).alias(n, metadata={PIVOT_VALUE: v})
        for n, v in zip(names, pivot_values)
    ]
    return pivoted.select(key, *columns)


def unpivot_sums(
    pivoted: DataFrame, key: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Unpivot the output of `pivot_sums` to one row per key and pivot value, keeping nulls."""
    structs = [
        F.struct(
            F.lit(field.metadata[PIVOT_VALUE]).alias(pivot_col),
            F.col(field.name).alias(value_col),
        )
        for field in pivoted.schema
        if PIVOT_VALUE in field.metadata
    ]
    return pivoted.select(key, F.inline(F.array(*structs)))


def _make_unique_column_names(values: Iterable[str], taken: str) -> list[str]:
    """Sanitize values into column names that are unique under Spark's case-insensitive matching."""
    names, used_names = [], {taken.lower()}
    for value in values:
        base_name = re.sub(r"[^A-Za-z0-9]", "_", value) or "_"
        name, suffix = base_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names
