"""Window functions that stay parallel under key skew.

`lag`, `lead` and running totals normally send all rows of a key to one task. An `Ordering` splits
hot keys into contiguous slices, evaluates the window within each slice, and combines the result
with one carry value per slice. Slice boundaries come from a sample but do not affect the results,
which always match a standard window. If there are no hot keys, a standard window is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from changeloom.functions.json import LOSSLESS_JSON_OPTIONS
from changeloom.operators.joins import join_on
from changeloom.session import materialize

# MAX_SLICES bounds the sample, the boundary list and the broadcast table of carry values.
MAX_SLICES = 8192
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 32
# A key is considered hot, and is split, once it reaches half of one task's share of the sample.
HOT_KEY_SAMPLE_THRESHOLD = SLICES_PER_TASK * SAMPLES_PER_SLICE // 2


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate of SQL expression `value` over the preceding or following rows of a key."""

    function: str
    value: str
    ahead: bool = False

    def over(self, value: str, window: str) -> str:
        """Return SQL that evaluates the measure for `value` over an ordered window."""
        if self.function == "neighbour":
            return f"lag({value}) OVER ({window})"
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({value}) OVER ({window} {frame})"

    def of_slice(self, order: Sequence[str]) -> str:
        """Return SQL for the per-slice aggregate from which carry values are computed."""
        if self.function == "neighbour":
            agg_func = "min_by" if self.ahead else "max_by"
            return f"{agg_func}({self.value}, struct({', '.join(order)}))"
        return f"{self.function}({self.value})"

    def combine(self, local_value: str, carry_value: str) -> str:
        """Return SQL that combines a slice-local result with the slice's carry value."""
        if self.function == "sum":
            return f"coalesce({local_value}, 0) + coalesce({carry_value}, 0)"
        combine_func = {"neighbour": "coalesce", "max": "greatest"}[self.function]
        return f"{combine_func}({local_value}, {carry_value})"


def lag_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct; null for a key's first row."""
    return WindowMeasure("neighbour", f"struct({', '.join(columns)})")


def lead_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct; null for a key's last row."""
    return WindowMeasure("neighbour", f"struct({', '.join(columns)})", ahead=True)


def sum_before(value: str) -> WindowMeasure:
    """Return a measure that sums `value` over preceding rows; 0 for a key's first row."""
    return WindowMeasure("sum", value)


def count_before(condition: str = "true") -> WindowMeasure:
    """Return a measure that counts the preceding rows matching `condition`."""
    return sum_before(f"if({condition}, 1L, 0L)")


def count_after(condition: str = "true") -> WindowMeasure:
    """Return a measure that counts the following rows matching `condition`."""
    return WindowMeasure("sum", f"if({condition}, 1L, 0L)", ahead=True)


def max_before(value: str) -> WindowMeasure:
    """Return a measure for the maximum non-null `value` over preceding rows."""
    return WindowMeasure("max", value)


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window partitioned by `key` and sorted by `order`, ascending with nulls first.

    Without a key, the ordering is global. Create instances with `Ordering.of`.

    Attributes:
        is_cut: Whether a row's key is split into slices; None if no key is.
        slice_no: A row's slice number within its key, increasing with the sort order.
    """

    key: str | None
    order: tuple[str, ...]
    is_cut: Column | None = None
    slice_no: Column | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: str | None, order: Sequence[str]) -> Ordering:
        """Compute slice boundaries from a count and a bounded sample of `rows`.

        `rows` only needs the same distribution as the rows to be annotated, so pass a DataFrame
        that is cheap to scan.
        """
        columns = [key, *order] if key else list(order)
        sort_keys = rows.select(F.struct(*columns).alias("place"))
        sample_size = _slice_count(rows.sparkSession) * SAMPLES_PER_SLICE
        sample = sort_keys.sample(
            sample_size / max(sort_keys.count(), sample_size), seed=0
        )
        boundaries = _choose_boundaries(sample, key)
        if key and not boundaries.size:
            return cls(key, tuple(order))

        array_type = ArrayType(sort_keys.schema["place"].dataType)
        cuts = F.sort_array(
            F.from_json(F.lit(boundaries.text), array_type, LOSSLESS_JSON_OPTIONS)
        )
        is_hot = _isin_null_safe(key, boundaries.long_keys) if key else F.lit(True)
        slice_no = F.when(
            is_hot, search_sorted(F.struct(*columns), cuts, boundaries.size)
        ).otherwise(0)
        return cls(key, tuple(order), is_hot, slice_no)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Drop exact duplicates, sharing the shuffle with `annotate` if there are no hot keys."""
        return (
            rows.repartition(self.key) if self.slice_no is None else rows
        ).distinct()

    def annotate(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        keys = [self.key] if self.key else []
        if self.slice_no is None:
            windowed = _with_window_measures(rows, keys, self.order, measures)
            result_exprs = [
                f"{m.combine(name, 'NULL')} AS {name}" for name, m in measures.items()
            ]
            return windowed.selectExpr(*rows.columns, *result_exprs)

        slice_keys = [*keys, "_slice"]
        sliced = rows.withColumn("_slice", self.slice_no)
        windowed = _with_window_measures(sliced, slice_keys, self.order, measures)
        carry_values = (
            sliced.filter(self.is_cut)
            .groupBy(*slice_keys)
            .agg(
                *(
                    F.expr(f"{m.of_slice(self.order)} AS {name}")
                    for name, m in measures.items()
                )
            )
            .selectExpr(
                *slice_keys,
                *(
                    f"{m.over(name, _build_window_sql(keys, ['_slice'], m.ahead))} AS _carried_{name}"
                    for name, m in measures.items()
                ),
            )
        )
        result_exprs = [
            f"{m.combine(n, f'_carried_{n}')} AS {n}" for n, m in measures.items()
        ]
        joined = join_on(
            windowed, F.broadcast(carry_values), slice_keys, "left", nulls_match=True
        )
        return joined.selectExpr(*rows.columns, *result_exprs)


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    *,
    key: str | None = None,
    start: int = 1,
    descending: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Assign consecutive row numbers in the given order, globally or within each key.

    The input is scanned several times, so it is materialized first unless already `stored`.
    """
    rows = rows if stored else materialize(rows)
    row_offset = count_after() if descending else count_before()
    numbered = Ordering.of(rows, key, order).annotate(rows, _passed=row_offset)
    return numbered.selectExpr(*rows.columns, f"_passed + {int(start)} AS {output_col}")


def _slice_count(spark: SparkSession) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        SLICES_PER_TASK * max(partitions, spark.sparkContext.defaultParallelism),
        MAX_SLICES,
    )


def _choose_boundaries(sample: DataFrame, key: str | None) -> Row:
    """Return evenly spaced boundaries in hot keys as JSON `text`, their count, and those keys."""
    is_boundary = f"i > 0 AND i % {SAMPLES_PER_SLICE} = 0"
    if key:
        is_boundary += f" AND i >= {HOT_KEY_SAMPLE_THRESHOLD}"
        is_boundary += (
            f" AND get(sorted, i - {HOT_KEY_SAMPLE_THRESHOLD}).{key} <=> place.{key}"
        )
    return (
        sample.selectExpr("sort_array(collect_list(place)) AS sorted")
        .selectExpr(f"filter(sorted, (place, i) -> {is_boundary}) AS cuts")
        .select(
            F.to_json("cuts", LOSSLESS_JSON_OPTIONS).alias("text"),
            F.expr("size(cuts) AS size"),
            F.expr(f"array_distinct(cuts.{key}) AS long_keys" if key else "NULL"),
        )
        .first()
    )


def _isin_null_safe(column: str, values: Sequence[object]) -> Column:
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values


def search_sorted(value: Column, cuts: Column, size: int) -> Column:
    """Count the boundaries in sorted array `cuts` that are <= `value`, using binary search."""
    strides = F.lit([2**power for power in reversed(range(max(size, 1).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.try_element_at(cuts, next_index) <= value, next_index
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _build_window_sql(
    keys: Sequence[str], order: Sequence[str], descending: bool
) -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    direction = "DESC NULLS LAST" if descending else "ASC NULLS FIRST"
    return (
        f"{partition}ORDER BY {', '.join(f'{column} {direction}' for column in order)}"
    )


def _with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    return rows.selectExpr(
        "*",
        *(
            f"{m.over(m.value, _build_window_sql(keys, order, m.ahead))} AS {n}"
            for n, m in measures.items()
        ),
    )
