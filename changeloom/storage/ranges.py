"""Range partitioning of a table's rows by key."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from changeloom.operators.ordered import search_sorted

LOWEST, HIGHEST = -(2**63), 2**63 - 1


class RangePartition(NamedTuple):
    """A directory of `size` bytes with partitioning values (see `place`) in [`low`, `high`]."""

    folder: str
    size: int
    low: int = LOWEST
    high: int = HIGHEST


def place(rows: DataFrame, key: str) -> Column:
    """Return the partitioning value: an integer key itself, to cluster recent IDs, else a hash."""
    is_integral = isinstance(rows.schema[key].dataType, IntegralType)
    return (
        F.coalesce(F.col(key).cast("long"), F.lit(LOWEST))
        if is_integral
        else F.xxhash64(key)
    )


def get_partition_boundaries(
    partitions: Sequence[RangePartition], *extra_boundaries: int
) -> list[int]:
    """Return sorted lower bounds of ranges that never cross an existing partition boundary."""
    boundaries = {
        LOWEST,
        *extra_boundaries,
        *(p.low for p in partitions),
        *(p.high + 1 for p in partitions),
    }
    return sorted(boundaries - {HIGHEST + 1})


def get_range_index(rows: DataFrame, key: str, cuts: Sequence[int]) -> Column:
    if len(cuts) == 1:
        return F.lit(0)
    boundaries_col = F.from_json(F.lit(json.dumps(cuts)), "array<bigint>")
    return search_sorted(place(rows, key), boundaries_col, len(cuts)) - 1


def compute_quantile_boundaries(
    rows: DataFrame, key: str, num_ranges: int
) -> list[int]:
    """Return boundaries for about `num_ranges` equal-sized ranges. A hot key gets its own range."""
    percentiles = [i / num_ranges for i in range(num_ranges + 1)]
    quantiles = (
        rows.agg(F.percentile_approx(place(rows, key), percentiles)).first()[0] or []
    )
    return quantiles + [
        q + 1 for q, next_q in pairwise(quantiles + quantiles[-1:]) if q == next_q
    ]


def split_oversized_ranges(
    rows: DataFrame, key: str, cuts: Sequence[int], size_ratio: float, max_splits: int
) -> Sequence[int]:
    """Add boundaries to `cuts` that split oversized ranges into half-full ones.

    `size_ratio` is the total data size divided by the size limit of one range. Only the key column
    is read, and at most about `max_splits` boundaries are added.
    """
    if size_ratio <= 1:
        return cuts
    range_index = get_range_index(rows, key, cuts)
    row_counts = dict(rows.groupBy(range_index.alias("range_no")).count().collect())
    max_rows_per_range = sum(row_counts.values()) / size_ratio
    oversized = {
        index: count
        for index, count in row_counts.items()
        if count > max_rows_per_range
    }
    if not oversized:
        return cuts
    num_ranges = min(int(2 * sum(oversized.values()) / max_rows_per_range), max_splits)
    return sorted(
        {
            *cuts,
            *compute_quantile_boundaries(
                rows.filter(range_index.isin(*oversized)), key, num_ranges
            ),
        }
    )


def touched(
    partitions: Sequence[RangePartition], batch_df: DataFrame, key: str
) -> list[RangePartition]:
    """Return the partitions that may contain any of the batch's keys."""
    cuts = get_partition_boundaries(partitions)
    if len(cuts) == 1:
        return list(partitions)
    range_indices = (
        batch_df.select(get_range_index(batch_df, key, cuts)).distinct().collect()
    )
    lower_bounds = sorted(cuts[index] for (index,) in range_indices)
    return [
        p
        for p in partitions
        if bisect_left(lower_bounds, p.low) < bisect_right(lower_bounds, p.high)
    ]
