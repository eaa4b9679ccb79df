"""Joins optimized for skewed keys and for small batches against very large tables.

None of them forces a broadcast: Spark broadcasts a side only after checking its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension with one row per key, preserving skew join optimization.

    Adaptive query execution splits a skewed partition only if no other operator relies on the
    join's shuffles. Deduplicating the dimension by the join key just before the join, or
    aggregating by that key just after it, would reuse them and silently disable the optimization.
    Joining on computed copies of the keys prevents both.
    """
    key_copies = {f"_{key}": F.expr(f"greatest({key}, {key})") for key in keys}
    condition = F.expr(" AND ".join(f"greatest({key}, {key}) = _{key}" for key in keys))
    return facts.join(
        dimension.withColumns(key_copies).drop(*keys), condition, how
    ).drop(*key_copies)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys`, optionally with null-safe equality."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_{key}" for key in keys}
    condition = F.expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, *keys: str, nulls_match: bool = False
) -> DataFrame:
    """Return the target rows whose key occurs in `batch`. Assumes neither side is skewed.

    An outer or anti join cannot broadcast its preserved side. Prefiltering the target with this
    semi join lets a small batch scan the table without shuffling it.
    """
    return join_on(target, batch.select(*keys), keys, "left_semi", nulls_match)


def semi_join_skewed(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `other_df`. Either side may be skewed."""
    return children_of(rows, other_df.select(key).distinct(), key)


def children_of(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows that reference a row in `parents`, which must be unique on `key`."""
    return lookup(rows, parents.select(key), key, how="left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
