"""Deduplication to the latest row per key, and change log ordering rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Changes to the same id are applied in this order. A null commit timestamp sorts first.
CHANGE_ORDER = ("commit_ts", "seqno")
POSITION = "struct(commit_ts, seqno)"

# Any op other than 'D' is an upsert, including the null op of a full load.
IS_DELETE = "(op <=> 'D')"
IS_WRITE = f"(NOT {IS_DELETE})"

# Ids that differ only in this many low-order bits belong to the same bucket.
ID_BUCKET_BITS = 10


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order`, treating nulls as the lowest value.

    Spark plans this top-1 as a partial group limit before the shuffle, so every map task emits at
    most one row per key, regardless of skew. Unlike `max_by(struct(*))`, it also lets unused
    columns be pruned from the scan.
    """
    order_sql = ", ".join(f"{column} DESC NULLS LAST" for column in order)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql})"
    )
    return (
        rows.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def last_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per key, which may be a delete."""
    return get_latest_per_key(changes, keys, CHANGE_ORDER)


def last_changes_by_block(changes: DataFrame, key: str) -> DataFrame:
    """Return `last_changes` for an integer id, clustered and sorted in blocks of adjacent ids.

    This layout compresses better and greatly reduces shuffle in downstream aggregations and key
    tests. An extra scan detects the blocks that may be too large for one task, at most one per
    shuffle partition. Those are deduplicated by id before their shuffle instead.
    """
    num_partitions = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_block = changes.selectExpr(
        "*", f"coalesce(shiftright({key}, {ID_BUCKET_BITS}), 0) AS _block"
    )
    (hot_blocks,) = with_block.freqItems(
        ["_block"], max(1 / num_partitions, 1e-4)
    ).first()
    is_hot = f"_block IN ({', '.join(map(str, hot_blocks))})" if hot_blocks else "false"
    clustered = last_changes(
        with_block.filter(f"NOT ({is_hot})").repartition("_block"), "_block", key
    )
    return clustered.union(last_changes(with_block.filter(is_hot), key)).drop("_block")


def get_current_rows(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row per key, excluding keys whose latest change is a delete."""
    return last_changes(changes, *keys).filter(IS_WRITE)
