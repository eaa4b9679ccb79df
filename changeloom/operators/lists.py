"""Ordered list aggregation per key, sorted in bounded blocks that are built in parallel.

Each list is split by its entries' unique ids, so no block exceeds 2^BLOCK_BITS entries, regardless
of skew. The final task for a key only concatenates the sorted blocks. The result is still one
row per key, which Spark limits to 2 GB. The writers in `marts.exports` have no such limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

BLOCK_BITS = 16


def collect_array_blocks(
    rows: DataFrame, key: str, order: Sequence[str], entry: str
) -> DataFrame:
    """Collect `entry` into an ordered `entries` array per key and `block`, with its `entry_count`.

    `order` contains integer SQL expressions, the last of which is the row id.
    """
    entries_sql = "sort_array(collect_list(struct(place, entry))).entry AS entries"
    blocks = _group_by_block(rows, key, order, entry)
    return blocks.agg(F.count("*").alias("entry_count"), F.expr(entries_sql))


def concat_array_blocks(blocks: DataFrame, key: str, name: str) -> DataFrame:
    """Concatenate the output of `collect_array_blocks` into one ordered array per key."""
    concat_sql = "flatten(sort_array(collect_list(struct(block, entries))).entries)"
    return blocks.groupBy(key).agg(F.expr(concat_sql).alias(name))


def collect_text_blocks(
    rows: DataFrame, key: str, row_id: str, text: str, sep: str = ""
) -> DataFrame:
    """Concatenate `text` in ascending id order per key and `block`, with its `entry_count`."""
    blocks = _group_by_block(rows, key, [row_id], text)
    return blocks.agg(
        F.count("*").alias("entry_count"), _concat_ordered("entry", "place", sep)
    )


def concat_text_blocks(blocks: DataFrame, key: str, sep: str = "") -> DataFrame:
    """Concatenate the output of `collect_text_blocks` into one `text` per key, in block order."""
    entry_count = F.sum("entry_count").alias("entry_count")
    return blocks.groupBy(key).agg(entry_count, _concat_ordered("text", "block", sep))


def _concat_ordered(value: str, sort_col: str, sep: str) -> Column:
    sorted_values = f"sort_array(collect_list(struct({sort_col}, {value}))).{value}"
    return F.expr(f"array_join({sorted_values}, '{sep}') AS text")


def _group_by_block(
    rows: DataFrame, key: str, order: Sequence[str], entry: str
) -> GroupedData:
    *order_prefix, row_id = order
    id_block = f"shiftright({row_id}, {BLOCK_BITS})"
    block = F.expr(f"array({', '.join([*order_prefix, id_block])})")
    # Evaluate entries after the shuffle, because their input columns are smaller.
    shuffled = rows.withColumn("block", block).repartition(key, "block")
    entries = shuffled.selectExpr(
        key, "block", f"{row_id} AS place", f"{entry} AS entry"
    )
    return entries.groupBy(key, "block")
