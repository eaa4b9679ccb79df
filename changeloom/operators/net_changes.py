"""Net changes between two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def changed_images(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return `old` and `new` row image structs per changed key, null where the row is absent."""
    row_image = f"struct({', '.join(after.columns)})"
    return (
        before.selectExpr(key, f"{row_image} AS old")
        .join(after.selectExpr(key, f"{row_image} AS new"), key, "full")
        .filter("NOT old <=> new")
    )


def compute_net_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the 'DELETE' and 'INSERT' rows that transform `before` into `after`.

    An update is a delete/insert pair with `is_update` set. Keys with no net change are omitted.
    """
    return (
        changed_images(before, after, key)
        .selectExpr(
            "old IS NOT NULL AND new IS NOT NULL AS is_update",
            "stack(2, 'DELETE', old, 'INSERT', new) AS (change_action, image)",
        )
        .filter("image IS NOT NULL")
        .select("image.*", "change_action", "is_update")
    )
