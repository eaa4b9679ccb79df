"""As-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeloom.operators.joins import union_all
from changeloom.operators.ordered import Ordering, max_before
from changeloom.session import materialize


def join_as_of(
    facts: DataFrame, states: DataFrame, key: str, time_col: str, fact_id: str
) -> DataFrame:
    """Add to each fact the `state` that was effective for its key as of `time_col`.

    `states` contains the key, `since` (null for no lower bound) and a `state` struct. The maximum
    state starting at or before the fact's time is selected, so the struct's first field should be
    its version. Facts and states are unioned into one timeline per key instead of being joined,
    so the cost of a hot key scales with the sum of their row counts rather than the product.
    """
    timeline = materialize(
        union_all(
            [
                facts.selectExpr("*", f"{time_col} AS _at"),
                states.selectExpr(key, "since AS _at", "state AS _begins").distinct(),
            ]
        )
    )
    # State rows have a null fact id, so they sort before facts with the same timestamp.
    ordering = Ordering.of(timeline, key, ["_at", fact_id])
    return (
        ordering.annotate(timeline, state=max_before("_begins"))
        .filter("_begins IS NULL")
        .select(*facts.columns, "state")
    )
