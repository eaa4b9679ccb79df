"""Detect late-arriving changes that a watermark-based merge would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.time import seconds_between
from changeloom.operators.joins import lookup
from changeloom.operators.latest import last_changes
from changeloom.operators.ordered import Ordering, max_before
from changeloom.session import materialize


def find_late_changes(changes_df: DataFrame, key: str) -> DataFrame:
    """Return changes committed at or before the watermark (max `commit_ts` of earlier loads).

    `behind_seconds` is the lag behind the watermark. `is_last` flags changes that are the latest
    for their key, so dropping them would leave the row incorrect.
    """
    log_df = changes_df.select("seqno", key, "op", "commit_ts", "loaded_at")
    loads_df = materialize(
        log_df.groupBy("loaded_at").agg(F.max("commit_ts").alias("newest"))
    )
    load_order = Ordering.of(loads_df, None, ["loaded_at"])
    watermarks_df = load_order.annotate(
        loads_df, watermark_ts=max_before("newest")
    ).drop("newest")

    late_df = (
        lookup(log_df, watermarks_df, "loaded_at")
        .filter("commit_ts <= watermark_ts")
        .distinct()
    )
    latest_df = last_changes(log_df, key).selectExpr(key, "seqno AS last_seqno")
    return lookup(late_df, latest_df, key, how="inner").select(
        *late_df.columns,
        seconds_between("commit_ts", "watermark_ts").alias("behind_seconds"),
        F.expr("seqno = last_seqno AS is_last"),
    )
