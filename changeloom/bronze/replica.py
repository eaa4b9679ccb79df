"""Merge CDC changes into a bronze replica."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.time import EPOCH, timestamp_literal
from changeloom.operators.latest import (
    IS_DELETE,
    IS_WRITE,
    POSITION,
    last_changes,
    last_changes_by_block,
)
from changeloom.operators.net_changes import changed_images, compute_net_changes
from changeloom.runs import Run
from changeloom.schema import CHANGE_COLUMNS, SourceTable
from changeloom.sources.feeds import Feeds
from changeloom.storage.incremental import signed_changes
from changeloom.storage.table import Table

# Maximum assumed clock skew: how far a change's delivery time may precede its commit time.
CLOCK_SKEW = timedelta(days=1)


@dataclass(frozen=True)
class Replica:
    """A replica of a source table, holding the latest change per key and its merge timestamp.

    Deletes are retained as tombstones and excluded from `current`. Tombstones prevent late updates
    from restoring deleted rows and let downstream layers pick up deletes incrementally.

    Attributes:
        collisions: Log of procedure-inserted rows later overwritten by a source row with the same
            key. Created the first time a procedure allocates IDs.
    """

    source: SourceTable
    table: Table
    collisions: Table | None = None

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return active (non-deleted) rows, optionally limited to the distinct keys in `among`."""
        return self.table.read(among).filter(IS_WRITE)

    def merge(self, changes_df: DataFrame, run: Run) -> None:
        """Merge a batch. Late, duplicate and replayed changes never overwrite a newer change."""
        key = self.source.key
        # A merge sorts by key anyway, whereas the initial load is written without re-sorting.
        latest_df = (last_changes if self.table.exists() else last_changes_by_block)(
            changes_df, key
        )
        existing_df = self.table.candidates(run.label, changes_df)
        if existing_df is not None:
            self._log_collisions(existing_df, latest_df, run)
            positions_df = existing_df.selectExpr(key, f"{POSITION} AS held")
            latest_df = latest_df.join(positions_df, key, "left").filter(
                f"held IS NULL OR {POSITION} > held"
            )
        self.write(latest_df, run)

    def mirror(self, rows: DataFrame, run: Run) -> None:
        """Sync the replica to a full snapshot, writing only the differences."""
        existing_df = self.table.before(run.label)
        if existing_df is not None:
            rows = (
                changed_images(existing_df.filter(IS_WRITE), rows, self.source.key)
                .select(
                    F.coalesce("new", F.col("old").withField("op", F.lit("D"))).alias(
                        "row"
                    )
                )
                .select("row.*")
            )
        self.write(rows, run)

    def write(self, rows: DataFrame, run: Run) -> None:
        """Upsert rows unconditionally. Expects one row per key."""
        upserts_df = rows.select(
            *CHANGE_COLUMNS, *self.source.columns, run.time.alias("merged_at")
        )
        self.table.merge(upserts_df, run.label)

    def changed_since(self, run_label: str | None) -> DataFrame:
        """Return rows and tombstones written after `run_label`, or all of them if it is None."""
        return self.table.written_after(run_label)

    def signed_changes(
        self, start_label: str | None, end_label: str | None = None
    ) -> DataFrame:
        """Return non-deleted rows written (`sign` 1) or replaced (`sign` -1) between two labels."""
        return signed_changes(self.table, start_label, end_label).filter(IS_WRITE)

    def net_changes_since(self, run_label: str | None) -> DataFrame:
        """Return the net changes for a consumer that last read the replica as of `run_label`.

        Only keys written since that run are compared, avoiding a full snapshot diff.
        """
        return compute_net_changes(*self._sides(run_label, None), self.source.key)

    def changed_images(self, start_label: str, end_label: str) -> DataFrame:
        """Return the `old` and `new` row images of each key that changed between two labels."""
        return changed_images(*self._sides(start_label, end_label), self.source.key)

    def watch_for_collisions(self, run: Run) -> None:
        """Initialize the collision log. Call before writing rows with locally allocated IDs."""
        if not self.collisions.exists():
            empty_df = self.table.read().limit(0)
            self.collisions.append(self._displaced(empty_df, empty_df, run))

    def _log_collisions(
        self, existing_df: DataFrame, incoming_df: DataFrame, run: Run
    ) -> None:
        if self.collisions and self.collisions.exists():
            self.collisions.append(
                self._displaced(existing_df, incoming_df, run), run.label
            )

    def _displaced(
        self, existing_df: DataFrame, incoming_df: DataFrame, run: Run
    ) -> DataFrame:
        local_rows_df = existing_df.filter(f"seqno IS NULL AND {IS_WRITE}").select(
            *self.source.columns
        )
        incoming_keys_df = incoming_df.selectExpr(
            self.source.key, "seqno AS displaced_by"
        )
        return local_rows_df.join(incoming_keys_df, self.source.key).withColumn(
            "displaced_at", run.time
        )

    def _sides(self, start_label: str | None, end_label: str | None) -> list[DataFrame]:
        signed_df = self.signed_changes(start_label, end_label)
        return [
            signed_df.filter(f"sign = {sign}").select(*self.source.columns)
            for sign in (-1, 1)
        ]


def merge_above_watermark(
    target: Table, feeds: Feeds, source: SourceTable, run: Run
) -> None:
    """Merge changes committed after the target's latest commit, applying deletes as hard deletes.

    Feed date partitions before the watermark are pruned. The trade-off is that late-arriving
    changes are dropped: `find_late_changes` reports them, and `Replica` handles them without loss.
    """
    existing_df = target.before(run.label)
    watermark = (
        None if existing_df is None else existing_df.agg(F.max("commit_ts")).first()[0]
    ) or EPOCH
    changes_df = feeds.from_folders_since((watermark - CLOCK_SKEW).date()).changes(
        source
    )
    new_changes_df = changes_df.filter(
        F.col("commit_ts") > timestamp_literal(watermark)
    )
    latest_df = last_changes(new_changes_df, *target.keys).withColumn(
        "merged_at", run.time
    )
    target.merge(latest_df, run.label, delete_when=IS_DELETE)
