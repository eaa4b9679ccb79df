"""Maintain SCD Type 2 history by comparing current rows with the open versions on every run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.bronze.replica import Replica
from changeloom.operators.latest import IS_WRITE
from changeloom.runs import Run
from changeloom.schema import SourceTable
from changeloom.storage.table import Table


def build_version_struct(source: SourceTable, run: Run) -> Column:
    """Build a struct for a row's candidate version, valid from this run's timestamp."""
    return F.struct(
        *source.columns,
        "seqno",
        run.time.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.md5(F.concat_ws("/", source.key, run.time)).alias("scd_id"),
    )


def compute_version_changes(
    pairs: DataFrame, source: SourceTable, run: Run
) -> DataFrame:
    """Return the versions to close or open, given each key's `old` open version and `new` one.

    A change in a tracked column closes the old version and opens the new one. An old version
    without a new one is closed only if `source.closes_on_delete` is set.
    """
    unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in source.tracked
    )
    closed_version = F.col("old").withField("valid_to", run.time)
    return (
        pairs.filter(
            f"if(new IS NULL, {source.closes_on_delete}, old IS NULL OR NOT ({unchanged}))"
        )
        .select(F.inline(F.array(closed_version, "new")))
        .filter("valid_from IS NOT NULL")
    )


@dataclass(frozen=True)
class History:
    """SCD Type 2 history of a source table, with validity intervals bounded by run timestamps.

    Open and closed versions are in separate partitions, so runs and marts can prune closed ones.
    Out-of-order runs are skipped, and their changes are picked up by the next run.
    """

    source: SourceTable
    table: Table

    def versions(self) -> DataFrame:
        """Return all versions, both open and closed."""
        return self.table.read().drop("is_open")

    def open_versions(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the open versions, optionally filtered to the given distinct keys."""
        return self.table.read(keys).filter("is_open").drop("is_open")

    def snapshot(self, current: DataFrame, run: Run) -> None:
        """Update the history from a full snapshot. Missing keys are treated as deleted."""
        latest = current.select(
            self.source.key, build_version_struct(self.source, run).alias("new")
        )
        self._record(latest, self.table.before(run.label), "full", run)

    def follow(self, replica: Replica, run: Run) -> None:
        """Update the history incrementally, for keys written to the replica since the last run."""
        key = self.source.key
        changed = replica.changed_since(self.table.last_label())
        version_or_null = F.when(
            F.expr(IS_WRITE), build_version_struct(self.source, run)
        )
        latest = changed.select(key, version_or_null.alias("new"))
        self._record(latest, self.table.candidates(run.label, changed), "left", run)

    def _record(
        self, latest: DataFrame, existing: DataFrame | None, how: str, run: Run
    ) -> None:
        if run.precedes(self.table.last_label()):
            return
        if existing is None:
            changes = latest.filter("new IS NOT NULL").select("new.*")
        else:
            key = self.source.key
            open_versions = existing.filter("is_open").drop("is_open")
            pairs = latest.join(
                open_versions.selectExpr(key, "struct(*) AS old"), key, how
            )
            changes = compute_version_changes(pairs, self.source, run)
        self.table.merge(
            changes.selectExpr("*", "valid_to IS NULL AS is_open"), run.label
        )
