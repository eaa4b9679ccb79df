"""Storage layout of the warehouse layers under a single root directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.bronze.replica import Replica
from changeloom.history.snapshots import History
from changeloom.operators.joins import union_all
from changeloom.operators.latest import IS_WRITE
from changeloom.runs import REPORT_RUN, Run
from changeloom.schema import SourceTable
from changeloom.session import run_concurrently, new_scratch_path, scratch_scope
from changeloom.sources.envelopes import RoutedEnvelopes
from changeloom.sources.feeds import Feeds, Tables, labelled
from changeloom.storage import files
from changeloom.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables of every layer and tracks completed job runs."""

    spark: SparkSession
    root: str
    rewound_to: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def loaded(cls, feeds: Feeds, tables: Sequence[SourceTable]) -> Warehouse:
        """Create a scratch warehouse and run the initial load of the given tables' replicas."""
        warehouse = cls.scratch(feeds.spark)
        loads = (
            partial(warehouse.replica(t).merge, feeds.changes(t), REPORT_RUN)
            for t in tables
        )
        run_concurrently(feeds.spark, loads)
        return warehouse

    def before(self, run: Run) -> Tables:
        """Return a view of the source tables as of the start of `run`, excluding its writes."""
        return replace(self, rewound_to=run.label)

    def table(
        self,
        name: str,
        *keys: str,
        nulls_match: bool = False,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return a table by its name, given as `layer/name`."""
        return Table(self.spark, f"{self.root}/{name}", keys, nulls_match, partition_by)

    def routed_envelopes(self, *domains: str) -> RoutedEnvelopes:
        """Return the parsed and quarantined envelopes for the job that loads these domains."""
        name = "_".join(sorted(set(domains)))
        return RoutedEnvelopes(self.spark, f"{self.root}/raw/routed_{name}")

    def replica(self, source: SourceTable) -> Replica:
        """Return the bronze replica of a source table."""
        name = source.name.lower()
        collisions = self.table(f"audit/{name}_id_collisions")
        return Replica(source, self.table(f"bronze/{name}", source.key), collisions)

    def history(self, source: SourceTable) -> History:
        """Return the silver history of a source table."""
        name = f"silver/{source.name.lower()}"
        return History(
            source, self.table(name, source.key, "valid_from", partition_by=["is_open"])
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/state/streams/{stream_name}"

    def current(self, table: SourceTable, wanted: DataFrame | None = None) -> DataFrame:
        ids = None if wanted is None else wanted.select(table.key).distinct()
        return self._last_changes(table, ids).filter(IS_WRITE).drop("merged_at")

    def stacked(self, tables: Sequence[SourceTable]) -> DataFrame:
        return union_all(labelled(self.current(table), table) for table in tables)

    def highest_id(self, table: SourceTable) -> int:
        return self._last_changes(table).agg(F.max(table.key)).first()[0] or 0

    def update_history(self, tables: Sequence[SourceTable], run: Run) -> None:
        """Update the history of each tracked table from its replica."""
        tracked_tables = (table for table in tables if table.tracked)
        jobs = (
            partial(self.history(table).follow, self.replica(table), run)
            for table in tracked_tables
        )
        with scratch_scope(self.spark):
            run_concurrently(self.spark, jobs)

    def finished_runs(self, job: str) -> list[str]:
        """Return the labels of a job's completed runs, oldest first."""
        return files.list_names(self.spark, self._finished(job))

    def has_finished(self, job: str, label: str | None) -> bool:
        return bool(label) and files.exists(
            self.spark, f"{self._finished(job)}/{label}"
        )

    def finished_before(self, job: str, run: Run) -> str | None:
        """Return the label of the job's latest completed run other than `run`, or None."""
        return max(
            (label for label in self.finished_runs(job) if label != run.label),
            default=None,
        )

    def mark_finished(self, job: str, run: Run, position: str = "") -> None:
        """Write a completion marker for a run, recording the input position it reached."""
        if not self.has_finished(job, run.label):
            files.publish_text(
                self.spark, f"{self._finished(job)}/{run.label}", position
            )

    def position(self, job: str, label: str | None) -> str | None:
        """Return the input position reached by a run, or None if none was recorded."""
        if not self.has_finished(job, label):
            return None
        return files.read_text(self.spark, f"{self._finished(job)}/{label}") or None

    def _finished(self, job: str) -> str:
        return f"{self.root}/state/finished/{job}"

    def _last_changes(
        self, table: SourceTable, ids: DataFrame | None = None
    ) -> DataFrame:
        replica_table = self.replica(table).table
        if replica_table.has(self.rewound_to):
            return replica_table.before(self.rewound_to, ids)
        return replica_table.read(ids)
