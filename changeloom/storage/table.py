"""A copy-on-write table of immutable Parquet directories, always read with a plain scan.

Plain Parquet has no MERGE or atomic overwrite, so every write goes to new directories and becomes
visible only once its commit marker exists. A failed job leaves the previous version readable, and
a retried write is detected by its label and skipped. Data is range-partitioned by the first key,
and partitions are split when they exceed the size limit. A merge rewrites only the affected
partitions. This module never deletes files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from changeloom.operators.joins import join_on, filter_by_batch_keys, union_all
from changeloom.operators.latest import get_latest_per_key
from changeloom.session import get_range_bytes, create_literal_df
from changeloom.storage import files, ranges
from changeloom.storage.id_sets import join_ids
from changeloom.storage.ranges import RangePartition
from changeloom.storage.versions import Version, Versions

REPLACE = "replace"
APPEND = "append"
MERGE = "merge"
COMPACT = "compact"

# Compact appends once more than this many of them are below the range size limit.
SMALL_APPENDS = 8
RANGES_PER_SPLIT = 4096
# Minimum and maximum on-disk bytes per sort task. The data is about ten times larger in memory.
LEAST_SORT_BYTES = 2**20
MOST_SORT_BYTES = 16 * 2**20
# Below this on-disk size, shuffling the data is faster than building a bitmap of the batch's IDs.
MIN_SEARCH_BYTES = 2**20
# Compresses much better than Spark's default, especially for JSON. `replace` uses the session's
# codec, because the size in that codec determines how many ranges an initial load is split into.
CODEC = "zstd"
METADATA_COLUMNS = {"_deleted": "boolean", "write_id": "string", "key_range": "integer"}


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Supports one writer at a time, except for concurrent appends.

    Appends and merges may add columns and widen numeric types. New columns are null in older rows.

    Attributes:
        keys: The merge key columns. The first determines a row's range partition.
        nulls_match: Whether keys are nullable and compared with null-safe equality.
        partition_by: Columns that further partition each data directory.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    nulls_match: bool = False
    partition_by: Sequence[str] = ()

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table with the key and partition settings of its latest commit."""
        return cls(spark, path, **cls(spark, path)._newest().settings)

    @property
    def versions(self) -> Versions:
        return Versions(self.spark, f"{self.path}/_writes")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.count() > 0

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return self.versions.labelled(label) is not None

    def last_label(self) -> str | None:
        """Return the label of the latest labelled commit, or None if there is none."""
        latest = self.versions.newest()
        return latest.last_label if latest else None

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first. This reads every commit marker."""
        return [
            version.label
            for version in self._after(0, self.versions.count())
            if version.label
        ]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot.

        If given, `among` holds distinct values of the leading keys to filter on, and other ranges
        are pruned. Pass materialized keys, so that Spark can decide whether to broadcast them.
        """
        return self._rows(self._newest(), among)

    def before(self, label: str, among: DataFrame | None = None) -> DataFrame | None:
        """Read the snapshot preceding a labelled write, committed or not; None if there is none."""
        version = self._before(label)
        return self._rows(version, among) if version else None

    def candidates(self, label: str, batch_df: DataFrame) -> DataFrame | None:
        """Like `before`, but skip rows whose first key is not in the batch when that saves work."""
        version = self._before(label)
        if version is None:
            return None
        pruned_version = self._near(version, batch_df)
        ids_df = batch_df.select(self.keys[0])
        rows = self._rows(pruned_version)
        return (
            join_ids(rows, ids_df, self.keys[0])
            if self._packs(pruned_version, ids_df)
            else rows
        )

    def without(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Anti join a batch by key against `existing_df`, a subset of this table's rows."""
        keys_df = existing_df.select(*self.keys)
        if self._packs(self._newest(), batch_df.select(*self.keys)):
            return join_ids(batch_df, keys_df, *self.keys, how="left_anti")
        return join_on(batch_df, keys_df, self.keys, "left_anti", self.nulls_match)

    def as_of(self, label: str, among: DataFrame | None = None) -> DataFrame:
        """Read the snapshot as of a labelled commit."""
        return self._rows(self._labelled(label), among)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by a labelled commit."""
        version = self._labelled(label)
        return _select_live_rows(self._scan([version.written], version.schema))

    def written_after(
        self, label: str | None, end_label: str | None = None
    ) -> DataFrame:
        """Return the rows inserted or updated since a labelled commit, or all if it is not found.

        `end_label` identifies the last commit to include.
        """
        start = self.versions.labelled(label)
        end = self._labelled(end_label) if end_label else self._newest()
        new_versions = self._after(start.number, end.number) if start else []
        operations = [version.kind for version in new_versions]
        if start is None or REPLACE in operations:
            return self._rows(end)
        rows = self._scan(
            [v.written for v in new_versions if v.kind != COMPACT], end.schema
        )
        needs_dedup = MERGE in operations and len(operations) > 1
        return _select_live_rows(
            get_latest_per_key(rows, self.keys, ["write_id"]) if needs_dedup else rows
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with `rows`."""
        if not self.has(label):
            written = self._put(rows, codec=None)
            self._commit(REPLACE, label, rows.schema, written, [written])

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows without modifying existing ones."""
        if self.has(label):
            return
        self._commit(APPEND, label, rows.schema, written := self._put(rows), [written])
        latest = self._newest()
        max_bytes = get_range_bytes(self.spark)
        small_appends = [
            p
            for p in latest.parts
            if p.size < max_bytes and p == RangePartition(p.folder, p.size)
        ]
        if len(small_appends) > SMALL_APPENDS:
            self._fold(latest._replace(parts=small_appends))

    def merge(
        self, rows: DataFrame, label: str = "", delete_when: str = "false"
    ) -> None:
        """Upsert one row per key, or delete the key where `delete_when` is true."""
        latest = self.versions.newest()
        if latest is None:
            self.replace(rows.filter(f"({delete_when}) IS NOT TRUE"), label)
        elif not self.has(label):
            written = self._put(rows.selectExpr("*", f"{delete_when} AS _deleted"))
            schema = self._widest(latest.schema, rows.schema)
            changes_df = self._scan([written.folder], schema)
            affected = self._near(latest, changes_df)
            partitions = self._rewrite(
                affected.parts,
                written,
                schema,
                ranges.get_partition_boundaries(latest.parts),
            )
            self._commit(MERGE, label, schema, written, partitions, affected.parts)

    def compact(self) -> None:
        """Rewrite all rows into evenly sized range partitions."""
        self._fold(self._newest())

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return [f"{self.path}/{p.folder}" for p in self._newest().parts]

    def superseded(self) -> list[str]:
        """Return directories needed only for time travel, which a retention policy may expire."""
        history = self._after(0, self.versions.count())
        all_folders = {
            name for v in history for name in (v.written, *(p.folder for p in v.parts))
        }
        return sorted(
            {f"{self.path}/{name}" for name in all_folders} - set(self.folders())
        )

    def _newest(self) -> Version:
        if version := self.versions.newest():
            return version
        raise FileNotFoundError(f"Nothing has been written to {self.path}.")

    def _labelled(self, label: str) -> Version:
        if version := self.versions.labelled(label):
            return version
        raise KeyError(f"{self.path} has no write labelled {label!r}.")

    def _before(self, label: str) -> Version | None:
        version = self.versions.labelled(label)
        return (
            self.versions.numbered(version.number - 1)
            if version
            else self.versions.newest()
        )

    def _after(self, start: int, end: int) -> list[Version]:
        return [self.versions.numbered(number) for number in range(start + 1, end + 1)]

    def _near(self, version: Version, batch_df: DataFrame) -> Version:
        return version._replace(
            parts=ranges.touched(version.parts, batch_df, self.keys[0])
        )

    def _packs(self, version: Version, keys_df: DataFrame) -> bool:
        """Return whether to use a bitmap join, which needs a single integer key and enough data."""
        key, *other_keys = keys_df.columns
        key_types = (
            schema[key].dataType for schema in (keys_df.schema, version.schema)
        )
        if (
            other_keys
            or self.nulls_match
            or not all(isinstance(dtype, IntegralType) for dtype in key_types)
        ):
            return False
        return sum(p.size for p in version.parts) >= MIN_SEARCH_BYTES

    def _rows(self, version: Version, among: DataFrame | None = None) -> DataFrame:
        if among is None:
            folders = [p.folder for p in version.parts]
            return self._scan(folders, version.schema).drop(*METADATA_COLUMNS)
        rows = self._rows(pruned_version := self._near(version, among))
        if self._packs(pruned_version, among):
            return join_ids(rows, among, *among.columns)
        return filter_by_batch_keys(
            rows, among, *among.columns, nulls_match=self.nulls_match
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        schema = StructType(list(schema))
        for name, dtype in METADATA_COLUMNS.items():
            schema.add(name, dtype)
        if not folders:
            return create_literal_df(self.spark, [], schema.toNullable().toDDL())
        paths = [files.literal_glob(f"{self.path}/{folder}") for folder in folders]
        rows = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return rows if rows.columns == schema.names else rows.select(*schema.names)

    def _new_folder(self) -> str:
        return f"write_id={self.versions.count() + 1:09d}-{uuid.uuid4().hex[:12]}"

    def _part(self, folder: str, *bounds: int) -> RangePartition:
        return RangePartition(
            folder, files.get_folder_size(self.spark, f"{self.path}/{folder}"), *bounds
        )

    def _put(self, rows: DataFrame, codec: str | None = CODEC) -> RangePartition:
        """Write rows as is to a single partition that covers the full key range."""
        folder = f"{self._new_folder()}/key_range=0"
        writer = rows.write.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{folder}", compression=codec)
        return self._part(folder)

    def _rewrite(
        self,
        existing: Sequence[RangePartition],
        changes: RangePartition,
        schema: StructType,
        cuts: Sequence[int],
    ) -> list[RangePartition]:
        """Apply changes to the given partitions and split oversized ranges in a single shuffle."""
        rows = union_all(
            self._scan([p.folder for p in partitions], schema).withColumn(
                "_is_change", F.lit(is_change)
            )
            for partitions, is_change in ((existing, False), ([changes], True))
        ).drop("write_id")
        total_bytes = sum(p.size for p in (*existing, changes))
        size_ratio = total_bytes / get_range_bytes(self.spark)
        cuts = ranges.split_oversized_ranges(
            rows, self.keys[0], cuts, size_ratio, RANGES_PER_SPLIT
        )

        replace_conditions = [
            f"max(_is_change) OVER (PARTITION BY {', '.join(self._order(cuts))})"
        ]
        replace_conditions += [
            f"{key} IS NOT NULL" for key in self.keys if not self.nulls_match
        ]
        merged_df = (
            self._in_key_order(rows, cuts, total_bytes)
            .withColumn("_replaced", F.expr(" AND ".join(replace_conditions)))
            .filter("if(_is_change, _deleted IS NOT TRUE, NOT _replaced)")
        )
        return self._put_ranges(merged_df.select(*schema.names, "key_range"), cuts)

    def _order(self, cuts: Sequence[int]) -> list[str]:
        """Return the sort columns, omitting a constant `key_range` to avoid a window reshuffle."""
        return ["key_range", *self.keys] if cuts[1:] else [*self.keys]

    def _in_key_order(
        self, rows: DataFrame, cuts: Sequence[int], total_bytes: int
    ) -> DataFrame:
        """Add `key_range` and sort by key, using the on-disk `total_bytes` to bound task size.

        Rows with adjacent keys are similar, so clustering them reduces shuffle and file sizes.
        """
        parallelism = min(
            total_bytes // LEAST_SORT_BYTES, self.spark.sparkContext.defaultParallelism
        )
        num_tasks = max(total_bytes // MOST_SORT_BYTES + 1, parallelism)
        sort_cols = self._order(cuts)
        bucketed_df = rows.withColumn(
            "key_range", ranges.get_range_index(rows, self.keys[0], cuts)
        )
        return bucketed_df.repartitionByRange(
            num_tasks, *sort_cols
        ).sortWithinPartitions(*sort_cols)

    def _put_ranges(
        self, bucketed_df: DataFrame, cuts: Sequence[int]
    ) -> list[RangePartition]:
        """Write one partition per non-empty `key_range`, with boundaries given by `cuts`."""
        folder = self._new_folder()
        writer = bucketed_df.write.partitionBy("key_range", *self.partition_by)
        writer.parquet(f"{self.path}/{folder}", compression=CODEC)

        names = files.list_names(self.spark, f"{self.path}/{folder}")
        range_indices = [int(name.partition("=")[2]) for name in names if "=" in name]
        upper_bounds = [*(boundary - 1 for boundary in cuts[1:]), ranges.HIGHEST]
        return [
            self._part(f"{folder}/key_range={i}", cuts[i], upper_bounds[i])
            for i in range_indices
        ]

    def _split(
        self, partitions: list[RangePartition], schema: StructType
    ) -> list[RangePartition]:
        """Split partitions that exceed the size limit into half-full ones."""
        max_bytes = get_range_bytes(self.spark)
        oversized = [
            p for p in partitions if self.keys and p.size > max_bytes and p.low < p.high
        ]
        if not oversized:
            return partitions
        rows = self._scan([p.folder for p in oversized], schema).drop(*METADATA_COLUMNS)
        total_bytes = sum(p.size for p in oversized)
        num_ranges = min(2 * total_bytes // max_bytes, RANGES_PER_SPLIT)
        cuts = ranges.get_partition_boundaries(
            oversized,
            *ranges.compute_quantile_boundaries(rows, self.keys[0], num_ranges),
        )
        sorted_df = self._in_key_order(rows, cuts, total_bytes)
        return [
            *sorted(set(partitions) - set(oversized)),
            *self._put_ranges(sorted_df, cuts),
        ]

    def _fold(self, version: Version) -> None:
        written = self._put(self._rows(version).hint("rebalance", *self.partition_by))
        self._commit(COMPACT, "", version.schema, written, [written], version.parts)

    def _widest(
        self, existing_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        if existing_schema.toNullable() == incoming_schema.toNullable():
            return existing_schema
        union_df = union_all(
            self._scan([], schema) for schema in (existing_schema, incoming_schema)
        )
        return union_df.drop(*METADATA_COLUMNS).schema

    def _commit(
        self,
        operation: str,
        label: str,
        schema: StructType,
        written: RangePartition,
        added: list[RangePartition],
        removed: Sequence[RangePartition] = (),
    ) -> None:
        added, removed = self._split(added, schema), set(removed)
        settings = {
            name: getattr(self, name)
            for name in ("keys", "nulls_match", "partition_by")
        }
        initial_version = Version(
            1, operation, label, label or None, written.folder, added, schema, settings
        )

        def build_next_version(latest: Version | None) -> Version | None:
            if latest is None:
                return initial_version
            if not removed <= set(latest.parts):
                if operation == COMPACT:
                    return None
                raise RuntimeError(
                    f"Another job has written to {self.path} during a merge."
                )
            last_label = label or latest.last_label
            version = initial_version._replace(
                number=latest.number + 1, last_label=last_label
            )
            if operation == REPLACE:
                return version
            retained = [p for p in latest.parts if p not in removed]
            return version._replace(
                parts=retained + added, schema=self._widest(latest.schema, schema)
            )

        self.versions.add(build_next_version)


def _select_live_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("_deleted IS NOT TRUE").drop(*METADATA_COLUMNS)
