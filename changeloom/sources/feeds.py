"""Read input feeds using their declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.time import timestamp_literal
from changeloom.operators.joins import semi_join_skewed, union_all
from changeloom.operators.latest import get_current_rows
from changeloom.schema import (
    CHANGE_COLUMNS,
    CHANGE_TYPES,
    ENVELOPES,
    FEED_SCHEMAS,
    SourceTable,
)
from changeloom.session import run_concurrently, materialize
from changeloom.sources.envelopes import VALID, parse_changes, route

# A feed's top-level directories may encode the load date: 2025/01/31 or load_date=2025-01-31.
DATE_FOLDER_PATTERN = r"[.]parquet/(?:load_date=)?(\d{4}[-/]\d\d[-/]\d\d)/"


class Tables(Protocol):
    """The current state of the source tables, computed from `Feeds` or stored in a `Warehouse`."""

    spark: SparkSession

    def current(self, table: SourceTable, wanted: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, each with the CDC metadata of its latest change.

        `wanted` is a pruning hint: rows whose ID is not in it may be omitted to save work.
        """

    def stacked(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Union the current rows of several tables, adding `source_table` and `row_id`."""

    def highest_id(self, table: SourceTable) -> int:
        """Return the maximum ID the table has ever used, or 0 if there is none."""


def labelled(rows: DataFrame, table: SourceTable) -> DataFrame:
    """Add `source_table` and `row_id` so the rows can be unioned with those of other tables."""
    return rows.selectExpr(
        f"'{table.name}' AS source_table", f"{table.key} AS row_id", "*"
    )


def unstack_table(stacked_df: DataFrame, table: SourceTable) -> DataFrame:
    """Select one table's rows and available columns from a multi-table DataFrame."""
    columns = [
        name for name in (*CHANGE_COLUMNS, *table.columns) if name in stacked_df.columns
    ]
    return stacked_df.filter(F.col("source_table") == table.name).select(*columns)


@dataclass(frozen=True)
class Feeds:
    """A directory with one Parquet file or directory per feed, optionally filtered by load time.

    Parquet statistics do not prune by `loaded_at`, so files are pruned instead by the date in
    their directory path, if present, and by their modification time in milliseconds.
    """

    spark: SparkSession
    root: str
    loaded_from: datetime | None = None
    loaded_before: datetime | None = None
    first_folder: date | None = None
    modified_from: int | None = None

    def path(self, feed: str) -> str:
        """Return the path of a feed's file or directory."""
        return f"{self.root}/{feed}.parquet"

    def loaded_between(self, start: datetime | None, end: datetime | None) -> Feeds:
        """Return a copy limited to rows loaded in [`start`, `end`). None means unbounded."""
        return replace(self, loaded_from=start, loaded_before=end)

    def from_folders_since(self, start_date: date) -> Feeds:
        """Return a copy that skips directories dated before `start_date`."""
        return replace(self, first_folder=start_date)

    def read(self, feed: str) -> DataFrame:
        """Read a feed's raw rows, applying the file and load time filters if it has `loaded_at`."""
        reader = self.spark.read.schema(FEED_SCHEMAS[feed])
        df = reader.parquet(self.path(feed), recursiveFileLookup=True)
        if "loaded_at" not in df.columns:
            return df
        if file_filter := " AND ".join(self._file_conditions(feed)):
            df = df.filter(file_filter)
        if self.loaded_from:
            df = df.filter(F.col("loaded_at") >= timestamp_literal(self.loaded_from))
        if self.loaded_before:
            df = df.filter(F.col("loaded_at") < timestamp_literal(self.loaded_before))
        return df

    def _file_conditions(self, feed: str) -> Iterator[str]:
        load_date_sql = f"replace(regexp_extract(_metadata.file_path, r'/{feed}{DATE_FOLDER_PATTERN}'), '/', '-')"
        for lower_bound in filter(None, (self.loaded_from, self.first_folder)):
            yield f"({load_date_sql} = '' OR {load_date_sql} >= '{lower_bound:%Y-%m-%d}')"
        if self.loaded_before:
            yield f"{load_date_sql} <= '{self.loaded_before - timedelta.resolution:%Y-%m-%d}'"
        if self.modified_from is not None:
            yield f"unix_millis(_metadata.file_modification_time) >= {self.modified_from}"

    def changes(self, table: SourceTable) -> DataFrame:
        """Return a table's typed change log. Lookup table rows have null CDC metadata."""
        df = self.read(table.feed)
        if table.is_lookup:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in CHANGE_TYPES.items()
            )
            return df.selectExpr(*null_exprs, "*")
        return parse_changes(df, table) if table.is_enveloped else df

    def stacked_changes(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Union the change logs of several tables, scanning the envelope feed only once."""
        change_dfs = [
            labelled(self.changes(table), table)
            for table in tables
            if not table.is_enveloped
        ]
        if enveloped_tables := [table for table in tables if table.is_enveloped]:
            valid_df = route(self.read(ENVELOPES), enveloped_tables).filter(
                f"outcome = '{VALID}'"
            )
            change_dfs.append(valid_df.drop("payload", "outcome", "bad_field"))
        return union_all(change_dfs)

    def current(self, table: SourceTable, wanted: DataFrame | None = None) -> DataFrame:
        changes_df = self.changes(table)
        return (
            changes_df if table.is_lookup else get_current_rows(changes_df, table.key)
        )

    def stacked(self, tables: Sequence[SourceTable]) -> DataFrame:
        dfs = [
            labelled(self.current(table), table)
            for table in tables
            if not table.is_enveloped
        ]
        if enveloped_tables := [table for table in tables if table.is_enveloped]:
            dfs.append(
                get_current_rows(
                    self.stacked_changes(enveloped_tables), "row_id", "source_table"
                )
            )
        return union_all(dfs)

    def highest_id(self, table: SourceTable) -> int:
        return self.changes(table).agg(F.max(table.key)).first()[0] or 0

    def snapshot(
        self, tables: Sequence[SourceTable], columns: Collection[str] | None = None
    ) -> Snapshot:
        """Materialize the current rows of `tables` for reuse, scanning each feed only once.

        If `columns` is given, keep only those columns and the primary keys.
        """

        def materialize_feed(feed_tables: list[SourceTable]) -> DataFrame:
            df = self.stacked(feed_tables).drop("row_id")
            if columns is not None:
                selected_columns = {
                    "source_table",
                    *columns,
                    *(table.key for table in feed_tables),
                }
                df = df.select(
                    *(name for name in df.columns if name in selected_columns)
                )
            return (
                materialize(df, "source_table") if feed_tables[1:] else materialize(df)
            )

        tables_by_feed = {
            table.feed: [t for t in tables if t.feed == table.feed] for table in tables
        }
        jobs = (
            partial(materialize_feed, feed_tables)
            for feed_tables in tables_by_feed.values()
        )
        dfs_by_feed = dict(zip(tables_by_feed, run_concurrently(self.spark, jobs)))
        return Snapshot(
            self.spark, self, {t: unstack_table(dfs_by_feed[t.feed], t) for t in tables}
        )


@dataclass(frozen=True)
class Snapshot:
    """The state of selected source tables, materialized in shared scratch storage."""

    spark: SparkSession
    feeds: Feeds
    rows: Mapping[SourceTable, DataFrame]

    def current(self, table: SourceTable, wanted: DataFrame | None = None) -> DataFrame:
        return self.rows[table]

    def stacked(self, tables: Sequence[SourceTable]) -> DataFrame:
        return union_all(labelled(self.rows[table], table) for table in tables)

    def highest_id(self, table: SourceTable) -> int:
        return self.feeds.highest_id(table)


@dataclass(frozen=True)
class FilteredTables:
    """Source tables semi-joined to `ids`. Tables without the join key column are not filtered."""

    tables: Tables
    ids: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def current(self, table: SourceTable, wanted: DataFrame | None = None) -> DataFrame:
        (join_key,) = self.ids.columns
        df = self.tables.current(table, self.ids if join_key == table.key else wanted)
        return (
            semi_join_skewed(df, self.ids, join_key)
            if join_key in table.columns
            else df
        )

    def stacked(self, tables: Sequence[SourceTable]) -> DataFrame:
        return union_all(labelled(self.current(table), table) for table in tables)

    def highest_id(self, table: SourceTable) -> int:
        return self.tables.highest_id(table)
