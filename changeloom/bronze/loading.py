"""Load changes from the feeds into a warehouse's bronze replicas."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.operators.joins import union_all
from changeloom.runs import REPLAY_TIMES, Run
from changeloom.schema import (
    CUSTOMERS,
    ENVELOPES,
    SourceTable,
    group_by_dependency_level,
)
from changeloom.session import run_concurrently, scratch_scope
from changeloom.sources.envelopes import (
    select_sources_and_unrouted,
    route,
    select_valid_changes,
)
from changeloom.sources.feeds import Feeds
from changeloom.sources.lake import list_files
from changeloom.storage.incremental import append_new_rows
from changeloom.warehouse import Warehouse

Changes = Mapping[SourceTable, DataFrame]

# Per-table predicates that a change must satisfy to be ingested by the scheduled jobs.
INGEST_FILTERS = {CUSTOMERS: "email IS NOT NULL"}


def get_unmerged_feeds(
    feeds: Feeds,
    warehouse: Warehouse,
    tables: Sequence[SourceTable],
    job_name: str,
    run: Run,
) -> Feeds:
    """Return feeds that skip most files already merged by the job's completed runs.

    Each run records newly discovered files and reads from their earliest modification time, so
    late-arriving files are always picked up, regardless of their rows' `loaded_at`. Some files may
    be reprocessed, which is safe. Feeds with an explicit load window are returned unchanged.
    """
    if feeds.loaded_from or feeds.loaded_before:
        return feeds
    seen_files = warehouse.table(f"state/seen_files/{job_name}", "path", "modified_ms")
    change_feeds = {table.feed for table in tables if not table.is_lookup}
    files_df = union_all(
        list_files(feeds.spark, feeds.path(feed)) for feed in change_feeds
    )
    append_new_rows(seen_files, files_df.select(*seen_files.keys), run)
    last_run = warehouse.finished_before(job_name, run)
    if last_run is None:
        return feeds
    min_modified_ms = (
        seen_files.written_after(last_run).agg(F.min("modified_ms")).first()[0]
    )
    return replace(
        feeds, modified_from=sys.maxsize if min_modified_ms is None else min_modified_ms
    )


def merge_tables(
    feeds: Feeds, warehouse: Warehouse, tables: Sequence[SourceTable], run: Run
) -> None:
    """Apply the ingest filters and merge changes into the given replicas, parent tables first."""
    changes = read_typed_changes(feeds, warehouse, tables, run)
    filtered_changes = {
        table: df.filter(INGEST_FILTERS.get(table, "true"))
        for table, df in changes.items()
    }
    merge_in_dependency_order(filtered_changes, warehouse, run)


def read_typed_changes(
    feeds: Feeds, warehouse: Warehouse, tables: Sequence[SourceTable], run: Run
) -> Changes:
    """Read each table's changes from the feeds, persisting routed envelopes in the warehouse."""
    changes = {
        table: feeds.changes(table) for table in tables if not table.is_enveloped
    }
    if enveloped_tables := [table for table in tables if table.is_enveloped]:
        changes |= route_changes(
            feeds.read(ENVELOPES), warehouse, enveloped_tables, run
        )
    return changes


def route_changes(
    envelopes_df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[SourceTable],
    run: Run,
) -> Changes:
    """Parse envelopes once for all the given tables and return each table's valid changes.

    Invalid envelopes for these tables, and envelopes that match no source, are quarantined.
    """
    envelope_store = warehouse.routed_envelopes(*(table.domain for table in tables))
    routed_df = envelope_store.store(
        select_sources_and_unrouted(route(envelopes_df), tables), run
    )
    return {table: select_valid_changes(routed_df, table) for table in tables}


def merge_in_dependency_order(changes: Changes, warehouse: Warehouse, run: Run) -> None:
    """Merge domains concurrently, parent tables first so no row is visible before its parent."""

    def merge_domain(domain: str) -> None:
        for level in group_by_dependency_level(
            table for table in changes if table.domain == domain
        ):
            merge_in_parallel(
                {table: changes[table] for table in level}, warehouse, run
            )

    domains = dict.fromkeys(table.domain for table in changes)
    run_concurrently(
        warehouse.spark, (partial(merge_domain, domain) for domain in domains)
    )


def merge_in_parallel(changes: Changes, warehouse: Warehouse, run: Run) -> None:
    """Merge each table's changes into its replica concurrently."""

    def merge_table(table: SourceTable) -> None:
        replica = warehouse.replica(table)
        apply_changes = replica.mirror if table.is_lookup else replica.merge
        apply_changes(changes[table], run)

    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark, (partial(merge_table, table) for table in changes)
        )


def split_load_windows(
    feeds: Feeds, run_times: Sequence[datetime] = REPLAY_TIMES
) -> list[tuple[Run, Feeds]]:
    """Split the feeds into one load window per scheduled run. The last window is open-ended."""
    boundaries = [None, *run_times[:-1], None]
    return [
        (Run.scheduled(run_time), feeds.loaded_between(start, end))
        for run_time, start, end in zip(run_times, boundaries, boundaries[1:])
    ]


def backfill(
    feeds: Feeds,
    warehouse: Warehouse,
    tables: Sequence[SourceTable],
    run_times: Sequence[datetime] = REPLAY_TIMES,
) -> Iterator[Run]:
    """Replay all changes into bronze, yielding each run so downstream layers can process it.

    Dependency order is not enforced because the warehouse has no readers during a backfill.
    """
    for run, batch in split_load_windows(feeds, run_times):
        merge_in_parallel(
            read_typed_changes(batch, warehouse, tables, run), warehouse, run
        )
        yield run


def build_backfilled_history(feeds: Feeds, tables: Sequence[SourceTable]) -> Warehouse:
    """Return a scratch warehouse with the tables' history built by replaying the feeds."""
    warehouse = Warehouse.scratch(feeds.spark)
    for run in backfill(feeds, warehouse, tables):
        warehouse.update_history(tables, run)
    return warehouse
