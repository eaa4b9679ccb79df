"""Backfill a new replica column from the raw table, which retains undeclared columns."""

from __future__ import annotations

from dataclasses import replace

from changeloom.bronze.replica import Replica
from changeloom.operators.joins import lookup
from changeloom.operators.latest import IS_WRITE
from changeloom.schema import Field, SourceTable
from changeloom.sources.landing import from_raw, source_name
from changeloom.storage.table import Table


def with_optional_column(
    source: SourceTable, column: str, data_type: str
) -> SourceTable:
    """Return the table definition with an optional column added, unless it already exists."""
    if column in source.columns:
        return source
    return replace(
        source,
        fields=(*source.fields, Field(source_name(column), data_type, optional=True)),
    )


def backfill_label(column: str) -> str:
    return f"backfill-{column}"


def backfill_column(replica: Replica, raw_table: Table, column: str) -> None:
    """Backfill a newly declared column with the value from each active row's latest change.

    Source files are not reread and other columns are unchanged. Deleted rows stay deleted, and rows
    whose latest change lacked the column read as null. The operation is idempotent.
    """
    source = replica.source
    changes_df = from_raw(raw_table.read(), source.feed, [source])
    values_df = (
        changes_df.filter(f"{column} IS NOT NULL")
        .select("seqno", column)
        .dropDuplicates(["seqno"])
    )
    active_df = replica.table.read().filter(IS_WRITE).drop(column)
    replica.table.merge(
        lookup(active_df, values_df, "seqno", how="inner"), backfill_label(column)
    )
