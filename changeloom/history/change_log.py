"""Rebuild history from a change log at commit-time precision, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.time import EPOCH, timestamp_literal
from changeloom.operators.latest import CHANGE_ORDER, IS_DELETE, IS_WRITE, last_changes
from changeloom.operators.ordered import Ordering, count_before, lead_row, lag_row
from changeloom.schema import SourceTable

# True if the row did not exist just before this change. Requires `prior` from `with_prior_change`.
WAS_ABSENT = "(prior IS NULL OR prior.op <=> 'D')"


def with_prior_change(
    changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate changes and add a `prior` struct with each key's previous op and `columns`."""
    ordering = Ordering.of(changes, key, CHANGE_ORDER)
    return ordering.annotate(ordering.distinct(changes), prior=lag_row("op", *columns))


def differs_from_prior(columns: Sequence[str]) -> str:
    """Build a null-safe SQL predicate for whether any column differs from the previous change."""
    return f"NOT ({' AND '.join(f'{column} <=> prior.{column}' for column in columns)})"


def rebuild_history(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Rebuild the full SCD Type 2 history, with `version_no`, `valid_from` and `valid_to`.

    A version opens when the row is inserted or a tracked column changes, and closes at the next
    such change or delete. Null commit timestamps default to 1970-01-01.
    """
    ordering = Ordering.of(changes, table.key, CHANGE_ORDER)
    version_boundaries = (
        ordering.annotate(
            ordering.distinct(changes), prior=lag_row("op", *table.tracked)
        )
        .filter(f"{IS_DELETE} OR {WAS_ABSENT} OR {differs_from_prior(table.tracked)}")
        .withColumn("valid_from", F.coalesce("commit_ts", timestamp_literal(EPOCH)))
    )
    measures = {"opened": count_before(IS_WRITE), "next": lead_row("valid_from")}
    return (
        ordering.annotate(version_boundaries, **measures)
        .filter(IS_WRITE)
        .selectExpr(
            *table.columns,
            "CAST(opened + 1 AS int) AS version_no",
            "valid_from",
            "next.valid_from AS valid_to",
        )
    )


def get_latest_versions(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return the change that opened each row's latest version, for tables that ignore deletes."""
    upserts = with_prior_change(changes.filter(IS_WRITE), table.key, table.tracked)
    version_starts = upserts.filter(
        f"prior IS NULL OR {differs_from_prior(table.tracked)}"
    )
    return last_changes(version_starts.drop("prior"), table.key)


def build_stage_intervals(changes: DataFrame) -> DataFrame:
    """Build each opportunity's contiguous sales stage intervals, with days in stage and next stage.

    An interval's amount comes from its last change, the one just before the next interval starts.
    """
    upserts = changes.filter(IS_WRITE).select(
        "opp_id", *CHANGE_ORDER, "stage", "amount_usd"
    )
    ordering = Ordering.of(upserts, "opp_id", CHANGE_ORDER)
    adjacent_rows = {"prior": lag_row("stage"), "next": lead_row("stage", "commit_ts")}
    boundaries = (
        ordering.annotate(ordering.distinct(upserts), **adjacent_rows)
        .withColumn("enters", F.expr("NOT stage <=> prior.stage"))
        .withColumn("leaves", F.expr("NOT stage <=> next.stage"))
        .filter("enters OR leaves")
    )
    # Only boundaries remain, so an interval's first and last changes are adjacent or the same row.
    return (
        ordering.annotate(
            boundaries, ended=count_before("leaves"), entry=lag_row("commit_ts")
        )
        .filter("leaves")
        .withColumn("entered_at", F.expr("if(enters, commit_ts, entry.commit_ts)"))
        .selectExpr(
            "opp_id",
            "CAST(ended + 1 AS int) AS spell_no",
            "stage",
            "entered_at",
            "amount_usd",
            "next.stage AS next_stage",
            "next.commit_ts AS left_at",
            "datediff(CAST(next.commit_ts AS date), CAST(entered_at AS date)) AS days_in_stage",
        )
    )


def build_field_audit(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Build one audit row per insert, delete or updated tracked field, with values as strings."""
    null_sql = "CAST(NULL AS string)"
    stack_rows = [f"operation != 'UPDATE', {null_sql}, {null_sql}, {null_sql}"] + [
        f"operation = 'UPDATE' AND {differs_from_prior([field.name])}, '{field.source_name}', "
        f"CAST(prior.{field.name} AS string), CAST({field.name} AS string)"
        for field in table.fields
        if field.name in table.tracked
    ]
    return (
        with_prior_change(changes, table.key, table.tracked)
        .selectExpr(
            "*",
            f"if({IS_DELETE}, 'DELETE', if({WAS_ABSENT}, 'INSERT', 'UPDATE')) AS operation",
            "coalesce(commit_ts, loaded_at) AS audit_ts",
        )
        .selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) "
            "AS (applies, field_name, old_value, new_value)",
        )
        .filter("applies")
        .selectExpr(
            "seqno",
            "field_name",
            table.key,
            "operation",
            "old_value",
            "new_value",
            "audit_ts",
            "CAST(audit_ts AS date) AS audit_date",
        )
    )
