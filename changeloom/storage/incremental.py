"""Incremental table updates that read and write only the data affected by a batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.operators.joins import join_on, semi_join_skewed, union_all
from changeloom.runs import Run
from changeloom.storage.table import Table


def find_new_rows(
    table: Table, rows: DataFrame, run: Run, scope: Column | str = "true"
) -> DataFrame:
    """Return the rows whose key was not in the table before this run. Expects one row per key.

    `scope` is a predicate for partition pruning and must hold for every possible match.
    """
    existing_df = table.before(run.label, among=rows.select(*table.keys))
    if existing_df is None:
        return rows
    return table.without(rows, existing_df.filter(scope)).select(*rows.columns)


def append_new_rows(table: Table, rows: DataFrame, run: Run) -> None:
    """Append the rows whose key is not yet in the table. Existing rows are never modified."""
    table.append(find_new_rows(table, rows, run), run.label)


def signed_changes(
    table: Table, start_label: str | None, end_label: str | None = None
) -> DataFrame:
    """Return the signed deltas between two labelled commits, for updating sums incrementally.

    Rows written between the commits have `sign` 1, and the rows they replaced have -1. The table
    must use soft deletes.
    """
    changed_df = table.written_after(start_label, end_label)
    signed_df = changed_df.selectExpr("*", "1L AS sign")
    if start_label is None:
        return signed_df
    replaced_df = table.as_of(start_label, among=changed_df.select(*table.keys))
    return union_all([signed_df, replaced_df.selectExpr("*", "-1L AS sign")])


def merge_changed(
    table: Table, rows: DataFrame, run: Run, *, complete: bool = False
) -> None:
    """Upsert new and changed rows, setting `updated_at` to the run time.

    If `complete` is true, `rows` is a full snapshot and keys missing from it are deleted.
    """
    if table.has(run.label):
        return
    source_df = rows.withColumn("updated_at", run.time)
    existing_df = (
        table.before(run.label) if complete else table.candidates(run.label, rows)
    )
    if existing_df is None:
        table.merge(source_df, run.label)
        return

    keys, nulls_match = table.keys, table.nulls_match
    target_df = existing_df.selectExpr(*keys, "struct(*) AS _held")
    is_unchanged_sql = " AND ".join(
        ["_held IS NOT NULL", *(f"{c} <=> _held.{c}" for c in rows.columns)]
    )
    changed_df = join_on(source_df, target_df, keys, "left", nulls_match).filter(
        f"NOT ({is_unchanged_sql})"
    )
    changed_df = changed_df.select(*source_df.columns)
    if complete:
        deleted_df = join_on(
            existing_df.select(*keys),
            rows.select(*keys),
            keys,
            "left_anti",
            nulls_match,
        )
        changed_df = union_all([changed_df, deleted_df])
    table.merge(changed_df, run.label, delete_when="updated_at IS NULL")


def accumulate(
    table: Table,
    deltas_df: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
    label: str,
    delete_when: str = "false",
    **derived_cols: Column,
) -> None:
    """Merge deltas into the stored aggregates once per label, using each measure's function.

    Pass the label of the last source commit in `deltas_df`. The table's last label then acts as a
    checkpoint that prevents double counting. `derived_cols` are computed from the merged measures.
    """
    if table.has(label):
        return
    combined_df = deltas_df.selectExpr(*table.keys, *measures, "true AS _is_new")
    existing_df = table.candidates(label, deltas_df)
    if existing_df is not None:
        combined_df = combined_df.unionByName(
            existing_df.selectExpr(*table.keys, *measures, "false AS _is_new")
        )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    aggregated_df = combined_df.groupBy(*table.keys).agg(
        *agg_exprs, F.max("_is_new").alias("_is_new")
    )
    table.merge(
        aggregated_df.filter("_is_new").drop("_is_new").withColumns(derived_cols),
        label,
        delete_when,
    )


def refresh_groups(
    summary_table: Table,
    source_table: Table,
    summarize: Callable[[DataFrame], DataFrame],
    run: Run,
) -> None:
    """Fully recompute the summary groups that have new rows in the source table.

    Non-additive measures such as distinct counts require recomputing the whole group. A group must
    not span source partitions, because only partitions with new rows are read.
    """
    source_df = source_table.read()
    if summary_table.exists():
        new_df = source_table.written_after(summary_table.last_label())
        for column in source_table.partition_by:
            source_df = source_df.filter(
                F.col(column).isin(new_df.agg(F.collect_set(column)).first()[0])
            )
        group_sql = f"struct({', '.join(summary_table.keys)}) AS summary_group"
        source_df = semi_join_skewed(
            source_df.selectExpr("*", group_sql),
            new_df.selectExpr(group_sql),
            "summary_group",
        )
    summary_table.merge(
        summarize(source_df).withColumn("updated_at", run.time), run.label
    )
