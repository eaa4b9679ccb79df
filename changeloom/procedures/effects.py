"""Build and persist procedure results.

A procedure takes the tables and a DataFrame of calls and returns a `ProcedureResult`. It modifies
no tables itself, so it can be dry-run on live data. `execute` persists the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from changeloom.runs import Run
from changeloom.schema import CHANGE_TYPES, SourceTable
from changeloom.session import run_concurrently
from changeloom.sources.feeds import Tables
from changeloom.warehouse import Warehouse

REJECTED_CALLS = "audit/rejected_calls"


@dataclass(frozen=True)
class ProcedureResult:
    """The result of a batch of calls.

    Attributes:
        report: The outcome per call or per affected row.
        changes: New images of changed rows, by table; see `build_updates` and `build_inserts`.
        journals: Rows to append, keyed by warehouse table name.
        rejects: Rejected calls and array elements; see `build_rejects`.
        allocates: Tables in which new IDs are allocated. These may collide with future source IDs.
    """

    report: DataFrame
    changes: Mapping[SourceTable, DataFrame]
    journals: Mapping[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    allocates: Sequence[SourceTable] = ()


Procedure = Callable[[Tables, DataFrame], ProcedureResult]


def execute(
    procedure: Procedure, warehouse: Warehouse, calls: DataFrame, run: Run
) -> ProcedureResult:
    """Apply calls to the warehouse's replicas, exactly once per run label.

    The procedure reads a snapshot of the tables from before this run, so a retry after a partial
    failure computes the same result and performs only the missing writes. Journals are written
    first, so a row is never deleted before it is archived.
    """
    result = procedure(warehouse.before(run), calls)
    journals = dict(result.journals)
    if result.rejects is not None:
        journals[REJECTED_CALLS] = result.rejects
    appends = (
        partial(warehouse.table(name).append, df, run.label)
        for name, df in journals.items()
    )
    run_concurrently(warehouse.spark, appends)
    for table in result.allocates:
        warehouse.replica(table).watch_for_collisions(run)
    merges = (
        partial(warehouse.replica(t).write, df, run) for t, df in result.changes.items()
    )
    run_concurrently(warehouse.spark, merges)
    return result


def build_updates(
    rows: DataFrame, table: SourceTable, op: str = "U", **values: str
) -> DataFrame:
    """Build change records from existing rows, setting the given columns to SQL expressions.

    Rows keep their position in the change sequence, so the next source change overwrites them.
    """
    values = {"op": f"'{op}'", **values}
    columns = (*CHANGE_TYPES, *table.columns)
    return rows.selectExpr(
        *(f"{values.get(column, column)} AS {column}" for column in columns)
    )


def build_inserts(rows: DataFrame, table: SourceTable, **values: str) -> DataFrame:
    """Build insert records with null CDC metadata, since they have no source change event."""
    null_metadata = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in CHANGE_TYPES.items()
        if name != "op"
    }
    return build_updates(rows, table, "I", **null_metadata, **values)


def build_rejects(requests: DataFrame, reason_sql: str) -> DataFrame:
    """Build reject records for calls or their array elements, with a SQL expression as reason."""
    element_no = (
        "element_no" if "element_no" in requests.columns else "CAST(NULL AS int)"
    )
    return requests.selectExpr(
        "call_id", f"{element_no} AS element_no", f"{reason_sql} AS reason"
    )
