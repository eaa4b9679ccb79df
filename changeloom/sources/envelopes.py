"""Route schemaless JSON change events to source tables, parse them and quarantine bad records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.json import (
    is_present,
    build_object_schema,
    read_fields,
    with_parsed_json,
)
from changeloom.runs import Run
from changeloom.schema import CHANGE_COLUMNS, ENVELOPED_TABLES, Field, SourceTable
from changeloom.storage.table import Table

VALID = "valid"
INVALID = "invalid"
UNROUTED = "unrouted"
NO_SOURCE = "NONE"


def route(
    envelopes_df: DataFrame, selected_tables: Sequence[SourceTable] | None = None
) -> DataFrame:
    """Return one typed row per envelope and matching source, in a single pass without a shuffle.

    An envelope matches every source whose marker fields it contains. It is valid for that source
    if all required fields are present and all present fields can be parsed. The result adds
    `source_table`, `outcome`, `row_id` (if valid), `bad_field` (if invalid) and a column per field.
    Unmatched envelopes are kept as unrouted, unless `selected_tables` is given.
    """
    tables = selected_tables or ENVELOPED_TABLES
    fields = list({f.name: f for table in tables for f in table.fields}.values())
    optional_fields = dict.fromkeys(
        f for table in tables for f in table.fields if f.optional
    )
    sources_sql = ", ".join(
        f"if({_matches_source_sql(table)}, '{table.name}', NULL)" for table in tables
    )

    candidates_df = (
        envelopes_df.filter(_source_prefilter_sql(tables))
        if selected_tables
        else envelopes_df
    )
    # `array_compact` also excludes this projection from whole-stage code generation, which would
    # put all fields into a single method too large for the JVM to compile.
    typed_df = with_parsed_json(
        candidates_df, "payload", build_object_schema(fields), "_json"
    ).selectExpr(
        *envelopes_df.columns,
        *read_fields("_json", fields),
        *(f"{_has_field_sql(field)} AS _has_{field.name}" for field in optional_fields),
        f"array_compact(array({sources_sql})) AS _sources",
    )
    explode_func = F.explode if selected_tables else F.explode_outer
    outcome_sql = f"if(source_table IS NULL, '{UNROUTED}', nvl2(bad_field, '{INVALID}', '{VALID}'))"
    return (
        typed_df.withColumn("source_table", explode_func("_sources"))
        .withColumn(
            "bad_field",
            F.expr(
                case_by_source_sql({t: _first_invalid_field_sql(t) for t in tables})
            ),
        )
        .selectExpr(
            *envelopes_df.columns,
            f"coalesce(source_table, '{NO_SOURCE}') AS source_table",
            f"{outcome_sql} AS outcome",
            f"if(bad_field IS NULL, {case_by_source_sql({t: t.key for t in tables})}, NULL) AS row_id",
            "bad_field",
            *(field.name for field in fields),
        )
    )


def select_sources_and_unrouted(
    routed_df: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Keep rows for `tables` and unrouted rows, dropping columns used only by other sources."""
    table_columns = {column for table in tables for column in table.columns}
    other_columns = {
        column for table in ENVELOPED_TABLES for column in table.columns
    } - table_columns
    source_filter = F.col("source_table").isin(
        NO_SOURCE, *(table.name for table in tables)
    )
    return routed_df.filter(source_filter).drop(*other_columns)


def case_by_source_sql(exprs_by_table: Mapping[SourceTable, str]) -> str:
    """Build a SQL CASE expression that selects an expression by the row's `source_table`."""
    branches = " ".join(
        f"WHEN '{table.name}' THEN {expr}" for table, expr in exprs_by_table.items()
    )
    return f"CASE source_table {branches} END"


def select_valid_changes(routed_df: DataFrame, table: SourceTable) -> DataFrame:
    """Select one source table's valid, typed change records from routed envelopes."""
    valid_df = routed_df.filter(
        f"outcome = '{VALID}' AND source_table = '{table.name}'"
    )
    return valid_df.select(*CHANGE_COLUMNS, *table.columns)


def parse_changes(envelopes_df: DataFrame, table: SourceTable) -> DataFrame:
    """Parse one source table's valid, typed change records from raw envelopes."""
    return select_valid_changes(route(envelopes_df, [table]), table)


@dataclass(frozen=True)
class RoutedEnvelopes:
    """Stored routing results, partitioned by outcome and source table.

    Valid rows keep their typed columns; all other rows are quarantined with their raw payload.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, partition_by=["outcome", "source_table"])

    def store(self, routed_df: DataFrame, run: Run) -> DataFrame:
        """Write a run's routed envelopes and return the written rows."""
        payload = F.expr(f"if(outcome = '{VALID}', NULL, payload)")
        self.table.append(routed_df.withColumn("payload", payload), run.label)
        return self.table.written_by(run.label)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid and unrouted envelopes from all runs."""
        columns = (*CHANGE_COLUMNS, "source_table", "outcome", "bad_field", "payload")
        return (
            self.table.read()
            .filter(f"outcome != '{VALID}'")
            .select(*columns)
            .distinct()
        )


def _source_prefilter_sql(tables: Sequence[SourceTable]) -> str:
    """Build a cheap substring predicate to avoid parsing payloads from other sources.

    There are no false negatives: a source's key is one of its marker fields, so a matching payload
    must contain either the literal key name or a Unicode escape.
    """
    quoted_keys = [f'"{table.fields[0].source_name}"' for table in tables]
    return " OR ".join(
        f"contains(payload, r'{text}')" for text in [*quoted_keys, r"\u"]
    )


def _has_field_sql(field: Field) -> str:
    return is_present(f"_json.{field.source_name}")


def _matches_source_sql(table: SourceTable) -> str:
    return " AND ".join(_has_field_sql(field) for field in table.fields if field.marker)


def _first_invalid_field_sql(table: SourceTable) -> str:
    branches = (
        f"WHEN {f.name} IS NULL{f' AND _has_{f.name}' if f.optional else ''} THEN '{f.source_name}'"
        for f in table.fields
    )
    return f"CASE {' '.join(branches)} END"
