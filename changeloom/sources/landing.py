"""Ingest CDC files exactly once into a single schemaless raw table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.functions.json import LOSSLESS_JSON_OPTIONS
from changeloom.runs import Run
from changeloom.schema import (
    CHANGE_COLUMNS,
    CHANGE_FEEDS,
    CHANGE_SCHEMA,
    ENVELOPES,
    TYPED_TABLES,
    SourceTable,
)
from changeloom.session import run_concurrently, create_literal_df
from changeloom.sources.feeds import Feeds
from changeloom.storage.files import literal_glob
from changeloom.storage.table import Table
from changeloom.streaming.runner import read_stream, run_stream

# Placeholder source_table for envelopes, whose actual source is only known after routing.
UNROUTED_SOURCE = "ENVELOPES"

RAW_SCHEMA = f"{CHANGE_SCHEMA}, payload string, source_table string"

# Maximum number of file paths collected to the driver per micro-batch.
FILES_PER_BATCH = 10_000

DeclaredTables = Sequence[SourceTable]


def get_raw_table(spark: SparkSession, path: str) -> Table:
    """Return the raw table of CDC metadata and JSON payloads, partitioned by source table."""
    return Table(spark, path, partition_by=["source_table"])


def source_name(column: str) -> str:
    """Convert an undeclared column name to the sources' PascalCase: `ship_date` to `ShipDate`."""
    return "".join(word[:1].upper() + word[1:] for word in column.split("_"))


def to_raw(
    changes_df: DataFrame, feed: str, tables: DeclaredTables = TYPED_TABLES
) -> DataFrame:
    """Serialize all business columns, declared or not, to a JSON payload keyed by source name."""
    if feed == ENVELOPES:
        return changes_df.withColumn("source_table", F.lit(UNROUTED_SOURCE))
    table = _get_table_for_feed(feed, tables)
    declared_cols = {*CHANGE_COLUMNS, *table.columns}
    extra_cols = [
        name for name in changes_df.columns if name.lower() not in declared_cols
    ]
    payload_cols = [
        changes_df[field.name].alias(field.source_name) for field in table.fields
    ]
    payload_cols += [
        changes_df[f"`{name}`"].alias(source_name(name)) for name in extra_cols
    ]
    payload = F.to_json(F.struct(*payload_cols), LOSSLESS_JSON_OPTIONS).alias("payload")
    return changes_df.select(
        *CHANGE_COLUMNS, payload, F.lit(table.name).alias("source_table")
    )


def from_raw(
    raw_df: DataFrame, feed: str, tables: DeclaredTables = TYPED_TABLES
) -> DataFrame:
    """Extract a feed's declared columns from the raw table, exactly as they were delivered."""
    if feed == ENVELOPES:
        return raw_df.filter(f"source_table = '{UNROUTED_SOURCE}'").select(
            *CHANGE_COLUMNS, "payload"
        )
    table = _get_table_for_feed(feed, tables)
    payload_schema = ", ".join(
        f"{field.source_name} {field.type}" for field in table.fields
    )
    columns = (f"row.{field.source_name} AS {field.name}" for field in table.fields)
    return (
        raw_df.filter(f"source_table = '{table.name}'")
        .withColumn(
            "row", F.from_json("payload", payload_schema, LOSSLESS_JSON_OPTIONS)
        )
        .selectExpr(*CHANGE_COLUMNS, *columns)
    )


def land_new_files(
    feed_dirs: Mapping[str, str],
    raw_table: Table,
    checkpoint_dir: str,
    tables: DeclaredTables = TYPED_TABLES,
) -> None:
    """Append unprocessed files from each feed's directory to the raw table.

    Spark's file source tracks processed files under `checkpoint_dir`. It is only used for file
    discovery, because a stream's schema is fixed and a file may contain undeclared columns.
    """

    def ingest_batch(feed: str, paths_df: DataFrame, run: Run) -> None:
        if paths := [
            literal_glob(unquote(path)) for (path,) in paths_df.distinct().collect()
        ]:
            feed_schema = (
                "payload string"
                if feed == ENVELOPES
                else _get_table_for_feed(feed, tables).schema
            )
            changes_df = _read_with_all_columns(
                raw_table.spark, paths, f"{CHANGE_SCHEMA}, {feed_schema}"
            )
            raw_table.append(to_raw(changes_df, feed, tables), run.label)

    def ingest_feed(feed: str) -> None:
        stream_df = read_stream(raw_table.spark, feed, feed_dirs[feed], FILES_PER_BATCH)
        paths_df = stream_df.select("_metadata.file_path")
        run_stream(paths_df, f"{checkpoint_dir}/{feed}", partial(ingest_batch, feed))

    run_concurrently(
        raw_table.spark, (partial(ingest_feed, feed) for feed in feed_dirs)
    )
    if not raw_table.exists():
        raw_table.append(create_literal_df(raw_table.spark, [], RAW_SCHEMA))


def _get_table_for_feed(feed: str, tables: DeclaredTables) -> SourceTable:
    return next(table for table in tables if table.feed == feed)


def _read_with_all_columns(
    spark: SparkSession, paths: Sequence[str], declared_schema: str
) -> DataFrame:
    """Read files using the declared schema, plus any extra columns with their inferred types."""
    fields = list(StructType.fromDDL(declared_schema))
    declared_cols = {field.name for field in fields}
    inferred_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    fields += [
        field for field in inferred_schema if field.name.lower() not in declared_cols
    ]
    return spark.read.schema(StructType(fields)).parquet(*paths)


@dataclass(frozen=True, kw_only=True)
class LandedFeeds(Feeds):
    """Reads changes added to the raw table since the commit labelled `after`, or all if None.

    Lookup tables are not ingested into the raw table and are still read from the feed directory.
    """

    raw: Table
    after: str | None = None

    def read(self, feed: str) -> DataFrame:
        if feed not in CHANGE_FEEDS:
            return super().read(feed)
        return from_raw(self.raw.written_after(self.after), feed)
