"""Extract from a source database and bulk load into a target database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.json import LOSSLESS_JSON_OPTIONS
from changeloom.storage.folder import Folder
from changeloom.storage.table import Table

JDBC_BATCH_ROWS = "10000"


@dataclass(frozen=True)
class KeyRanges:
    """Partitioning options for a parallel JDBC read over `count` connections.

    The bounds set the partition stride and do not filter rows: out-of-bounds keys go to the first
    or last partition. Pass `bounds=None` to compute the bounds from the rows being read.
    """

    column: str
    count: int = 4
    bounds: tuple[object, object] | None = (1, 1_000_000)


@dataclass(frozen=True)
class Database:
    """A database accessed through a JDBC URL or stored as Parquet directories under a path.

    `options`, such as `user` and `password`, are passed to Spark's JDBC data source.
    """

    spark: SparkSession
    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_jdbc(self) -> bool:
        return self.location.startswith("jdbc:")

    def read(
        self,
        table: str,
        ranges: KeyRanges | None = None,
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Read a table with predicate pushdown. File reads are partitioned by size, not by key."""
        if not self.is_jdbc:
            file_table = self._files(table)
            df = (
                file_table.read()
                if file_table.exists()
                else self.spark.read.parquet(file_table.path)
            )
            return df.filter(predicate)

        options = {"fetchsize": JDBC_BATCH_ROWS, **self._jdbc(table)}
        df = self.spark.read.load(format="jdbc", **options).filter(predicate)
        if ranges is None:
            return df
        bound_exprs = (
            agg_func(ranges.column).cast("string") for agg_func in (F.min, F.max)
        )
        lower, upper = ranges.bounds or df.agg(*bound_exprs).first()
        if lower is None:
            return df
        return self.spark.read.load(
            format="jdbc",
            partitionColumn=ranges.column,
            numPartitions=ranges.count,
            lowerBound=str(lower),
            upperBound=str(upper),
            **options,
        ).filter(predicate)

    def append(self, table: str, rows: DataFrame) -> None:
        """Bulk append rows, creating the table if needed. File-backed tables accept new columns."""
        if self.is_jdbc:
            options = {"batchsize": JDBC_BATCH_ROWS, **self._jdbc(table)}
            rows.write.save(format="jdbc", mode="append", **options)
            return
        self._files(table).append(rows)

    def _jdbc(self, table: str) -> dict[str, str]:
        defaults = {
            "url": self.location,
            "dbtable": table,
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.options}

    def _files(self, table: str) -> Table:
        return Table(self.spark, f"{self.location}/{table}")


@dataclass(frozen=True)
class Extract:
    """A data lake extract of one source table, partitioned by `ingest_date`.

    Full extracts overwrite the plain directory `whole`; incremental ones append to the `rows` table.
    """

    source: Database
    table: str
    target: str
    ranges: KeyRanges | None = None

    @property
    def whole(self) -> Folder:
        return Folder(
            self.source.spark, f"{self.target}/whole", partition_by=["ingest_date"]
        )

    @property
    def rows(self) -> Table:
        return Table(
            self.source.spark, f"{self.target}/rows", partition_by=["ingest_date"]
        )

    @property
    def marks(self) -> Table:
        return Table(self.source.spark, f"{self.target}/marks")

    def full(self, ingest_date: date) -> None:
        """Overwrite the extract with a full copy of the source table."""
        self.whole.replace(
            _with_ingest_date(self.source.read(self.table, self.ranges), ingest_date)
        )

    def incremental(self, watermark_column: str, ingest_date: date) -> None:
        """Append rows whose `watermark_column` exceeds the stored watermark, then advance it.

        The watermark is computed from the written files, since the source may have changed after
        the read. If the previous run stopped between the two steps, its watermark is saved first.
        """
        self._store_mark(watermark_column)
        watermark = self.mark()
        predicate = F.lit(True)
        if watermark is not None:
            data_type = (
                self.source.read(self.table).select(watermark_column).schema[0].dataType
            )
            predicate = F.col(watermark_column) > F.lit(watermark).cast(data_type)
        new_df = self.source.read(self.table, self.ranges, predicate)
        self.rows.append(
            _with_ingest_date(new_df, ingest_date),
            f"extract-{self.rows.versions.count() + 1}",
        )
        self._store_mark(watermark_column)

    def mark(self) -> str | None:
        """Return the high watermark as a string, or None if no rows have been extracted yet."""
        return self.marks.read().first().mark if self.marks.exists() else None

    def land(self, raw_table: Table) -> None:
        """Append each incremental extract to a raw table exactly once, as JSON payloads."""
        for label in self.rows.labels():
            if raw_table.has(f"{self.table}-{label}"):
                continue
            df = self.rows.written_by(label)
            payload = F.to_json(
                F.struct(*df.drop("ingest_date").columns), LOSSLESS_JSON_OPTIONS
            )
            serialized_df = df.select(
                F.lit(self.table).alias("source_table"),
                "ingest_date",
                payload.alias("payload"),
            )
            raw_table.append(serialized_df, f"{self.table}-{label}")

    def _store_mark(self, watermark_column: str) -> None:
        label = self.rows.last_label()
        if label and label != self.marks.last_label():
            watermark = F.coalesce(
                F.max(watermark_column).cast("string"), F.lit(self.mark())
            )
            self.marks.replace(
                self.rows.written_by(label).agg(watermark.alias("mark")), label
            )


def _with_ingest_date(rows: DataFrame, ingest_date: date) -> DataFrame:
    return rows.withColumn("ingest_date", F.lit(f"{ingest_date:%Y-%m-%d}"))
