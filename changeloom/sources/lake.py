"""Read directory trees of CDC files with schema drift, and copy them into the data lake."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from changeloom.session import run_concurrently
from changeloom.storage import files

# Prefix of the control files and directories that AWS DMS creates.
CONTROL_PREFIX = "awsdms_"
# Exclude control files by matching names that differ from the prefix at some character.
DATA_FILE_GLOB = "{%s}" % ",".join(
    f"{CONTROL_PREFIX[:n]}[^{c}]*" for n, c in enumerate(CONTROL_PREFIX)
)

# Allowlist of tables to copy, and the source schema directory that some of them are nested under.
LAKE_FOLDERS = ("customers", "products", "orders", "order_items")
SCHEMA_FOLDER = "sales/"

# Maximum files per copy job, which also limits the file names collected to the driver.
FILES_PER_COPY = 10_000


def read_combined(spark: SparkSession, root: str) -> DataFrame:
    """Read all Parquet files under `root`, excluding control files and directories.

    Columns are matched by name, ignoring case and position. Missing columns are filled with null.
    """
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    data_paths = map(files.literal_glob, _find_data_paths(spark, root))
    return reader.parquet(*data_paths, pathGlobFilter=DATA_FILE_GLOB)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively, with their `path`, `relative` path, `file_id` and `modified_ms`."""
    files_df = spark.read.load(
        files.literal_glob(root), "binaryFile", recursiveFileLookup=True
    )
    prefix_length = len(files.qualify_path(spark, root).rstrip("/")) + 1
    return files_df.selectExpr(
        "path",
        f"substring(path, {prefix_length + 1}) AS relative",
        "md5(_metadata.file_path) AS file_id",
        "unix_millis(modificationTime) AS modified_ms",
    )


def copy_to_lake(
    spark: SparkSession, source: str, target: str, folders: Sequence[str] = LAKE_FOLDERS
) -> int:
    """Copy new files of the allowlisted tables into the lake and return the number copied.

    Spark reads and rewrites each file, preserving its path relative to the table directory.
    Files already in the target are skipped, so reruns and restarts are idempotent.
    """
    files_df = (
        list_files(spark, source)
        .withColumn("relative", F.regexp_replace("relative", f"^{SCHEMA_FOLDER}", ""))
        .withColumn("folder", F.regexp_extract("relative", "^([^/]+)/", 1))
        .filter(
            F.col("folder").isin(*folders)
            & ~F.col("relative").contains(f"/{CONTROL_PREFIX}")
        )
    )
    most_common_path = (
        files_df.groupBy("relative").count().orderBy(F.desc("count")).first()
    )
    if most_common_path is None:
        raise FileNotFoundError(f"No files of {', '.join(folders)} under {source}.")
    if most_common_path["count"] > 1:
        raise FileExistsError(
            f"Two source files would both become {most_common_path.relative}."
        )
    if files.list_names(spark, target):
        files_df = files_df.join(list_files(spark, target), "relative", "left_anti")

    def copy_table(folder: str) -> int:
        pending = (
            files_df.filter(F.col("folder") == folder).sort("path").toLocalIterator()
        )
        num_copied = 0
        while batch := list(islice(pending, FILES_PER_COPY)):
            _copy_files(spark, batch, target)
            num_copied += len(batch)
        return num_copied

    return sum(
        run_concurrently(spark, (partial(copy_table, folder) for folder in folders))
    )


def _copy_files(spark: SparkSession, batch: Sequence[Row], target: str) -> None:
    """Stage one table's files in parallel, then move each completed file to its target path."""
    staging_dir = f"{target}/.staged-{uuid.uuid4().hex}"
    df = spark.read.parquet(
        *(files.literal_glob(file.path) for file in batch), mergeSchema=True
    )
    partitioned_df = df.withColumn("_file", F.md5("_metadata.file_path")).repartition(
        "_file"
    )
    partitioned_df.write.option("maxRecordsPerFile", 0).partitionBy("_file").parquet(
        staging_dir
    )
    for file in batch:
        folder = f"{staging_dir}/_file={file.file_id}"
        if not files.exists(spark, folder):
            # An empty file produces no partition above. Copy it separately to preserve its schema.
            spark.read.parquet(files.literal_glob(file.path)).coalesce(1).write.parquet(
                folder
            )
        (name,) = (
            name
            for name in files.list_names(spark, folder)
            if name.endswith(".parquet")
        )
        files.move(spark, f"{folder}/{name}", f"{target}/{file.relative}")
    fs, staging_path = files.get_fs_and_path(spark, staging_dir)
    fs.delete(staging_path, True)


def _find_data_paths(spark: SparkSession, root: str) -> list[str]:
    """Return the fewest paths covering all data files but no control directory, often just `root`.

    Control directories must be excluded before the read, or schema merging would add their columns.
    """
    segments_sql = "split(concat('/', relative), '/')"
    prefixes_sql = f"transform({segments_sql}, (step, n) -> array_join(slice({segments_sql}, 1, n + 1), '/'))"
    is_control_sql = f"relative RLIKE '(^|/){CONTROL_PREFIX}[^/]*/'"
    nodes_df = (
        list_files(spark, root)
        .selectExpr(
            f"explode({prefixes_sql}) AS node", f"{is_control_sql} AS is_control"
        )
        .groupBy("node")
        .agg(F.bool_or("is_control").alias("is_mixed"))
    )
    mixed_df = nodes_df.filter("is_mixed").selectExpr(
        "node AS parent", "true AS in_mixed"
    )
    parent = F.regexp_replace("node", "/[^/]*$", "")
    data_only_df = nodes_df.filter("NOT is_mixed").withColumn("parent", parent)
    data_roots = (
        data_only_df.join(mixed_df, "parent", "left")
        .filter("in_mixed OR node = ''")
        .collect()
    )
    if not data_roots:
        raise FileNotFoundError(f"No data files under {root}.")
    return sorted(root.rstrip("/") + row.node for row in data_roots)
