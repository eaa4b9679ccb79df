"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.storage import files

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Tuning only: none of these settings affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key and default for the size threshold at which a stored table's key range is split.
RANGE_BYTES = "spark.changeloom.rangeBytes"
DEFAULT_RANGE_BYTES = 256 * 2**20

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with SETTINGS and `overrides`. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("changeloom").config(
        map=SETTINGS | dict(overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_range_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(RANGE_BYTES, str(DEFAULT_RANGE_BYTES)))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Direct `materialize` output to a temporary directory that is deleted on exit.

    Wrap steps that write their results to tables, so streaming or hourly jobs do not fill up
    shared storage. DataFrames materialized inside the block cannot be read after it exits.
    """
    scratch_dir = new_scratch_path(spark, "work")
    token = _work_folder.set(scratch_dir)
    try:
        yield
    finally:
        _work_folder.reset(token)
        fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so reuse survives executor loss."""
    spark = rows.sparkSession
    scratch_dir = _work_folder.get()
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, "rows")
    )
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, without starting Python workers."""
    literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, waiting for all before raising the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
