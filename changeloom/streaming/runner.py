"""File stream sources and exactly-once micro-batch processing.

The jobs use neither Spark's state store nor watermarks. Changes can arrive months late and must
still be applied, so state is persisted in tables and each batch is joined against them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changeloom.runs import Run
from changeloom.schema import FEED_SCHEMAS
from changeloom.session import scratch_scope
from changeloom.sources.lake import CONTROL_PREFIX
from changeloom.storage.files import literal_glob

# Cap the batch size when processing a backlog, to limit the work lost if the job is interrupted.
MAX_BYTES_PER_BATCH = 2**40
# By default, Spark silently ignores files over a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, feed: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's files recursively from `path`. Control files are never opened."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    reader = reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # Use a single-entry glob so that the path can be either a file or a directory.
    parent, name = posixpath.split(literal_glob(path.rstrip("/")))
    stream = reader.parquet(posixpath.join(parent, f"{{{name}}}"))
    return stream.filter(f"NOT contains(_metadata.file_path, '/{CONTROL_PREFIX}')")


def run_stream(
    stream: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, Run], None],
    trigger_interval: str | None = None,
) -> None:
    """Call `batch_handler` on each micro-batch.

    Runs indefinitely if `trigger_interval` is set; otherwise stops after the available data.
    A batch replayed after a restart gets the same run label, so tables that have already
    committed it skip the write.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(stream.sparkSession):
            batch_handler(
                batch,
                Run(datetime.now(UTC).replace(tzinfo=None), f"{query_id}-{batch_id}"),
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(**trigger).start().awaitTermination()
