"""Shared DataFrame helpers for corpus operators. Only `apply_by_key` runs Python on executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.session import new_scratch_path
from changeloom.storage import files

# `flag_possible_matches` broadcasts its Bloom filter as at most BLOOM_FILTER_BITS / 64 rows.
BLOOM_FILTER_BITS = 2**24
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Use small row groups, because a single checkpoint row may hold a megabyte of packed arrays.
CHECKPOINT_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "4",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid conflicts with other input columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per id, for operators whose results reference other rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the maximum `content_col` is
    kept. If ids are unique (the usual case), only the id is scanned and no content is shuffled.
    """
    valid = rows.filter(F.col(key).isNotNull())
    if valid.groupBy(key).count().filter("count > 1").isEmpty():
        return valid
    max_row = F.max_by("row", F.struct(F.col("row")[content_col], F.to_json("row")))
    packed = valid.select(key, F.struct("*").alias("row"))
    return packed.groupBy(key).agg(max_row.alias("row")).select("row.*")


def write_order_key(rows: DataFrame) -> Column:
    """Return a sort key for the original write order, which multi-file scans do not preserve."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.struct(metadata["file_name"], metadata["row_index"])


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input from a single small file, which would otherwise run on only one core."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    if len(paths) != 1 or files.get_folder_size(spark, unquote(paths[0])) > 128 * 2**20:
        return rows
    return rows.repartition(spark.sparkContext.defaultParallelism)


def get_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for rows that are compute-heavy relative to their size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def bounded_sample(
    rows: DataFrame, max_rows: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample at most `max_rows` distinct rows, deterministically by content hash.

    With `strata` (low-cardinality columns), each stratum contributes a roughly equal share, or all
    its rows if it has fewer. Only hashes are sent to one task, at most `max_rows` per partition.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11).cast("double")
    hashed = rows.withColumn("_draw", row_hash)
    if strata:
        stratum = F.xxhash64(*strata)
        counts = rows.groupBy(stratum).count().collect()
        sizes = F.create_map(
            *(F.lit(value).cast("long") for pair in counts for value in pair)
        )
        hashed = (
            rows.withColumn("_draw", row_hash * sizes[stratum]) if counts else hashed
        )
    lowest_hashes = hashed.select("_draw").distinct().orderBy("_draw").limit(max_rows)
    cutoff = lowest_hashes.agg(F.max("_draw")).first()[0]
    return (
        hashed.filter(F.col("_draw") <= F.lit(cutoff))
        .dropDuplicates(["_draw"])
        .drop("_draw")
    )


def flag_possible_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column that is true for every row matching `keys` on all columns of `keys`.

    Uses a fixed-size Bloom filter, so `rows` is not shuffled. The false positive rate grows with
    the number of keys, so use the flag only as a prefilter for an exact check.
    """
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(BLOOM_FILTER_BITS))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return joined.select(
        *rows.columns, F.bit_get("_bits", bit_offset).eqNullSafe(1).alias(flag_col)
    )


def prefiltered_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join with a Bloom prefilter, so that most wide, unmatched `rows` skip the shuffle."""
    flagged = flag_possible_matches(rows, keys, "_possible")
    false_positives = flagged.filter("_possible").join(keys, keys.columns, "anti")
    return (
        flagged.filter("NOT _possible").unionByName(false_positives).drop("_possible")
    )


def apply_by_key(
    func: Callable, schema: str, rows: DataFrame, other_rows: DataFrame | None = None
) -> DataFrame:
    """Apply `func` to each `key` group as an Arrow table, with cogrouped `other_rows` as a second.

    Each group is loaded fully into memory, so callers must keep group sizes bounded.
    """
    grouped = rows.groupBy("key")
    if other_rows is None:
        return grouped.applyInArrow(lambda group: func(group), schema)
    return grouped.cogroup(other_rows.groupBy("key")).applyInArrow(
        lambda a, b: func(a, b), schema
    )


class CheckpointStore(AbstractContextManager):
    """Intermediate tables for one operator run, in a new subdirectory of the checkpoint directory.

    Checkpoints survive executor loss, so their upstream shuffle files are cleaned up immediately.
    The subdirectory is deleted on context exit, so final results must be persisted elsewhere.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")
        self._latest: dict[str, str] = {}

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` to shared storage, replacing any previous checkpoint with this name."""
        conf = self._spark.conf
        path = f"{self._folder}/{name}-{uuid.uuid4().hex}"
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            rows.write.options(**CHECKPOINT_WRITE_OPTIONS).parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
        self.release(name)
        self._latest[name] = path
        return self._spark.read.schema(rows.schema).parquet(files.literal_glob(path))

    def add(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` to shared storage under a unique name, so it is never replaced."""
        return self.store(uuid.uuid4().hex, rows)

    def release(self, name: str) -> None:
        """Delete a checkpoint that will not be read again."""
        if name in self._latest:
            self._remove(self._latest.pop(name))

    def __exit__(self, *error: object) -> None:
        self._remove(self._folder)

    def _remove(self, checkpoint_dir: str) -> None:
        fs, path = files.get_fs_and_path(self._spark, checkpoint_dir)
        fs.delete(path, True)
