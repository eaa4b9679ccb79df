"""Fetch any number of selected rows from a wide table without shuffling it (late materialisation).

A first pass records each row's storage location, and rows are selected using only narrow columns.
The selected locations are encoded as bitmaps with one bit per row. The bitmaps are broadcast in
batches of bounded size, and each batch reads only the files that contain its selected rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.corpus import CheckpointStore
from changeloom.operators.joins import union_all
from changeloom.session import materialize

Store = Callable[[DataFrame], DataFrame]

LOCATION_COLUMNS = ("file", "row")
# Spark's bitmaps are 4 KB, so each covers a stripe of this many consecutive rows.
STRIPE_ROWS = 2**15
# 64 MB of bitmaps, covering up to half a billion rows.
STRIPES_PER_BATCH = 2**14


def with_row_locations(rows: DataFrame, checkpoints: CheckpointStore) -> DataFrame:
    """Add `file` and `row` location columns. Input not read from Parquet is checkpointed first.

    Rows derived from the same stored row by a join or an explode share its location.
    """
    return _ensure_locations(rows, checkpoints.add)


def fetch_by_location(
    rows: DataFrame,
    locations: DataFrame,
    checkpoints: CheckpointStore,
    wave_stripes: int = STRIPES_PER_BATCH,
) -> Iterator[DataFrame]:
    """Yield the rows at `locations` in batches. Write each batch before requesting the next.

    `rows` must come from `with_row_locations`. Extra columns of `locations` are added to the
    output. Each distinct value needs its own bitmap, so they should have low cardinality. Yields
    nothing if `locations` is empty.
    """
    return _fetch_in_batches(
        rows, checkpoints.add(_build_stripe_bitmaps(locations)), wave_stripes
    )


def join_by_doc_id(
    docs: DataFrame,
    ids: DataFrame,
    how: str = "semi",
    store: Store = materialize,
    wave_stripes: int = STRIPES_PER_BATCH,
) -> DataFrame:
    """Run a `semi`, `anti` or `inner` join with `ids` on `doc_id` without shuffling the payload.

    For an inner join, `ids` must be distinct and its extra columns must have low cardinality. All
    batches but the last are materialised with `store`, so the result broadcasts only one batch
    regardless of its size. The result is readable only while the stored data exists.
    """
    packed = docs.select("doc_id", F.struct("*").alias("document"))
    located_docs = _ensure_locations(packed, store)
    if _has_duplicate_locations(located_docs):
        located_docs = _with_location(store(packed))
    locations = located_docs.drop("document").join(ids, "doc_id", how).drop("doc_id")
    batches = list(
        _fetch_in_batches(
            located_docs, store(_build_stripe_bitmaps(locations)), wave_stripes
        )
    )
    empty_batch = located_docs.join(locations, list(LOCATION_COLUMNS)).limit(0)
    columns = ["document.*", *locations.drop(*LOCATION_COLUMNS).columns]
    *earlier_batches, last_batch = (
        batch.select(columns) for batch in batches or [empty_batch]
    )
    return union_all([*map(store, earlier_batches), last_batch])


def _ensure_locations(rows: DataFrame, store: Store) -> DataFrame:
    try:
        return _with_location(rows)
    except AnalysisException:
        return _with_location(store(rows))


def _stripe() -> Column:
    return F.expr(f"row DIV {STRIPE_ROWS}").alias("_stripe")


def _bitmap() -> Column:
    return F.bitmap_construct_agg(F.col("row") % STRIPE_ROWS)


def _build_stripe_bitmaps(locations: DataFrame) -> DataFrame:
    grouped = locations.groupBy(
        "file", _stripe(), *locations.drop(*LOCATION_COLUMNS).columns
    )
    return grouped.agg(_bitmap().alias("_bitmap"))


def _has_duplicate_locations(rows: DataFrame) -> bool:
    """Return whether any rows share a location. Only one bitmap per stripe is shuffled."""
    has_duplicates = (F.count("*") > F.bitmap_count(_bitmap())).alias("shared")
    return (
        rows.groupBy("file", _stripe()).agg(has_duplicates).filter("shared").count() > 0
    )


def _fetch_in_batches(
    rows: DataFrame, bitmaps: DataFrame, wave_stripes: int
) -> Iterator[DataFrame]:
    key_columns = ("file", "_stripe")
    remaining = bitmaps
    while (
        batch_keys := remaining.select(*key_columns)
        .orderBy(*key_columns)
        .take(wave_stripes)
    ):
        last_key = (
            F.lit(batch_keys[-1][name]).cast("long").alias(name) for name in key_columns
        )
        in_batch = F.struct(*key_columns) <= F.struct(*last_key)
        files = ", ".join(f"{file}L" for file in {key.file for key in batch_keys})
        yield _filter_by_bitmaps(
            rows.filter(f"file IN ({files})"), remaining.filter(in_batch)
        )
        if len(batch_keys) < wave_stripes:
            return
        remaining = bitmaps.filter(~in_batch)


def _with_location(rows: DataFrame) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    row_index = F.coalesce(metadata["row_index"], F.lit(0))
    return rows.select(
        "*", F.xxhash64(metadata["file_path"]).alias("file"), row_index.alias("row")
    )


def _filter_by_bitmaps(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    byte = f"substring(_bitmap, int(row % {STRIPE_ROWS} DIV 8) + 1, 1)"
    is_set = f"bit_get(int(conv(hex({byte}), 16, 10)), int(row % 8)) = 1"
    joined = rows.select("*", _stripe()).join(F.broadcast(bitmaps), ["file", "_stripe"])
    return joined.filter(is_set).drop("_stripe", "_bitmap")
