"""Filter out text that cannot be a duplicate, to reduce the input to suffix sorting.

A window is a substring of the minimum repeat length. Its anchor is the hash of a shorter substring
selected by the window's content (a minimiser). Equal windows have equal anchors, so a window whose
anchor occurs in no other document has no duplicate there. The prefilter has no false negatives,
but does not confirm matches: it only returns candidate segments of consecutive windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    get_byte_buffers,
    changes,
    unpack_arrays,
    mix,
    lengths_to_offsets,
    ranges,
    pack_by_key,
    sliding_byte_view,
    stable_argsort,
    slice_text_batches,
)
from changeloom.llm.corpus import (
    CheckpointStore,
    apply_by_key,
    repartition_small_input,
    get_partition_count,
    prefiltered_anti_join,
)

Ids = TypeVar("Ids", np.ndarray, Column)

SHARD_BYTES = 4 * 2**20
# Maximum number of windows hashed at once, and therefore the maximum per run or segment.
CHUNK_SIZE = 2**16 - 1
# Lehmer generator parameters, used to distribute ids evenly across shards.
MODULUS, MULTIPLIER = 2**31 - 1, 950_706_376
# A run is `windows` consecutive windows of a document with the same anchor.
RUN_DTYPES = {
    "anchor": np.uint32,
    "doc_id": np.int64,
    "start": np.int32,
    "windows": np.uint16,
}


def merge_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, *value_arrays: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent or overlapping ranges within each document.

    Returns the sorted ids, starts and ends, then the per-range minimum of each of `value_arrays`.
    """
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = np.cumsum(changes(doc_ids)) << 32
    is_range_start = np.ones(len(order), bool)
    is_range_start[1:] = (doc_offsets + starts)[1:] > np.maximum.accumulate(
        doc_offsets + ends
    )[:-1]
    first_idx = np.flatnonzero(is_range_start)
    minima = [np.minimum.reduceat(values[order], first_idx) for values in value_arrays]
    return [
        doc_ids[first_idx],
        starts[first_idx],
        np.maximum.reduceat(ends, first_idx),
        *minima,
    ]


@dataclass(frozen=True)
class RepeatPrefilter:
    """Finds candidate repeats in a corpus with `doc_id` and binary `text` columns.

    Documents and anchors are each hash-partitioned into `shards` shards.
    """

    min_bytes: int
    shards: int

    @classmethod
    def sized_for(cls, lengths: DataFrame, min_bytes: int) -> RepeatPrefilter:
        """Create a prefilter sized from `lengths`, a single column of document sizes in bytes."""
        total_bytes = lengths.groupBy().sum().first()[0] or 0
        return cls(
            min_bytes,
            max(get_partition_count(lengths.sparkSession), total_bytes // SHARD_BYTES),
        )

    def shard_of(self, doc_ids: Ids) -> Ids:
        """Compute shard ids identically in NumPy and Spark, so both sides of a cogroup agree."""
        return (doc_ids % MODULUS + MODULUS) * MULTIPLIER % MODULUS % self.shards

    def sharded(self, corpus: DataFrame) -> DataFrame:
        return corpus.withColumn("key", self.shard_of(F.col("doc_id")))

    def stretches(
        self, corpus: DataFrame, excluded_ids: DataFrame, checkpoints: CheckpointStore
    ) -> DataFrame:
        """Return the `doc_id`, `start`, `text` and minimum `anchor` of each candidate segment.

        Documents whose `doc_id` is in `excluded_ids` are skipped.
        """
        run_schema = ", ".join(["key long", *(f"{name} binary" for name in RUN_DTYPES)])
        included_docs = prefiltered_anti_join(
            repartition_small_input(corpus), excluded_ids
        )
        runs = included_docs.mapInArrow(self._anchor, f"{run_schema}, shared binary")
        shared_runs = checkpoints.store(
            "sieve", apply_by_key(self._shared, run_schema, runs)
        )
        schema = "anchor long, doc_id long, start long, text binary"
        return checkpoints.store(
            "sieve",
            apply_by_key(self._cut_out, schema, self.sharded(corpus), shared_runs),
        )

    def _anchor(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SHARD_BYTES, SHARD_BYTES):
            hashes, rows, starts, window_counts = self._runs(
                *get_byte_buffers(batch["text"])
            )
            doc_ids = batch["doc_id"].to_numpy()[rows]
            is_shared, is_representative = _flag_shared_anchors(
                hashes, doc_ids, np.zeros(len(rows), bool)
            )
            # Send one representative run to the anchor's shard to mark it as shared. Partition the
            # rest by document, so a hot anchor (say, in a third of all documents) causes no skew.
            shard_ids = (hashes >> np.uint64(32)).astype(np.int64) % self.shards
            rerouted_idx = np.flatnonzero(is_shared & ~is_representative)
            shard_ids[rerouted_idx] = self.shard_of(doc_ids[rerouted_idx])
            arrays = (hashes, doc_ids, starts, window_counts)
            columns = {
                name: array.astype(dtype)
                for (name, dtype), array in zip(RUN_DTYPES.items(), arrays)
            }
            yield pack_by_key(
                shard_ids.astype(np.min_scalar_type(self.shards)),
                **columns,
                shared=is_shared,
            )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the anchor hash, row, start and window count of each run."""
        stops = np.maximum(offsets[1:] - self.min_bytes + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[stops] = True
        num_windows = max(len(data) - self.min_bytes + 1, 0)
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for chunk_start in range(0, num_windows, CHUNK_SIZE):
            chunk = data[chunk_start : chunk_start + CHUNK_SIZE + self.min_bytes - 1]
            run_starts, anchors = _compute_anchors(
                chunk, is_boundary[chunk_start:], self.min_bytes
            )
            starts.append(chunk_start + run_starts)
            hashes.append(anchors)
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)
        rows = np.repeat(
            np.arange(len(stops)), np.diff(np.searchsorted(starts, offsets))
        )
        columns = (
            hashes,
            rows,
            starts - offsets[rows],
            np.diff(starts, append=num_windows),
        )
        in_bounds = starts < stops[rows]
        return [column[in_bounds] for column in columns]

    def _shared(self, packed_runs: pa.Table) -> pa.Table:
        """Return the runs whose anchor occurs in multiple documents, keyed by document shard."""
        *arrays, known_shared = unpack_arrays(packed_runs, **RUN_DTYPES, shared=bool)
        is_shared, _ = _flag_shared_anchors(
            arrays[0].astype(np.uint64) << 32, arrays[1], known_shared
        )
        shared_idx = np.flatnonzero(is_shared)
        columns = {name: array[shared_idx] for name, array in zip(RUN_DTYPES, arrays)}
        return pa.Table.from_batches(
            [pack_by_key(self.shard_of(columns["doc_id"]), **columns)]
        )

    def _cut_out(self, docs: pa.Table, shared_runs: pa.Table) -> pa.Table:
        anchors, doc_ids, starts, window_counts = unpack_arrays(
            shared_runs, **RUN_DTYPES
        )
        doc_ids, starts, stops, anchors = merge_ranges(
            doc_ids, starts, starts + window_counts, anchors
        )
        chunk_counts = (stops - starts + CHUNK_SIZE - 1) // CHUNK_SIZE
        segment_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        starts = starts[segment_idx] + CHUNK_SIZE * ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        lengths = (
            np.minimum(stops[segment_idx] - starts, CHUNK_SIZE) + self.min_bytes - 1
        )

        (data, offsets), shard_doc_ids = (
            get_byte_buffers(docs["text"]),
            docs["doc_id"].to_numpy(),
        )
        id_order = np.argsort(shard_doc_ids)
        rows = id_order[
            np.searchsorted(shard_doc_ids, doc_ids[segment_idx], sorter=id_order)
        ]
        text = to_binary_column(
            data[ranges(offsets[rows] + starts, lengths)], lengths_to_offsets(lengths)
        )
        anchors = anchors[segment_idx].astype(np.int64)
        doc_ids = doc_ids[segment_idx]
        return pa.table(
            {"anchor": anchors, "doc_id": doc_ids, "start": starts, "text": text}
        )


def _compute_anchors(
    data: np.ndarray, is_boundary: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window and the anchor of each run.

    A window flagged in `is_boundary` always starts a new run. An anchor covers about two thirds of
    a window. Only the selected substrings are hashed in full.
    """
    anchor_length = max(16 * min_bytes // 25, 1)
    positions = _select_anchor_positions(data, min_bytes, min_bytes - anchor_length + 1)
    run_starts = np.flatnonzero(changes(positions) | is_boundary[: len(positions)])
    positions = positions[run_starts].astype(np.int64)
    uint64_view = sliding_byte_view(data, "<u8")
    anchors = mix(uint64_view[positions] << 8 * max(8 - anchor_length, 0))
    for offset in range(8, anchor_length, 8):
        anchors = mix(anchors + uint64_view[positions + min(offset, anchor_length - 8)])
    is_new_run = changes(anchors) | is_boundary[run_starts]
    return run_starts[is_new_run], anchors[is_new_run]


def _select_anchor_positions(
    data: np.ndarray, min_bytes: int, num_candidates: int
) -> np.ndarray:
    """Select one of each window's first `num_candidates` positions, based only on its bytes.

    Uses mod-sampling: take the position of the smallest four-byte hash among twice as many
    positions, modulo `num_candidates`. Adjacent windows share a position for longer than with a
    plain minimiser, which produces fewer runs.
    """
    search_width = min(2 * num_candidates, min_bytes)
    num_windows = len(data) - min_bytes + 1
    hashed_bytes = min(min_bytes - search_width + 1, 4)
    positions = np.arange(num_windows + search_width - 1, dtype=np.uint32)
    # Positions use a fixed bit width regardless of chunk length, so hash ties are consistent.
    position_mask = np.uint32(2 ** (CHUNK_SIZE + search_width).bit_length() - 1)
    min_keys = sliding_byte_view(data, "<u4")[: len(positions)] << 32 - 8 * hashed_bytes
    min_keys *= np.uint32(GOLDEN_GAMMA >> 32)
    min_keys &= ~position_mask
    min_keys |= positions
    covered_width = 1
    while covered_width < search_width:
        step = min(covered_width, search_width - covered_width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered_width += step
    offsets = (min_keys & position_mask) - positions[:num_windows]
    # Unsigned subtraction wraps for offsets below `num_candidates`, so the minimum keeps them as is.
    return positions[:num_windows] + np.minimum(offsets, offsets - num_candidates)


def _flag_shared_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the runs with a shared anchor and of one representative run per anchor.

    An anchor is shared if it occurs in multiple documents or is flagged in `known_shared`.
    Runs are sorted by the high bits of their 64-bit anchors. Anchors that differ only in the low
    half may interleave, in which case each contiguous group is evaluated independently.
    """
    index_bits = len(anchors).bit_length()
    order = stable_argsort(anchors >> index_bits, index_bits)
    is_group_start = changes(anchors[order])
    repeated_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    order = order[repeated_idx]
    starts = np.flatnonzero(is_group_start[repeated_idx])
    doc_changed = changes(doc_ids[order])
    doc_changed[starts] = False
    is_group_shared = np.logical_or.reduceat(doc_changed | known_shared[order], starts)
    is_shared = known_shared.copy()
    is_representative = np.ones(len(anchors), bool)
    is_shared[order] = np.repeat(is_group_shared, np.diff(starts, append=len(order)))
    is_representative[order] = is_group_start[repeated_idx]
    return is_shared, is_representative
