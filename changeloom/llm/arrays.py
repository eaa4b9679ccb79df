"""Vectorized helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2**19
SLICE_ROWS = 1024
# The odd constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def stable_argsort(keys: np.ndarray, index_bits: int) -> np.ndarray:
    """Return the indices that stably sort uint64 keys, ignoring their top `index_bits` bits.

    Those bits are shifted out to fit each key's index: a plain sort is much faster than argsort.
    """
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    return packed.view(np.int64)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code produced by `factorize`."""
    return changes(np.maximum.accumulate(codes))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def get_byte_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_by_key(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Build one row per distinct `key`, packing each column's values for that key as binary.

    Packed rows are much cheaper to shuffle than one row per value. Decode with `unpack_arrays`.
    """
    order = np.argsort(keys, kind="stable")
    starts, lengths = find_runs(keys[order])
    offsets = lengths_to_offsets(lengths)
    packed = {
        name: to_binary_column(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"key": keys[order[starts]].astype(np.int64), **packed})


def pack_row(**columns: np.ndarray | float) -> pa.RecordBatch:
    """Build a single-row batch, packing arrays as binary and leaving scalars unchanged."""
    return pa.record_batch(
        {
            name: [value.tobytes() if isinstance(value, np.ndarray) else value]
            for name, value in columns.items()
        }
    )


def unpack_arrays(rows: pa.Table | pa.RecordBatch, **dtypes: type) -> list[np.ndarray]:
    """Decode the named columns packed by `pack_by_key` or `pack_row` into NumPy arrays."""
    return [
        get_byte_buffers(rows[name])[0].view(dtype) for name, dtype in dtypes.items()
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most `rows` rows and `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        _, offsets = get_byte_buffers(batch["text"])
        start = 0
        while start < len(batch):
            capacity = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            yield batch.slice(start, num_rows := min(max(capacity, 1), rows))
            start += num_rows


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` value starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


class Words(NamedTuple):
    """A text column tokenized on ASCII whitespace, with words stored as byte ranges of `data`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Words:
        data, offsets = get_byte_buffers(column)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def rows(self) -> np.ndarray:
        """Return the source row index of each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunks = sliding_byte_view(self.data, "<u8")
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return mix(
                (chunks[starts] << unused_bits)
                + remaining.astype(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        offsets = 8 * ranges(np.ones_like(long_idx), extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes
