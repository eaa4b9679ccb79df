"""Convert texts to sets of word shingles and compute exact overlaps between the sets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_ROWS,
    Words,
    distinct,
    mix,
    lengths_to_offsets,
    ranges,
    find_runs,
    slice_text_batches,
)

# The remaining bits of a 64-bit key store the text's row index within its slice.
HASH_BITS = 64 - (SLICE_ROWS - 1).bit_length()
# Shingles above this document frequency are counted by matrix multiplication instead of pairwise.
RARE_SHINGLE_THRESHOLD = 32
MAX_MATRIX_CELLS = 2**22


class Shingles(NamedTuple):
    """The concatenated hashes of each text's distinct shingles, and the shingle count per text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Build shingles from lowercased texts split on whitespace.

        A text with fewer than `shingle_size` words produces a single shingle.
        """
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        hashes, sizes = zip(
            *(_hash_slice(batch["text"], shingle_size) for batch in batches)
        )
        return cls(np.concatenate(hashes), np.concatenate(sizes))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-shingle values into one value per text."""
        return operation.reduceat(values, lengths_to_offsets(self.sizes)[:-1])

    def jaccard(self, num_left: int, num_right: int) -> np.ndarray:
        """Return the Jaccard similarities between the first `num_left` and last `num_right` texts.

        Each text is compared only with later texts; all other entries are zero.
        """
        overlaps = self._overlaps(num_left, num_right)
        return overlaps / (
            self.sizes[:num_left, None] + self.sizes[None, -num_right:] - overlaps
        )

    def _overlaps(self, num_left: int, num_right: int) -> np.ndarray:
        num_texts = len(self.sizes)
        right_start = num_texts - num_right
        order = np.argsort(self.hashes, kind="stable")
        postings = np.repeat(np.arange(num_texts), self.sizes)[order]
        starts, doc_freqs = find_runs(self.hashes[order])
        overlaps = np.zeros((num_left, num_right), np.int32)

        common_idx = np.flatnonzero(doc_freqs > RARE_SHINGLE_THRESHOLD)
        for block_start in range(
            0, len(common_idx), block_size := max(MAX_MATRIX_CELLS // num_texts, 1)
        ):
            block = common_idx[block_start : block_start + block_size]
            incidence = np.zeros((num_texts, len(block)), np.float32)
            columns = np.repeat(np.arange(len(block)), doc_freqs[block])
            incidence[postings[ranges(starts[block], doc_freqs[block])], columns] = 1
            overlaps += (incidence[:num_left] @ incidence[right_start:].T).astype(
                np.int32
            )

        rare_idx = np.flatnonzero(
            (doc_freqs > 1) & (doc_freqs <= RARE_SHINGLE_THRESHOLD)
        )
        for lag in range(1, doc_freqs[rare_idx].max(initial=1)):
            rare_idx = rare_idx[doc_freqs[rare_idx] > lag]
            posting_idx = ranges(starts[rare_idx], doc_freqs[rare_idx] - lag)
            left_idx = postings[posting_idx]
            right_idx = postings[posting_idx + lag] - right_start
            flat_idx = (left_idx * num_right + right_idx)[
                (left_idx < num_left) & (right_idx >= 0)
            ]
            np.add.at(overlaps.reshape(-1), flat_idx, np.int32(1))
        return np.triu(overlaps, 1 - right_start)


def _hash_slice(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.utf8_lower(texts))
    offsets = lengths_to_offsets(words.per_text + shingle_size)
    ngrams = padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], words.per_text)] = words.hashes()
    for shift in range(1, shingle_size):
        ngrams = ngrams[:-1] * GOLDEN_GAMMA + padded[shift:]

    counts = np.maximum(words.per_text - shingle_size + 1, 1)
    row_bits = np.repeat(np.arange(len(counts), dtype=np.uint64) << HASH_BITS, counts)
    keys = distinct(
        row_bits
        | mix(ngrams[ranges(offsets[:-1], counts)] + GOLDEN_GAMMA) >> 64 - HASH_BITS
    )
    return keys & (1 << HASH_BITS) - 1, find_runs(keys >> HASH_BITS)[1]
