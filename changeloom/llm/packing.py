"""Hierarchical packing of tokenised documents into sequences of several lengths.

Attention cost is quadratic in context length, and short documents gain nothing from a long
context, so packing works in tiers:

1. Each document is assigned to the shortest tier that fits it. A document that exceeds every tier
   fills whole sequences of the longest, and its remainder is assigned like a document.
2. Each tier is packed with best-fit decreasing, starting from the longest tier.
3. Gaps are filled from the shorter tiers, splitting a document only when none fits whole.
4. Sequences of the same tier and similar attention cost form a step, to avoid stragglers.

Each task packs one pool of consecutive documents at a time. Pooling bounds memory use, roughly
preserves curriculum order, and avoids shuffling token ids.
"""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    slice_text_batches,
)
from changeloom.llm.corpus import repartition_small_input, text_or_empty, select_texts
from changeloom.llm.tokens import encoder_for

ENCODE_BYTES = 2 * 2**20
PIECES_PER_BATCH = 2048
PIECE_NUMERIC_COLUMNS = (
    "doc_id doc_tokens copy_id start length sequence_id offset tier step_id".split()
)


class Piece(NamedTuple):
    """A contiguous token span of the document at pool index `item`. Pieces sort by length."""

    length: int
    item: int
    start: int


@dataclass
class SequenceBin:
    """A sequence being packed, with a capacity of `tier` tokens of which `gap` are still free."""

    tier: int
    gap: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length

    @property
    def cost(self) -> int:
        """The attention cost when attention across pieces is masked."""
        return sum(piece.length**2 for piece in self.pieces)


@dataclass(frozen=True)
class SequencePacker:
    """Tokenises documents and packs them into training sequences.

    Attributes:
        tokenizer: Tokenizer file contents, as returned by `tokens.load_tokenizer_definition`.
        end_id: Token id appended to every document.
        tiers: Context lengths, in ascending order.
        step_tokens: Number of tokens per training step, regardless of tier.
        pool_tokens: Number of tokens packed together. Each pool has at most one partially filled
            sequence, and at most one partially filled step per tier.
    """

    tokenizer: str = field(repr=False)
    end_id: int
    tiers: tuple[int, ...] = (256, 1024, 4096)
    step_tokens: int = 32_768
    pool_tokens: int = 2**22

    def pack(self, docs: DataFrame, order: Column | None = None) -> DataFrame:
        """Pack documents and return one row per piece. Every token is in exactly one piece.

        A piece covers `length` of the `doc_tokens` tokens of `doc_id`, beginning at `start`, with
        `ids` encoded as little-endian 32-bit integers. It sits at `offset` in `sequence_id`, which
        holds up to `tier` tokens and belongs to `step_id`. Sequence and step ids are not
        consecutive. If `order` is given, rows are range-sorted by it first, and the ids follow
        that order across pools.

        A null or empty text yields only the end token, and a long text spans multiple sequences.
        Duplicate rows (e.g. from upsampling in a mix) and rows with a null id are all packed;
        `copy_id` distinguishes them. Ties are broken by id and text. Other columns are ignored,
        and empty input gives empty output.
        """
        if order is None:
            rows = repartition_small_input(select_texts(docs)).sortWithinPartitions(
                "doc_id", "text"
            )
        else:
            doc_id = F.col("doc_id").cast("long").alias("doc_id")
            with_sort_key = docs.select(order.alias("place"), doc_id, text_or_empty())
            rows = with_sort_key.repartitionByRange("place", "doc_id")
            rows = rows.sortWithinPartitions("place", "doc_id", "text").drop("place")
        schema = ", ".join(
            [*(f"{name} long" for name in PIECE_NUMERIC_COLUMNS), "ids binary"]
        )
        return rows.mapInArrow(self._pack_partition, schema)

    def windows(self, lengths: Sequence[int]) -> list[SequenceBin]:
        """Pack documents of the given lengths into bins. At most one bin is partially filled."""
        max_tier, bins, pending = self.tiers[-1], [], []
        for doc_index, length in enumerate(lengths):
            num_full, remainder = divmod(length, max_tier)
            bins += [
                SequenceBin(max_tier, 0, [Piece(max_tier, doc_index, n * max_tier)])
                for n in range(num_full)
            ]
            pending += (
                [Piece(remainder, doc_index, num_full * max_tier)] if remainder else []
            )
        pending.sort()
        for tier, shorter_tier in zip(self.tiers[::-1], (*self.tiers[-2::-1], 0)):
            # Repeat if unpacking a bin left pieces that are too long for the shorter tiers.
            while pending and pending[-1].length > shorter_tier:
                boundary = bisect_right(pending, shorter_tier, key=attrgetter("length"))
                pending, tier_pieces = pending[:boundary], pending[boundary:]
                bins += _fill_gaps(_best_fit_decreasing(tier_pieces, tier), pending)
        return bins

    def steps(self, bins: Sequence[SequenceBin]) -> list[list[SequenceBin]]:
        """Group bins of the same tier and similar cost into steps, shuffled with a fixed seed."""
        steps = []
        for tier in self.tiers:
            ranked = sorted((b for b in bins if b.tier == tier), key=attrgetter("cost"))
            size = max(self.step_tokens // tier, 1)
            steps += [
                ranked[start : start + size] for start in range(0, len(ranked), size)
            ]
        random.Random(0).shuffle(steps)
        return steps

    def _pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        copy_id = sequence_id = step_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens, lengths in self._pools(batches):
            piece_rows = []
            for step in self.steps(self.windows(lengths.tolist())):
                for seq_bin in step:
                    offset = 0
                    for length, doc_index, start in seq_bin.pieces:
                        placement = (sequence_id, offset, seq_bin.tier, step_id)
                        piece_rows.append((doc_index, start, length, *placement))
                        offset += length
                    sequence_id += 1
                step_id += 1

            # Sorted in document order, the pieces are consecutive slices of `tokens`.
            doc_index, start, length, *placement = np.array(sorted(piece_rows)).T
            ids = to_binary_column(tokens, lengths_to_offsets(length))
            doc_columns = (
                doc_ids.take(doc_index),
                lengths[doc_index],
                copy_id + doc_index,
            )
            pieces = pa.record_batch(
                [*doc_columns, start, length, *placement, ids],
                [*PIECE_NUMERIC_COLUMNS, "ids"],
            )
            yield from pa.Table.from_batches([pieces]).to_batches(PIECES_PER_BATCH)
            copy_id += len(doc_ids)

    def _pools(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenise the batches and yield each pool's document ids, tokens and document lengths."""

        def concat_chunks(
            chunks: list[tuple],
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            doc_ids, tokens, lengths = zip(*chunks)
            return (
                pa.concat_arrays(doc_ids),
                np.concatenate(tokens),
                np.concatenate(lengths),
            )

        chunks, num_tokens = [], 0
        for batch in slice_text_batches(batches, ENCODE_BYTES):
            ids, counts = encoder_for(self.tokenizer).encode(batch["text"])
            tokens = np.insert(ids, np.cumsum(counts), self.end_id).astype(
                "<u4", copy=False
            )
            chunks.append((batch["doc_id"], tokens, counts + 1))
            num_tokens += len(tokens)
            if num_tokens >= self.pool_tokens:
                yield concat_chunks(chunks)
                chunks, num_tokens = [], 0
        if chunks:
            yield concat_chunks(chunks)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one training row per sequence, with `tier`, `step_id`, `ids` and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    grouped = pieces.groupBy("sequence_id", "tier", "step_id").agg(sorted_pieces)
    return grouped.withColumns({"ids": ids, "offsets": F.col("pieces.offset")}).drop(
        "pieces"
    )


def _best_fit_decreasing(pieces: list[Piece], tier: int) -> list[SequenceBin]:
    """Place sorted pieces, longest first, in the best-fitting bin. Return bins sorted by gap."""
    bins, get_gap = [], attrgetter("gap")
    for piece in reversed(pieces):
        index = bisect_left(bins, piece.length, key=get_gap)
        seq_bin = bins.pop(index) if index < len(bins) else SequenceBin(tier, tier)
        seq_bin.add(piece)
        insort(bins, seq_bin, key=get_gap)
    return bins


def _fill_gaps(bins: list[SequenceBin], pending: list[Piece]) -> list[SequenceBin]:
    """Fill gaps with sorted `pending` pieces, unpacking the emptiest bin when they run out."""
    index = 0
    while index < len(bins):
        seq_bin = bins[index]
        if not seq_bin.gap or (not pending and seq_bin is bins[-1]):
            index += 1
        elif not pending:
            pending += sorted(bins.pop().pieces)
        elif num_fitting := bisect_right(
            pending, seq_bin.gap, key=attrgetter("length")
        ):
            seq_bin.add(pending.pop(num_fitting - 1))
        else:
            length, doc_index, start = pending.pop()
            insort(pending, Piece(length - seq_bin.gap, doc_index, start))
            seq_bin.add(Piece(seq_bin.gap, doc_index, start + length - seq_bin.gap))
    return bins
