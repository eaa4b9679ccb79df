"""Deduplicate substrings across documents using distributed prefix doubling.

A suffix's initial rank is its leading eight bytes. Each round pairs every position's rank with the
rank at a growing offset. All pairs are then sorted globally: Spark shuffles them as packed arrays
into range partitions of bounded size, and each task sorts one partition. The sort order gives the
new ranks, for prefixes up to twice as long. Once the prefixes reach the threshold, equal ranks are
adjacent in the suffix array and identify the same substring, which is removed from all but its
first document.

Four optimizations keep the sorts small without changing the result. Identical documents are ranked
once, as their suffixes would get the same ranks. `repeat_sieve` filters out text that cannot
repeat. The remaining segments (stretches) are packed into blocks by similarity, and each block
emits only distinct pairs. Finally, a suffix is pruned from later rounds once no other block shares
its prefix: all its matches are then in the same block, where local prefix doubling finds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.arrays import (
    to_binary_column,
    get_byte_buffers,
    changes,
    unpack_arrays,
    is_first_occurrence,
    to_list_column,
    lengths_to_offsets,
    pack_row,
    ranges,
    find_runs,
    pack_by_key,
    sliding_byte_view,
    stable_argsort,
    slice_text_batches,
)
from changeloom.llm.corpus import (
    CheckpointStore,
    apply_by_key,
    deduplicate_by_id,
    get_partition_count,
)
from changeloom.llm.repeat_sieve import RepeatPrefilter, merge_ranges
from changeloom.operators.joins import lookup
from changeloom.session import materialize, create_literal_df

# Builds a block's distinct pairs in ascending order from its row and current ranks.
PairBuilder = Callable[[pa.Table, pa.Table], dict[str, np.ndarray]]

MIN_BYTES = 50
BLOCK_BYTES = 2**20
# Two slots and a position within a block must fit into one sort key.
SLOT_BITS = 21
# Target pairs per range partition, bounded because each task sorts its partition in memory.
RANGE_PAIRS = 2**20
# Range boundaries are sampled from every 256th pair of every 11th block, up to 64 samples per range.
SAMPLE_STRIDE = 256
SAMPLED_BLOCK = 11
SAMPLES_PER_RANGE = 64
# A rank stores its partition id in the high bits and its local rank in this many low bits.
RANK_BITS = 32
OCCURRENCE_DTYPES = {
    "lengths": np.int64,
    "stretch": np.int32,
    "doc_id": np.int64,
    "start": np.int64,
}
# Positions and final-round slots of windows that may occur in an earlier document in another block.
PENDING_COLUMNS = ("position", "slot")
RANKS_SCHEMA = "key long, slot binary, value binary"
REPEATS_SCHEMA = "key long, doc_id binary, start binary, end binary"
UNIQUE_RANK = -1
NO_DOC = np.iinfo(np.int64).max


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs in a document with a smaller id.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed byte ranges (`spans`)
    and the `kept` bytes, which may begin or end inside a character. Matches are computed on UTF-8
    bytes and never cross document boundaries; repeats confined to one document are retained. Text
    is never truncated, and null text is treated as empty. Rows with a null id are dropped and the
    rest are deduplicated by id. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    corpus = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), text
    )

    with CheckpointStore(docs.sparkSession) as checkpoints:
        digests = checkpoints.store("copies", _compute_digests(corpus))
        prefilter = RepeatPrefilter.sized_for(digests.select("end"), min_bytes)
        duplicates = checkpoints.store(
            "copies", _find_duplicate_documents(digests, min_bytes)
        )
        segments = prefilter.stretches(corpus, duplicates.select("doc_id"), checkpoints)
        blocks = checkpoints.store("blocks", _build_blocks(segments))
        checkpoints.release("sieve")
        links, ranks = _rank_prefixes(blocks, _prefix_widths(min_bytes), checkpoints)
        find_ranges = partial(_find_repeated_ranges, sieve=prefilter)
        substring_ranges = apply_by_key(
            find_ranges,
            REPEATS_SCHEMA,
            links.select("key", *OCCURRENCE_DTYPES, *PENDING_COLUMNS, "later"),
            ranks,
        )
        full_text_ranges = duplicates.mapInArrow(
            partial(_pack_full_text_ranges, sieve=prefilter), REPEATS_SCHEMA
        )
        repeats = materialize(substring_ranges.union(full_text_ranges))

    spans_field = "spans array<struct<start: long, end: long>>"
    schema = f"doc_id long, n_bytes long, {spans_field}, kept binary"
    return apply_by_key(_remove_ranges, schema, prefilter.sharded(corpus), repeats)


class SortedPrefixes(NamedTuple):
    """A block's distinct prefixes of one width, sorted ascending. A slot is an index in that order.

    Attributes:
        heads: The position of the first occurrence of each slot's prefix in the block.
        slots: The slot of each position, or -1 if the prefix would run past the end of its segment.
    """

    heads: np.ndarray
    slots: np.ndarray


class Block:
    """Distinct text segments, ordered by first document id, and the occurrences of each."""

    def __init__(self, row: pa.Table) -> None:
        self.lengths, self.stretch, self.doc_id, self.start = unpack_arrays(
            row, **OCCURRENCE_DTYPES
        )
        self.offsets = lengths_to_offsets(self.lengths)
        self.first_doc = self.doc_id[is_first_occurrence(self.stretch)]

    def owners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments' sorted first document ids and each position's index into them."""
        doc_ids, indices = np.unique(self.first_doc, return_inverse=True)
        return doc_ids, np.repeat(
            indices.astype(np.min_scalar_type(len(doc_ids))), self.lengths
        )

    def sortings(
        self, text: np.ndarray, widths: Sequence[int]
    ) -> Iterator[SortedPrefixes]:
        """Yield the block's sorted prefixes for each width but the first, which is at most eight.

        Buffers are reused across sorts, since allocating memory costs more than sorting it.
        """
        positions = np.arange(len(text), dtype=np.int32)
        remaining_bytes = (
            np.repeat(self.offsets[1:].astype(np.int32), self.lengths) - positions
        )
        order = np.empty(len(text), np.int64)
        dense_ranks = np.empty(len(text), np.int32)
        initial_width = (widths[0] + 1) // 2
        keys = np.right_shift(
            sliding_byte_view(text, ">u4"), 32 - 8 * initial_width, dtype=np.int64
        )
        for round_index, (width, next_width) in enumerate(
            pairwise([initial_width, *widths, None])
        ):
            keys <<= SLOT_BITS
            keys |= positions
            np.copyto(keys, -1, where=remaining_bytes < width)
            keys.sort()
            valid = slice(np.searchsorted(keys, 0), None)
            np.bitwise_and(keys[valid], 2**SLOT_BITS - 1, out=order[valid])
            keys[valid] >>= SLOT_BITS
            dense_ranks[valid] = is_run_start = changes(keys[valid])
            dense_ranks[valid.start] = 0
            slots = np.full(len(text), -1, np.int32)
            slots[order[valid]] = np.cumsum(dense_ranks[valid], out=dense_ranks[valid])
            if round_index > 1:
                yield SortedPrefixes(order[valid][np.flatnonzero(is_run_start)], slots)
            if next_width:
                np.left_shift(slots, SLOT_BITS, out=keys, dtype=np.int64)
                keys[: len(text) + width - next_width] |= slots[next_width - width :]


def _compute_digests(corpus: DataFrame) -> DataFrame:
    return corpus.selectExpr(
        "doc_id", "length(text) AS end", "unhex(sha2(text, 256)) AS digest"
    )


def _find_duplicate_documents(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Return `doc_id` and length (`end`) for exact duplicates of at least `min_bytes`."""
    candidates = digests.filter(F.col("end") >= min_bytes)
    first_docs = candidates.groupBy("digest").agg(F.min("doc_id").alias("first_doc"))
    duplicates = lookup(candidates, first_docs, "digest").filter("doc_id > first_doc")
    return duplicates.select("doc_id", F.col("end").cast("long"))


def _pack_full_text_ranges(
    copies: Iterator[pa.RecordBatch], sieve: RepeatPrefilter
) -> Iterator[pa.RecordBatch]:
    for batch in copies:
        doc_ids = batch["doc_id"].to_numpy()
        ends = batch["end"].to_numpy()
        yield pack_by_key(
            sieve.shard_of(doc_ids), doc_id=doc_ids, start=np.zeros_like(ends), end=ends
        )


def _delta_encode(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Delta-encode each row's values into a binary column for better compression."""
    offsets = lengths_to_offsets([len(values)]) if offsets is None else offsets
    deltas = values.copy()
    row_starts = offsets[offsets < len(values)]
    deltas[1:] -= values[:-1]
    deltas[row_starts] = values[row_starts]
    return to_binary_column(deltas, offsets)


def _delta_decode(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Invert `_delta_encode`. Integer overflows in encoding and decoding cancel out."""
    data, offsets = get_byte_buffers(column)
    sums = lengths_to_offsets(data.view(kind))
    offsets = offsets // np.dtype(kind).itemsize
    return sums[1:] - np.repeat(sums[offsets[:-1]], np.diff(offsets))


def _lookup_by_slot(ranks: pa.Table, slots: np.ndarray, default: int) -> np.ndarray:
    """Look up each slot's value in a round's output, using `default` for missing slots."""
    ranked_slots = _delta_decode(ranks["slot"], np.int32)
    table = np.full(max(ranked_slots.max(initial=0), slots.max(initial=0)) + 1, default)
    table[ranked_slots] = _delta_decode(ranks["value"], np.int64)
    return table[slots]


def _build_blocks(segments: DataFrame) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_batches = slice_text_batches(batches, BLOCK_BYTES, BLOCK_BYTES)
        for key, batch in enumerate(
            block_batches, TaskContext.get().partitionId() << 20
        ):
            batch = batch.sort_by("doc_id")
            encoded = batch["text"].dictionary_encode()
            text, offsets = get_byte_buffers(encoded.dictionary)
            occurrences = {name: batch[name].to_numpy() for name in ("doc_id", "start")}
            occurrences["stretch"] = encoded.indices.to_numpy()
            yield pack_row(key=key, text=text, lengths=np.diff(offsets), **occurrences)

    sort_columns = ["anchor", "doc_id", "start"]
    schema = "key long, text binary, lengths binary, doc_id binary, start binary, stretch binary"
    sorted_segments = segments.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_segments.mapInArrow(pack_blocks, schema)


def _range_count(blocks: DataFrame, column: str, item_bytes: int) -> int:
    """Return the partition count for a round with at most one pair per item of a packed column."""
    item_count = (
        blocks.agg(F.sum(F.octet_length(column))).first()[0] or 0
    ) // item_bytes
    return max(get_partition_count(blocks.sparkSession), item_count // RANGE_PAIRS + 1)


def _prefix_widths(min_bytes: int) -> list[int]:
    """Return the prefix widths in bytes, initially and after each of at least two rounds."""
    widths = [min(8, min_bytes // 2)]
    while len(widths) < 3 or widths[-1] < min_bytes:
        widths.append(min(2 * widths[-1], min_bytes))
    return widths


def _rank_prefixes(
    blocks: DataFrame, widths: Sequence[int], checkpoints: CheckpointStore
) -> tuple[DataFrame, DataFrame]:
    """Run all rounds and return the blocks' `_links` and the final round's earlier document ids."""
    ranks = create_literal_df(blocks.sparkSession, [], RANKS_SCHEMA)
    build_pairs = partial(_build_byte_pairs, widths=widths[:2])
    boundaries = _range_cuts(
        build_pairs, blocks, ranks, _range_count(blocks, "text", 1), 1
    )
    ranks = checkpoints.store(
        "ranks", _run_doubling_round(build_pairs, blocks, ranks, boundaries, False)
    )

    rounds = [(f"left{width}", f"right{width}") for width in widths[2:]]
    column_names = [
        *OCCURRENCE_DTYPES,
        *PENDING_COLUMNS,
        "later",
        *(name for halves in rounds for name in halves),
    ]
    build_links = partial(_links, widths=widths)
    links = checkpoints.store(
        "blocks",
        apply_by_key(
            build_links, f"key long, {_binary_schema(column_names)}", blocks, ranks
        ),
    )
    for halves in rounds:
        is_last = halves == rounds[-1]
        round_df = links.select(
            "key", *halves, *[*OCCURRENCE_DTYPES, *PENDING_COLUMNS] * is_last
        )
        build_pairs = partial(_build_rank_pairs, halves=halves, last=is_last)
        boundaries = _range_cuts(
            build_pairs,
            round_df,
            ranks,
            _range_count(round_df, halves[0], 4),
            len(boundaries) + 1,
        )
        ranks = checkpoints.store(
            "ranks",
            _run_doubling_round(build_pairs, round_df, ranks, boundaries, is_last),
        )
    return links, ranks


def _binary_schema(column_names: Sequence[str]) -> str:
    return ", ".join(f"{name} binary" for name in column_names)


def _run_doubling_round(
    pairs_of: PairBuilder,
    blocks: DataFrame,
    ranks: DataFrame,
    cuts: np.ndarray,
    last: bool,
) -> DataFrame:
    """Rerank prefixes shared across blocks; in the final round, return earlier document ids."""
    schema = "range int, key long, " + _binary_schema(
        ["left", "slot", "right", *["first_doc"] * last]
    )
    packed_pairs = apply_by_key(
        partial(_range_partition_pairs, pairs_of=pairs_of, cuts=cuts),
        schema,
        blocks,
        ranks,
    )
    pairs = packed_pairs.repartitionById(len(cuts) + 1, "range")
    return pairs.mapInArrow(partial(_rerank, last=last), RANKS_SCHEMA)


def _range_cuts(
    pairs_of: PairBuilder, blocks: DataFrame, ranks: DataFrame, count: int, earlier: int
) -> np.ndarray:
    """Estimate the boundaries of `count` range partitions from a sample of the blocks.

    The boundaries do not affect the sort order. Spark's built-in range partitioning would compute
    all pairs twice. If the sampled blocks have too few suffixes left, keep the previous round's
    `earlier` partitions, assigning each pair by its left rank.
    """

    def sample_pairs(row: pa.Table, block_ranks: pa.Table) -> pa.Table:
        pairs = pairs_of(row, block_ranks)
        return pa.table(
            {half: pairs[half][::SAMPLE_STRIDE] for half in ("left", "right")}
        )

    sampled_inputs = (df.filter(f"key % {SAMPLED_BLOCK} = 0") for df in (blocks, ranks))
    sampled_pairs = apply_by_key(sample_pairs, "left long, right long", *sampled_inputs)
    sample = (
        sampled_pairs.orderBy(F.xxhash64("left", "right"))
        .limit(SAMPLES_PER_RANGE * count)
        .toArrow()
    )
    if len(sample) < min(count, earlier):
        lower_bounds = np.arange(1, earlier) << RANK_BITS
        return np.rec.fromarrays([lower_bounds, np.zeros_like(lower_bounds)])
    sorted_sample = np.sort(
        np.rec.fromarrays([column.to_numpy() for column in sample.columns])
    )
    return sorted_sample[np.arange(1, count) * len(sorted_sample) // count]


def _range_partition_pairs(
    row: pa.Table, ranks: pa.Table, pairs_of: PairBuilder, cuts: np.ndarray
) -> pa.Table:
    """Pack a block's pairs into one row per range, which shuffles far faster than a row per pair."""
    pairs = pairs_of(row, ranks)
    starts = np.searchsorted(np.rec.fromarrays([pairs["left"], pairs["right"]]), cuts)
    counts = np.diff(starts, prepend=0, append=len(pairs["left"]))
    nonempty_ranges = np.flatnonzero(counts).astype(np.int32)
    offsets = lengths_to_offsets(counts[nonempty_ranges])
    keys = np.full(len(nonempty_ranges), row["key"][0].as_py())
    delta_columns = {
        name: _delta_encode(pairs.pop(name), offsets) for name in ("left", "slot")
    }
    plain_columns = {
        name: to_binary_column(values, offsets) for name, values in pairs.items()
    }
    return pa.table(
        {"range": nonempty_ranges, "key": keys, **delta_columns, **plain_columns}
    )


def _build_byte_pairs(
    row: pa.Table, _: pa.Table, widths: Sequence[int]
) -> dict[str, np.ndarray]:
    """Build the first round's pairs, encoding bytes as ranks that preserve lexicographic order."""
    (text,), (width, next_width) = unpack_arrays(row, text=np.uint8), widths
    first_positions = next(Block(row).sortings(text, widths)).heads
    windows = sliding_byte_view(text, ">u8")
    left, right = (
        (windows[positions] >> 64 - 8 * width ^ 2**63).view(np.int64)
        for positions in (first_positions, first_positions + next_width - width)
    )
    return {
        "left": left,
        "right": right,
        "slot": np.arange(len(first_positions), dtype=np.int32),
    }


def _links(row: pa.Table, ranks: pa.Table, widths: Sequence[int]) -> pa.Table:
    """Precompute a block's inputs for all rounds after the first, to avoid sorting it again.

    For each round, store the slots of both halves of every prefix that may occur in another block.
    The `later` bitmap flags windows that already occur in an earlier document in the same block.
    """
    block, (text,) = Block(row), unpack_arrays(row, text=np.uint8)
    sorted_prefixes = block.sortings(text, widths)
    first_positions, slots = next(sorted_prefixes)
    ranked_slots, slot_map = _delta_decode(ranks["slot"], np.int32), np.full(
        len(first_positions) + 1, UNIQUE_RANK, np.int32
    )
    slot_map[ranked_slots] = ranked_slots
    columns = {name: row[name] for name in ("key", *OCCURRENCE_DTYPES)}
    for (width, next_width), (first_positions, next_slots) in zip(
        pairwise(widths[1:]), sorted_prefixes
    ):
        left, right = (
            slot_map.take(slots[offset:][first_positions])
            for offset in (0, next_width - width)
        )
        candidates = np.flatnonzero((left != UNIQUE_RANK) & (right != UNIQUE_RANK))
        columns[f"left{next_width}"] = _delta_encode(left[candidates])
        columns[f"right{next_width}"] = [right[candidates].tobytes()]
        slots, slot_map = next_slots, np.full(
            len(first_positions) + 1, UNIQUE_RANK, np.int32
        )
        slot_map[candidates] = np.arange(len(candidates))

    (doc_ids, doc_indices), slot_map = block.owners(), slot_map.take(slots)
    is_duplicate = (
        np.append(
            doc_indices[first_positions], doc_indices.dtype.type(len(doc_ids))
        ).take(slots)
        < doc_indices
    )
    pending = np.flatnonzero((slot_map != UNIQUE_RANK) & ~is_duplicate)
    columns["position"] = _delta_encode(pending.astype(np.int32))
    columns["slot"], columns["later"] = [slot_map[pending].tobytes()], [
        np.packbits(is_duplicate).tobytes()
    ]
    return pa.table(columns)


def _build_rank_pairs(
    row: pa.Table, ranks: pa.Table, halves: Sequence[str], last: bool
) -> dict[str, np.ndarray]:
    """Build a later round's pairs, excluding those where either half is unique to this block."""
    slots = _delta_decode(row[halves[0]], np.int32), get_byte_buffers(row[halves[1]])[
        0
    ].view(np.int32)
    left, right = _lookup_by_slot(ranks, np.stack(slots), UNIQUE_RANK)
    candidates = np.flatnonzero((left != UNIQUE_RANK) & (right != UNIQUE_RANK))
    pairs = {
        "left": left[candidates],
        "right": right[candidates],
        "slot": candidates.astype(np.int32),
    }
    if last:
        (positions, slots), (doc_ids, doc_indices) = (
            _unpack_pending(row),
            Block(row).owners(),
        )
        doc_index_by_slot = np.empty(len(left), doc_indices.dtype)
        doc_index_by_slot[slots] = doc_indices[positions]
        pairs["first_doc"] = doc_ids[doc_index_by_slot[candidates]]
    return pairs


def _unpack_pending(row: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _delta_decode(row["position"], np.int32), *unpack_arrays(row, slot=np.int32)


def _argsort_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Argsort pairs ascending, using a radix sort with the widest digits that fit in a sort key."""
    high, low = ((half - half.min()).view(np.uint64) for half in (left, right))
    high_bits, low_bits = (int(half.max()).bit_length() for half in (high, low))
    index_bits = len(left).bit_length()
    order = np.arange(len(left))
    for bit_offset in range(0, high_bits + low_bits, 64 - index_bits):
        high_shift = low_bits - bit_offset
        digits = (
            high << high_shift | low >> bit_offset
            if high_shift > 0
            else high >> -high_shift
        )
        order = order[stable_argsort(digits[order], index_bits)]
    return order


def _rerank(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Rerank one partition. Ranks increase across partitions with gaps, so tasks are independent."""
    if not (input_batches := list(batches)):
        return
    pairs = pa.Table.from_batches(input_batches)
    data, offsets = get_byte_buffers(pairs["right"])
    left = _delta_decode(pairs["left"], np.int64)
    right = data.view(np.int64)
    order = _argsort_pairs(left, right)
    starts, lengths = find_runs(left[order], right[order])
    duplicate_runs = np.flatnonzero(lengths > 1)
    lengths = lengths[duplicate_runs]
    order = order[ranges(starts[duplicate_runs], lengths)]

    if last:
        (initial_values,) = unpack_arrays(pairs, first_doc=np.int64)
        run_values = np.minimum.reduceat(
            initial_values[order], lengths_to_offsets(lengths)[:-1]
        )
    else:
        initial_values = np.full(len(left), UNIQUE_RANK)
        run_values = (pairs["range"][0].as_py() << RANK_BITS) + np.arange(len(lengths))
    values = initial_values.copy()
    values[order] = np.repeat(run_values, lengths)

    changed = np.flatnonzero(values != initial_values)
    offsets = np.searchsorted(changed, offsets // right.itemsize)
    slots = _delta_decode(pairs["slot"], np.int32)[changed].astype(np.int32)
    updates = {
        "slot": _delta_encode(slots, offsets),
        "value": _delta_encode(values[changed], offsets),
    }
    yield pa.record_batch({"key": pairs["key"].to_numpy(), **updates}).filter(
        np.diff(offsets) > 0
    )


def _find_repeated_ranges(
    row: pa.Table, ranks: pa.Table, sieve: RepeatPrefilter
) -> pa.Table:
    """Return the byte ranges in a block's documents that also occur in an earlier document."""
    block, (positions, slots) = Block(row), _unpack_pending(row)
    is_duplicate = np.unpackbits(*unpack_arrays(row, later=np.uint8)).view(bool)
    is_duplicate[positions] = _lookup_by_slot(ranks, slots, NO_DOC) != NO_DOC
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )

    is_full_duplicate = block.doc_id > block.first_doc[block.stretch]
    bounds = np.searchsorted(starts, block.offsets)
    counts = np.where(is_full_duplicate, 0, np.diff(bounds)[block.stretch])
    run_indices = ranges(bounds[block.stretch], counts)
    shifts = np.repeat(block.start - block.offsets[block.stretch], counts)
    ends = block.start + block.lengths[block.stretch]
    repeats = {
        "doc_id": np.append(
            block.doc_id[is_full_duplicate], np.repeat(block.doc_id, counts)
        ),
        "start": np.append(
            block.start[is_full_duplicate], starts[run_indices] + shifts
        ),
        "end": np.append(
            ends[is_full_duplicate], stops[run_indices] + shifts + sieve.min_bytes - 1
        ),
    }
    return pa.Table.from_batches(
        [pack_by_key(sieve.shard_of(repeats["doc_id"]), **repeats)]
    )


def _remove_ranges(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    docs = docs.sort_by("doc_id")
    data, offsets = get_byte_buffers(docs["text"])
    repeated_ranges = unpack_arrays(
        repeats, doc_id=np.int64, start=np.int64, end=np.int64
    )
    doc_ids, starts, ends = merge_ranges(*repeated_ranges)
    row_indices = np.searchsorted(docs["doc_id"].to_numpy(), doc_ids)
    spans_per_doc = np.bincount(row_indices, minlength=len(docs))

    boundaries = (offsets[row_indices] + np.stack([starts, ends])).ravel("F")
    retained_bytes, _ = get_byte_buffers(
        to_binary_column(data, np.concatenate([[0], boundaries, [len(data)]]))[::2]
    )
    cumulative_removed = lengths_to_offsets(ends - starts)[
        lengths_to_offsets(spans_per_doc)
    ]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_column(spans, spans_per_doc),
            "kept": to_binary_column(retained_bytes, offsets - cumulative_removed),
        }
    )
