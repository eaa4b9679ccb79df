"""Round-trip tests for sequence packing against the token IDs produced by the tokenizer."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeloom.llm import queries, tokens
from changeloom.llm.packing import SequencePacker, assemble_sequences
from tests.llm.samples import documents, prose, read_table_rows

PACKER = queries.build_word_packer()
TOKENIZER = Tokenizer.from_str(PACKER.tokenizer)
FRAGMENTS = [*" \n\t\x0b\x1c\xa0 aZ9.'ΣİéÉ语😀\u0301", "'s", "n't", "<|endoftext|>"]


def encode_text(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def grouped(rows, group_col, sort_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_col]):
        groups[row[group_col]].append(row)
    return groups


def assert_contiguous(chunks, offset_col):
    assert [row[offset_col] for row in chunks] == [
        0,
        *np.cumsum([row.length for row in chunks]),
    ][:-1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_small_cache(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 16)
    monkeypatch.setattr(tokens, "CACHED_IDS", 200)
    tokenizer = Tokenizer.from_str(tokens.load_tokenizer_definition(name))
    encoder = tokens.Encoder(tokenizer)
    assert encoder.by_words == name.startswith("word")

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder.encode(pa.array(texts))
        assert (token_ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )

    assert_matches_tokenizer()


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 150), max_size=60))
def test_windows_contain_each_token_once_and_at_most_one_needs_padding(lengths):
    windows = SequencePacker("", 0, tiers=(4, 16, 64)).windows(lengths)
    packed_tokens = [
        (p.item, p.start + n)
        for w in windows
        for p in w.pieces
        for n in range(p.length)
    ]
    assert sorted(packed_tokens) == [
        (item, n) for item, length in enumerate(lengths) for n in range(length)
    ]
    assert all(
        sum(p.length for p in w.pieces) == w.tier - w.gap <= w.tier for w in windows
    )
    assert sum(window.gap > 0 for window in windows) <= 1


def test_long_windows_are_filled_from_shorter_tiers_and_batched_by_cost():
    packer = SequencePacker("", 0, tiers=(4, 16), step_tokens=32)
    steps = packer.steps(packer.windows([16, 13, 8, 8, 6, 5, 5, 3, 2, 2]))
    lengths = sorted(
        [[chunk.length for chunk in w.pieces] for w in step] for step in steps
    )
    assert lengths == [[[2, 2]], [[6, 5, 5], [8, 8]], [[13, 3], [16]]]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3, 30_000)),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(n, prose(n, n % 90)) for n in range(10, 200)]
    packed_df = PACKER.pack(documents(spark, rows))
    chunks, restored = packed_df.collect(), []
    for group in grouped(chunks, "copy_id", "start").values():
        assert_contiguous(group, "start")
        restored.append(
            (group[0].doc_id, *np.frombuffer(b"".join(row.ids for row in group), "<u4"))
        )
    assert Counter(restored) == Counter(
        (doc_id, *encode_text(text)) for doc_id, text in rows
    )

    chunks_by_sequence = grouped(chunks, "sequence_id", "offset")
    assert {
        row.sequence_id: (row.ids, row.offsets)
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (b"".join(row.ids for row in group), [row.offset for row in group])
        for sequence_id, group in chunks_by_sequence.items()
    }


def test_sequences_follow_custom_order_across_pools(spark):
    docs = documents(spark, [(n, "word") for n in range(3 * 1024)])
    chunks = replace(PACKER, pool_tokens=1).pack(docs, order=-F.col("doc_id")).collect()
    pool_ids = [
        row.doc_id // 1024 for row in sorted(chunks, key=lambda row: row.sequence_id)
    ]
    assert pool_ids == sorted(pool_ids, reverse=True)


def test_empty_input_returns_no_chunks(spark):
    assert PACKER.pack(documents(spark, [])).isEmpty()


def test_query_packs_all_tokens_with_bounded_padding(spark, corpus_dir):
    chunks = queries.packed_pieces(spark, corpus_dir).collect()
    chunks_by_doc = grouped(chunks, "doc_id", "start")
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        token_ids, group = np.array(encode_text(text), "<u4"), chunks_by_doc[doc_id]
        assert_contiguous(group, "start")
        assert (
            {row.doc_tokens for row in group}
            == {sum(row.length for row in group)}
            == {len(token_ids)}
        )
        assert all(
            row.ids_crc32 == zlib.crc32(token_ids[row.start :][: row.length])
            for row in group
        )

    sequence_lengths = []
    for group in grouped(chunks, "sequence_id", "offset").values():
        assert_contiguous(group, "offset")
        sequence_lengths.append(sum(row.length for row in group))
    assert max(sequence_lengths) == 4096 and set(PACKER.tiers) <= set(sequence_lengths)
    assert (
        sum(length not in PACKER.tiers for length in sequence_lengths)
        <= spark.sparkContext.defaultParallelism
    )
