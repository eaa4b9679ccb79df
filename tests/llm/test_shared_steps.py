"""Tests for the shared helpers used by the corpus operators."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeloom.llm.arrays import Words, unpack_arrays, pack_by_key, slice_text_batches
from changeloom.llm.components import connected_components
from changeloom.llm.corpus import (
    CheckpointStore,
    bounded_sample,
    flag_possible_matches,
    deduplicate_by_id,
)
from tests.llm.samples import documents, collect_sorted_tuples

TEXTS = st.lists(st.text(" \t\n\x00\xa0abé语", max_size=40), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.of(pa.array(["before", *texts], pa.string())[1:])
    expected = [word for text in texts for word in text.encode().split()]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.per_text.tolist() == [len(text.encode().split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_slices_preserve_rows_and_only_single_row_slices_exceed_byte_limit(texts):
    slices = list(
        slice_text_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], 20, 3
        )
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    for batch in slices:
        assert len(batch) == 1 or len("".join(batch["text"].to_pylist()).encode()) <= 20


def test_pack_and_unpack_round_trip_values_by_key():
    packed = pack_by_key(np.array([7, 3, 7]), value=np.array([10, 20, 30], np.int32))
    assert packed["key"].to_pylist() == [3, 7]
    assert unpack_arrays(packed.slice(1), value=np.int32)[0].tolist() == [10, 30]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert deduplicate_by_id(docs_df).columns == docs_df.columns
    assert collect_sorted_tuples(
        deduplicate_by_id(docs_df).select("doc_id", "text")
    ) == [(1, "b"), (2, None)]


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn("stratum", F.expr("if(id < 5, NULL, id < 500)"))
    sample = bounded_sample(df.union(df), 200, ["stratum"]).collect()
    strata = [row.stratum for row in sample]
    assert (
        len(sample) == 200 and strata.count(None) == 5 and 70 < strata.count(True) < 125
    )
    assert set(bounded_sample(df.repartition(5), 200, ["stratum"]).collect()) == set(
        sample
    )


def test_bitset_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = flag_possible_matches(
        spark.range(20_000), spark.range(0, 20_000, 10), "possible"
    )
    flagged_ids = {row.id for row in flagged_df.filter("possible").collect()}
    assert flagged_ids >= set(range(0, 20_000, 10)) and len(flagged_ids) < 2050


def test_connected_components_labels_chain_and_star_and_cleans_up_checkpoints(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50)),
        (7, 7),
        (99, 3),
    ]
    with CheckpointStore(spark) as checkpoints:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), checkpoints, "least"
        )
        expected = [(n, 0) for n in [*range(1, 50), 99]] + [
            (n, 100) for n in range(101, 140)
        ]
        assert collect_sorted_tuples(components_df) == expected
        checkpoint_dir = Path(urlparse(components_df.inputFiles()[0]).path).parents[1]
        assert len(list(checkpoint_dir.iterdir())) == 1
    assert not checkpoint_dir.exists()
