"""Exact deduplication by progressive refinement, using only DataFrame functions.

Documents are grouped by length and then by prefix hash. Only the remaining duplicate candidates
are read again to be normalized and hashed in full. No text is shuffled, and partial aggregation
of every group handles skew, even when a single text accounts for a third of all rows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.corpus import CheckpointStore, deduplicate_by_id, text_or_empty
from changeloom.llm.locations import (
    LOCATION_COLUMNS,
    fetch_by_location,
    with_row_locations,
    join_by_doc_id,
)
from changeloom.operators.joins import children_of, lookup, union_all
from changeloom.session import materialize, create_literal_df

PREFIX_CHARS = 128


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def find_exact_duplicates(
    docs: DataFrame, *, prefix_chars: int = PREFIX_CHARS, carry: Sequence[Column] = ()
) -> DataFrame:
    """Group documents whose texts are equal after lowercasing A-Z.

    Returns `doc_id`, `keep_id` (the group's largest id), `group_size` and `kept` per document,
    followed by the `carry` expressions evaluated on its input row. Null text is treated as empty.
    Null ids are dropped and repeated ids are deduplicated (see `deduplicate_by_id`). Texts of any
    length are compared in full, other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    keyed = deduplicate_by_id(docs).select(
        "doc_id",
        text,
        F.octet_length(text).alias("length"),
        F.xxhash64(lowercase_ascii(F.substring(text, 1, prefix_chars))).alias("prefix"),
        F.struct(F.lit(True).alias("_"), *carry).alias("carried"),
    )
    with CheckpointStore(docs.sparkSession) as checkpoints:
        contents = with_row_locations(keyed, checkpoints)
        keys = materialize(contents.drop("text"))
        hashed = _hash_candidates(contents, keys, checkpoints)

    groups = hashed.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return keys.join(lookup(hashed, groups, "digest"), "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in docs.select(*carry).columns),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the full row with the largest id in each group."""
    return join_by_doc_id(
        deduplicate_by_id(docs), find_exact_duplicates(docs).filter("kept")
    )


def _hash_candidates(
    contents: DataFrame, keys: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Return `doc_id` and full-text `digest` for documents that share a length and prefix hash."""
    same_length = children_of(keys, _shared(keys, "length"), "length")
    join_keys = ("length", "prefix")
    candidates = lookup(
        keys, _shared(same_length, *join_keys), *join_keys, how="left_semi"
    )
    digest = F.unhex(F.sha2(lowercase_ascii(F.col("text")), 256)).alias("digest")
    batches = fetch_by_location(
        contents, candidates.select(*LOCATION_COLUMNS), checkpoints
    )
    hashed = [materialize(batch.select("doc_id", digest)) for batch in batches]
    return union_all(
        hashed
        or [create_literal_df(keys.sparkSession, [], "doc_id long, digest binary")]
    )


def _shared(rows: DataFrame, *key_cols: str) -> DataFrame:
    return rows.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
