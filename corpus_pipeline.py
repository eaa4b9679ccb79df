"""Five-stage pipeline that turns raw documents into training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory and read back, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns. See the operators' docstrings for how
they handle nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.llm.corpus import CheckpointStore, read_table, write_order_key
from changeloom.llm.curriculum import sort_in_training_order
from changeloom.llm.exact_dedup import drop_exact_duplicates
from changeloom.llm.near_dedup import JaccardJoin
from changeloom.llm.queries import (
    train_quality_model,
    plan_source_curriculum,
    build_word_packer,
)
from changeloom.session import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    return train_quality_model(docs, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of near-duplicates."""
    return JaccardJoin(words=5, threshold=0.8).keep_one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort in training order."""
    return sort_in_training_order(docs, plan_source_curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including upsampled duplicates, preserving their order."""
    return build_word_packer().pack(docs, order=write_order_key(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks with their IDs."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with CheckpointStore(spark) as checkpoints:
        for _, stage in upstream_stages:
            with scratch_scope(spark):
                docs = checkpoints.store("documents", stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
