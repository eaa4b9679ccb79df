"""Queries that run each corpus operator on a full table in `data_dir` with production parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm import curriculum, spans
from changeloom.llm.corpus import read_table, text_or_empty
from changeloom.llm.exact_dedup import find_exact_duplicates, lowercase_ascii
from changeloom.llm.language import LanguageModel
from changeloom.llm.near_dedup import JaccardJoin
from changeloom.llm.packing import SequencePacker
from changeloom.llm.pii import PiiModel
from changeloom.llm.pii_labelers import BASE_KINDS
from changeloom.llm.pivot_search import PivotIndex, quantize_embeddings
from changeloom.llm.quality import QualityModel
from changeloom.llm.secret_scan import BASE_RULES, BlobScanCache
from changeloom.llm.suffix_dedup import remove_repeats
from changeloom.llm.tokens import load_tokenizer_definition
from changeloom.session import new_scratch_path

# Source weights at the start, middle and end of training, averaging 5, 2 and 1. High-weight
# sources dominate early, and low-weight sources get a larger share towards the end.
SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityModel.fit(docs, labels.filter(~_is_held_out(5, 0)))


def plan_source_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a data mixture the size of the corpus, with at most three epochs per source."""
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    return curriculum.plan_curriculum(docs, schedules, share=1.0, max_epochs=3)


def build_word_packer() -> SequencePacker:
    """Build a packer for the word-level tokenizer with sequence lengths 256, 1,024 and 4,096."""
    return SequencePacker(
        load_tokenizer_definition("word_bpe_49k.json"),
        end_id=2,
        tiers=(256, 1024, 4096),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_model(docs, data_dir).score(docs)
    return scored.select("doc_id", _is_held_out(5, 0), "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of near duplicates."""
    return JaccardJoin(words=5, threshold=0.8).classes(
        read_table(spark, data_dir, "documents")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the retained document and the text hash."""
    digest = F.sha2(lowercase_ascii(text_or_empty()), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), carry=[digest]
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        PiiModel.fit(docs).find(docs), [kind.name for kind in BASE_KINDS]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words are sampled from each document and when they appear in training."""
    return plan_source_curriculum(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets from a cold-cache scan, with base-rule counts and a digest."""
    cache = BlobScanCache(spark, new_scratch_path(spark, "ledger"))
    result = cache.scan(read_table(spark, data_dir, "documents"))
    return _build_span_report(result.findings, [rule.kind for rule in BASE_RULES])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = build_word_packer().pack(read_table(spark, data_dir, "documents"))
    position_cols = ["sequence_id", "offset", "tier", "step_id"]
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbours of each vector whose id is divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def _is_held_out(num_folds: int, fold: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    all_spans = F.col("spans")
    return findings.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(all_spans, [k])).cast("long").alias(f"n_{k}")
            for k in base_kinds
        ),
        F.sha2(spans.listing(spans.filter_by_kind(all_spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        spans.listing(all_spans).alias("spans"),
    )
