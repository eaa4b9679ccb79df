"""Tests for the pipeline stages that turn raw documents into training sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import documents, replace_random_words, prose, read_table_rows

CLEAN_DOCS = [(n, prose(n, 150), ["web", "books", None][n % 3]) for n in range(90)]
LOW_QUALITY_DOCS = [
    (n, "$$$ ".join(prose(n, 80).split()), "web") for n in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1].capitalize(), "web"),
    (201, replace_random_words(CLEAN_DOCS[1][1], 1, 1), "web"),
]
EDGE_CASE_DOCS = [
    CLEAN_DOCS[2],
    (None, prose(300, 50), "web"),
    (301, prose(301, 20_000), "books"),
]
EMPTY_DOCS = [(400, None, None), (401, "", "web")]


def run_stages(spark, data_dir, rows):
    """Run each stage on the previous stage's Parquet output and return the rows by stage name."""
    labels = [(n, int(n < 100)) for n, _, _ in rows if n is not None and n < 125]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    docs = documents(spark, rows, "source")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, str(data_dir))
        assert name == "pack" or result_df.columns == docs.columns
        result_df.write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results[name] = docs.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    results = run_stages(
        spark,
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS + EMPTY_DOCS,
    )
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in results.items()}
    non_empty_ids = {
        name: id_counts - Counter([400, 401]) for name, id_counts in ids.items()
    }
    assert non_empty_ids["quality"] == Counter([*range(90), 2, None, 200, 201, 301])
    assert non_empty_ids["exact_dedup"] == Counter([*range(1, 90), 200, 201, 301])
    assert non_empty_ids["near_dedup"] == Counter([*range(1, 90), 200, 301])
    assert (
        set(ids["mix"]) < set(non_empty_ids["near_dedup"])
        and max(ids["mix"].values()) > 1
    )
    assert (
        Counter(row.doc_id for row in results["pack"] if row.start == 0) == ids["mix"]
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert not any(run_stages(spark, tmp_path, []).values())


def test_end_to_end_run_packs_only_high_quality_documents(spark, sample_dir):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    packed_labels = [quality for doc_id, quality in labels if doc_id in packed_ids]
    assert len(packed_labels) > 30 and sum(packed_labels) == pytest.approx(
        len(packed_labels), abs=1
    )
