"""Tests for the quality classifier using held-out accuracy and the hinge-loss optimum."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from changeloom.llm import queries
from changeloom.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    extract_ngram_features,
    log_count_ratios,
)
from tests.llm.samples import documents, prose, read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    return "!! ".join(prose(seed, words).upper().split())


def test_held_out_recall_meets_per_class_thresholds(spark, corpus_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, corpus_dir).collect()
    }
    assert len(scores) == 1000
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_table_rows(corpus_dir, "labels", "doc_id", "quality")
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        held_out_rows = [
            scores[n]
            for n, quality in labels
            if quality == label and scores[n].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_scores_edge_cases_and_drops_only_low_quality_documents(spark):
    rows = [(n, (junk if n % 4 == 0 else prose)(n, 20 + n)) for n in range(120)]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 0),
        (1, 1),
        (2, None),
        (None, 0),
    ]
    training_df = documents(spark, [*rows, rows[0], (None, "no id"), (200, None)])
    model = QualityModel.fit(
        training_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows=80
    )

    high_quality_rows = [
        (1, prose(501, 80_000)),
        *[(2, prose(502, 40))] * 2,
        (None, prose(503, 9)),
    ]
    docs = documents(
        spark, [*high_quality_rows, (3, junk(504, 80_000)), (4, junk(505, 30))]
    )
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert sorted((row.doc_id or 0, row.score) for row in filtered_df.collect()) == [
        (doc_id, "extra") for doc_id in (0, 1, 2, 2)
    ]
    blank_scores = model.score(
        documents(spark, [(1, None), (2, ""), (3, " \n")])
    ).collect()
    assert (
        len(blank_scores) == 3
        and len({row.score for row in blank_scores}) == 1
        and 0 < blank_scores[0].score < 1
    )


def test_untrained_model_returns_neutral_score(spark):
    model = QualityModel.fit(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, [(1, "some text")])).first() == (1, 0.5, 1)
    assert model.score(documents(spark, [])).isEmpty()


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "one one two",
        "",
        "two",
        "two\nthree four five six three four five six",
        "six",
    ]
    row_indices, features = extract_ngram_features(pa.array(texts))
    for index, text in enumerate(texts):
        assert (
            features[row_indices == index].tolist()
            == extract_ngram_features(pa.array([text]))[1].tolist()
        )


def test_log_count_ratios_favour_class_with_higher_feature_frequency():
    ratios = log_count_ratios(np.array([900, 100, 0]), np.array([10, 90, 0]))
    assert ratios == pytest.approx([np.log(9), -np.log(9), 0], abs=0.05)


def test_dual_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.random((80, 10)) < 0.4
    ratios = rng.normal(size=10)
    labels = np.sign(features @ ratios + rng.normal(size=80))
    scaled_features = features * ratios / np.sqrt(1 + features @ ratios**2)[:, None]
    signed_inputs = labels[:, None] * np.column_stack([scaled_features, np.ones(80)])

    def objective(weights):
        return weights @ weights / 2 + np.maximum(1 - signed_inputs @ weights, 0).sum()

    reference_weights = np.zeros(11)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - signed_inputs[signed_inputs @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted_weights = dual_coordinate_descent(
        [np.flatnonzero(row) for row in features], labels > 0, ratios, 1.0
    )
    assert objective(fitted_weights) == pytest.approx(
        objective(reference_weights), rel=0.01
    )
