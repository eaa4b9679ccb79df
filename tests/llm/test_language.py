"""Tests for language identification using held-out accuracy and exact kernel ridge regression."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from changeloom.llm import queries
from changeloom.llm.language import LanguageModel
from tests.llm.samples import documents, prose, read_table_rows

SYLLABLES_BY_LANGUAGE = {
    "aa": ["ba", "do", "ki", "é"],
    "bb": ["sch", "ün", "do", "tz"],
    "cc": ["语", "言", "文"],
}
TRAINING_ROWS = [
    (n, prose(n, 3 + n, syllables), lang)
    for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    for n in range(8)
]


def kernel(left_texts, right_texts):
    def get_byte_ngrams(text):
        data = text.lower().encode()
        return {data[n : n + size] for size in range(1, 5) for n in range(len(data))}

    left_ngrams = [*map(get_byte_ngrams, left_texts)]
    right_ngrams = [*map(get_byte_ngrams, right_texts)]
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        TRAINING_ROWS[0],
        (None, "dodo", None),
        (90, None, "aa"),
        (91, "123", "digits"),
    ]
    return LanguageModel.fit(
        documents(spark, TRAINING_ROWS + edge_case_rows, "lang"), ridge=0.1
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    texts = [text for _, text, _ in TRAINING_ROWS]
    unseen_texts = ["Badoki É!", "schtz 语", "x"]
    targets = np.array(
        [
            [lang == name for name in SYLLABLES_BY_LANGUAGE]
            for _, _, lang in TRAINING_ROWS
        ]
    )
    coefficients = np.linalg.solve(
        kernel(texts, texts) + 0.1 * np.eye(len(texts)), targets
    )
    assert model.languages == tuple(SYLLABLES_BY_LANGUAGE)
    expected = kernel(unseen_texts, texts) @ coefficients
    assert model.responses(pa.array(unseen_texts)) == pytest.approx(expected, abs=1e-4)


def test_predict_handles_edge_cases(spark, model):
    digit_prefixed_text = "1 " * 400_000 + prose(50, 30, SYLLABLES_BY_LANGUAGE["bb"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ½"),
        (4, digit_prefixed_text),
        (5, "言语"),
        (5, "言语"),
        (None, "BAKI"),
    ]
    predictions = model.predict(documents(spark, rows)).collect()
    assert sorted((row.doc_id or 0, row.lang_pred) for row in predictions) == [
        *enumerate(["aa", "und", "und", "und", "bb", "cc"]),
        (5, "cc"),
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )
    assert model.predict(documents(spark, [])).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = LanguageModel.fit(documents(spark, [], "lang"))
    assert untrained_model.predict(documents(spark, [(1, "text")])).first() == (
        1,
        "und",
        0.0,
    )


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    predictions = queries.document_languages(spark, corpus_dir).collect()
    labels = dict(read_table_rows(corpus_dir, "documents", "doc_id", "lang"))
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
