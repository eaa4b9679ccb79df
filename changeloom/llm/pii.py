"""PII detection with weak supervision: noisy labeling functions replace manual labels.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
vote patterns, and expectation-maximisation estimates each labeler's accuracy from those counts.
The resulting probabilities are the soft labels for a logistic span classifier, which also uses
each span's shape and neighbouring words and makes the final prediction.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.arrays import sigmoid, slice_text_batches
from changeloom.llm.corpus import (
    CheckpointStore,
    bounded_sample,
    repartition_small_input,
    select_texts,
)
from changeloom.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from changeloom.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    redact_spans,
    find_trigger_matches,
)

TRIGGERS = [kind.trigger for kind in KINDS]
NUM_FEATURES = 2**16
SCAN_BYTES = 4 * 2**20
# Prior on each labeler's accuracy, as pseudo-counts: 17 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 17, 20
# Clip accuracy so that every labeler is better than chance but not perfect. Clip prevalence so
# that clear positive votes can always label a span as PII, while a span with no votes never passes.
RELIABILITY_RANGE = (0.6, 0.99)
PREVALENCE_RANGE = (0.25, 0.4)
EM_ITERATIONS = 100
DESCENT_STEPS = 300
L2_PENALTY = 0.01

CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.int32(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)
# Prefix for base-kind values that fail validation but are accepted by the classifier, such as a
# mistyped card number after the word "card". Well-formed values use the unprefixed kind name.
LOW_CONFIDENCE_PREFIX = "likely_"


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Estimated accuracy of each labeler and PII prevalence among each kind's candidates."""

    reliability: np.ndarray
    prevalence: np.ndarray

    @classmethod
    def fit(
        cls, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit by expectation-maximisation over the distinct vote patterns and their counts."""
        model = cls(
            np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES),
            np.full(len(KINDS), PREVALENCE_RANGE[1]),
        )
        vote_counts = counts @ (votes != 0)
        candidate_counts = np.bincount(kinds, counts, len(KINDS))
        for _ in range(EM_ITERATIONS):
            expected_pii = counts * model.probability(kinds, votes)
            expected_correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (
                votes < 0
            )
            prevalence = (np.bincount(kinds, expected_pii, len(KINDS)) + 1) / (
                candidate_counts + 2
            )
            model = cls(
                np.clip(
                    (expected_correct + PRIOR_RIGHT) / (vote_counts + PRIOR_VOTES),
                    *RELIABILITY_RANGE,
                ),
                np.clip(prevalence, *PREVALENCE_RANGE),
            )
        return model

    def probability(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return sigmoid(
            _logit(self.prevalence)[kinds] + votes @ _logit(self.reliability)
        )


@dataclass(frozen=True, eq=False)
class PiiModel:
    """A span classifier over hashed features, and the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, *, max_spans: int = 20_000) -> PiiModel:
        """Train on the unlabelled `text` of all documents.

        Labeler accuracies are estimated from all candidates; at most kinds x 3^labelers vote
        patterns are collected to the driver. The classifier is fitted on at most `max_spans`
        candidates, sampled evenly across those patterns. If there are no candidates, the model
        detects only well-formed values of the base kinds.
        """
        schema = "kind int, votes array<int>, features array<int>"
        with CheckpointStore(docs.sparkSession) as checkpoints:
            votes_df = checkpoints.store(
                "votes",
                repartition_small_input(select_texts(docs)).mapInArrow(
                    _label_candidates, schema
                ),
            )
            patterns = votes_df.groupBy("kind", "votes").count().toArrow()
            sample = bounded_sample(votes_df, max_spans, ["kind", "votes"]).toArrow()
        label_model = LabelModel.fit(
            *_extract_kinds_and_votes(patterns), patterns["count"].to_numpy()
        )
        soft_labels = label_model.probability(*_extract_kinds_and_votes(sample))
        return cls(
            label_model, _fit_logistic(sample["features"].combine_chunks(), soft_labels)
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans` for every row, with spans in KINDS order, then by start.

        Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers
        are always reported, and may overlap each other. The classifier adds non-overlapping spans
        in descending score order, breaking ties by earliest start. Texts are not truncated; null
        and empty texts have no spans. Null and duplicate ids pass through, other columns are
        ignored, and empty input produces empty output.
        """

        def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.drop_columns("text") for batch in self._mark(batches))

        return repartition_small_input(select_texts(docs)).mapInArrow(
            detect_spans, f"doc_id long, spans {SPANS_TYPE}"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return the output of `find` plus `text`, with each span replaced by `[kind]`."""
        schema = f"doc_id long, text string, spans {SPANS_TYPE}"
        annotated_df = repartition_small_input(select_texts(docs)).mapInArrow(
            self._mark, schema
        )
        return annotated_df.withColumn(
            "text", redact_spans(F.col("text"), F.col("spans"))
        )

    def _mark(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SCAN_BYTES):
            spans = [[] for _ in range(len(batch))]
            for row_idx, text, kind_ids in find_trigger_matches(
                batch["text"], TRIGGERS
            ):
                spans[row_idx] = self._choose(_candidates(text, kind_ids), len(text))
            yield batch.append_column("spans", pa.array(spans, ARROW_SPANS_TYPE))

    def _choose(
        self, candidates: Iterator[tuple[int, Candidate]], text_length: int
    ) -> list[tuple]:
        selected = []
        predicted = []
        covered = np.zeros(text_length, bool)
        for kind_id, candidate in candidates:
            kind, start, end, value, *_ = candidate
            is_base = kind_id < len(BASE_KINDS)
            if is_base and kind.well_formed(value):
                selected.append((kind_id, start, end, kind.name))
                covered[start:end] = True
            elif (
                margin := self.weights[
                    _hash_features(candidate, _apply_labelers(candidate))
                ].sum()
            ) > 0:
                name = LOW_CONFIDENCE_PREFIX + kind.name if is_base else kind.name
                predicted.append(
                    (-margin, start, end, kind_id + is_base * len(KINDS), name)
                )
        for _, start, end, kind_id, name in sorted(predicted):
            if not covered[start:end].any():
                selected.append((kind_id, start, end, name))
                covered[start:end] = True
        return [(name, start, end) for _, start, end, name in sorted(selected)]


def _candidates(text: str, kind_ids: np.ndarray) -> Iterator[tuple[int, Candidate]]:
    """Yield a (kind id, candidate) pair for each candidate of the given kinds in `text`."""
    return (
        (kind_id, candidate)
        for kind_id in kind_ids.tolist()
        for candidate in find_candidates(text, KINDS[kind_id])
    )


def _apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS]


def _hash_features(candidate: Candidate, votes: Sequence[int]) -> list[int]:
    shape = re.sub(
        "[0-9]", "9", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", candidate.value))
    )
    vote_features = [
        f"vote {labeler_idx} {vote}" for labeler_idx, vote in enumerate(votes) if vote
    ]
    span_features = [
        "",
        f"shape {shape}",
        f"before {candidate.before[-1:]}",
        f"after {candidate.after[:1]}",
    ]
    feature_names = vote_features + [
        f"{candidate.kind.name} {name}" for name in vote_features + span_features
    ]
    return [zlib.crc32(name.encode()) % NUM_FEATURES for name in feature_names]


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SCAN_BYTES):
        rows = []
        for _, text, kind_ids in find_trigger_matches(batch["text"], TRIGGERS):
            for kind_id, candidate in _candidates(text, kind_ids):
                rows.append(
                    (
                        kind_id,
                        votes := _apply_labelers(candidate),
                        _hash_features(candidate, votes),
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, CANDIDATE_TYPE))


def _extract_kinds_and_votes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = rows["votes"].combine_chunks().flatten().to_numpy()
    return rows["kind"].to_numpy(), votes.reshape(len(rows), len(LABELERS))


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _fit_logistic(examples: pa.ListArray, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression with AdaGrad, minimising cross-entropy against soft targets."""
    features = examples.flatten().to_numpy()
    row_indices = examples.value_parent_indices().to_numpy()
    weights = np.zeros(NUM_FEATURES)
    squared_grad_sum = np.ones(NUM_FEATURES)
    for _ in range(DESCENT_STEPS):
        errors = (
            sigmoid(np.bincount(row_indices, weights[features], len(targets))) - targets
        )
        gradient = (
            np.bincount(features, errors[row_indices], NUM_FEATURES)
            + L2_PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights
