"""A text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shape features generalise
to words and languages absent from the training data. Spark counts each n-gram's document
frequency in good and bad texts. The binary features, scaled by their log-count ratios, feed a
linear SVM fitted by dual coordinate descent (Hsieh et al., 2008). Platt scaling, fitted on
labelled rows held out from both steps, converts margins to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    changes,
    factorize,
    distinct,
    is_first_occurrence,
    to_list_column,
    mix,
    sigmoid,
    slice_text_batches,
)
from changeloom.llm.corpus import (
    CheckpointStore,
    bounded_sample,
    repartition_small_input,
    text_or_empty,
    select_texts,
)
from changeloom.llm.locations import join_by_doc_id

THRESHOLD = 0.3
# Words and shapes each get 2^HASH_BITS features.
HASH_BITS = 17
NUM_FEATURES = 2 << HASH_BITS
WORD_GRAMS, SHAPE_GRAMS = 2, 3
REPEAT_NGRAM_WORDS = 4
SMOOTHING = 4.0
CALIBRATION_FOLDS = 5
MAX_EPOCHS = 30
TOLERANCE = 0.05


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table mapping letters and digits to their class, and punctuation to itself."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09"):
        classes[first : last + 1] = first
    classes[128:] = ord("a")
    return classes


BYTE_CLASSES = _build_byte_classes()


def extract_ngram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of each text's distinct n-grams, sorted by row.

    Supports at most 2^14 texts per call.
    """
    words = Words.of(column)
    rows = words.rows().astype(np.uint32)
    hashes = words.hashes()
    keys = []
    feature_groups = (
        (hashes, WORD_GRAMS),
        (_word_shape_features(words, rows, hashes), SHAPE_GRAMS),
    )
    for group_id, (tokens, max_n) in enumerate(feature_groups):
        ngrams = tokens * GOLDEN_GAMMA
        prefix = (rows << 1 | group_id) << HASH_BITS
        for offset in range(max_n):
            ngrams = (
                (ngrams[:-1] + tokens[offset:]) * GOLDEN_GAMMA if offset else ngrams
            )
            key = prefix[offset:] | (ngrams >> np.uint64(64 - HASH_BITS)).astype(
                np.uint32
            )
            keys.append(key[rows[offset:] == rows[: len(ngrams)]])
    keys = distinct(np.concatenate(keys))
    return (keys >> HASH_BITS + 1).astype(np.int32), (keys & NUM_FEATURES - 1).astype(
        np.int32
    )


def _word_shape_features(
    words: Words, rows: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return a shape hash for each word.

    The shape encodes the classes of the word's first byte and last two bytes, and whether it ends
    a line, repeats the previous word or completes a repeated n-gram.
    """
    data, starts, ends, _ = words
    ngram_hashes = mix(hashes + rows)
    for lag in range(1, REPEAT_NGRAM_WORDS):
        ngram_hashes[lag:] = ngram_hashes[lag:] * GOLDEN_GAMMA + hashes[:-lag] * (
            rows[lag:] == rows[:-lag]
        )
    ends_line = (data[ends % max(len(data), 1)] == ord("\n")) | changes(rows[::-1])[
        ::-1
    ]
    shapes = np.zeros(len(starts), np.uint64)
    for positions in (starts, np.maximum(ends - 2, starts), ends - 1):
        shapes = shapes << np.uint64(8) | BYTE_CLASSES[data[positions]]
    for flag in (
        ends_line,
        ~changes(hashes, rows),
        ~is_first_occurrence(factorize(ngram_hashes)),
    ):
        shapes = shapes << np.uint64(1) | flag
    return mix(shapes)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """An NBSVM model: log-count ratios, SVM weights (bias last) and calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 3.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = 10_000,
        cost: float = 1.0,
    ) -> QualityModel:
        """Train on the documents that have a `quality` of 0 or 1 in `labels`.

        Feature counts use all labelled texts outside the calibration fold. The SVM and the
        calibration are each fitted on at most `max_rows` rows. Null ids and labels are ignored, and
        conflicting labels resolve to the higher value. Without labels every score is 0.5.
        """
        labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy(
            F.col("doc_id").cast("long").alias("doc_id")
        )
        targets_df = labels_by_doc.agg((F.max("quality") == 1).alias("good"))
        with CheckpointStore(docs.sparkSession) as checkpoints:
            joined_df = join_by_doc_id(
                select_texts(docs), targets_df, "inner", checkpoints.add
            )
            labelled_df = checkpoints.store(
                "labelled", joined_df.select("text", "good")
            )
            # Split by text hash so duplicates of a training text cannot leak into the holdout set.
            is_holdout = F.pmod(F.hash("text"), F.lit(CALIBRATION_FOLDS)) == 0
            train_df = labelled_df.filter(~is_holdout)
            ratios = _fit_log_count_ratios(train_df)
            model = cls(
                ratios, _fit_weights(bounded_sample(train_df, max_rows), ratios, cost)
            )
            holdout_df = bounded_sample(labelled_df.filter(is_holdout), max_rows)
            scored_holdout = holdout_df.mapInArrow(
                model._with_margins, "good boolean, margin double"
            ).toArrow()
        return model._calibrated(
            scored_holdout["margin"].to_numpy(), scored_holdout["good"].to_numpy()
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1) and `predicted` for each row, using only its full text.

        Null text is treated as empty and scored from the bias alone. Null and duplicate ids pass
        through, other columns are ignored, and empty input produces empty output.
        """
        scored_df = self._scored(select_texts(docs))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, preserving all columns."""
        scored_df = self._scored(
            docs.select(F.struct("*").alias("row"), text_or_empty())
        )
        return scored_df.filter(F.col("score") >= threshold).select("row.*")

    def margins(self, column: pa.Array) -> np.ndarray:
        rows, features = extract_ngram_features(column)
        values = self.ratios[features]
        dot_products = np.bincount(rows, values * self.weights[features], len(column))
        return (
            dot_products / _norm(np.bincount(rows, values**2, len(column)))
            + self.weights[-1]
        )

    def _scored(self, rows: DataFrame) -> DataFrame:
        schema = rows.drop("text").withColumn("margin", F.lit(0.0)).schema.toNullable()
        score = 1 / (1 + F.exp(-self.slope * F.col("margin") - self.intercept))
        margins_df = repartition_small_input(rows).mapInArrow(
            self._with_margins, schema
        )
        return margins_df.withColumn("score", score).drop("margin")

    def _with_margins(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            margins = pa.array(self.margins(batch["text"]))
            yield batch.drop_columns("text").append_column("margin", margins)

    def _calibrated(self, margins: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Fit Platt scaling, regularised towards the defaults to avoid overfitting small samples."""
        inputs = np.column_stack([margins, np.ones(len(margins))])
        prior = params = np.array([self.slope, self.intercept])
        # A fixed upper bound on the Hessian guarantees that every step reduces the loss.
        inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
        for _ in range(500):
            params = params - inv_hessian_bound @ (
                inputs.T @ (sigmoid(inputs @ params) - labels) + params - prior
            )
        return replace(self, slope=float(params[0]), intercept=float(params[1]))


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    labels: Sequence[bool],
    ratios: np.ndarray,
    cost: float,
) -> np.ndarray:
    """Return the weights (bias last) that minimise |w|^2 / 2 + cost * the sum of hinge losses.

    Each step solves for one example's dual variable in closed form and updates the weights to match.
    """
    weights = np.zeros(len(ratios) + 1)
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features = examples[i].astype(np.intp)
            sign = 1 if labels[i] else -1
            values = ratios[features]
            values /= _norm(values @ values)
            gradient = sign * (weights[features] @ values + weights[-1]) - 1
            dual = min(max(duals[i] - gradient / (values @ values + 1), 0.0), cost)
            if delta := sign * (dual - duals[i]):
                weights[features] += delta * values
                weights[-1] += delta
                duals[i], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < TOLERANCE:
            break
    return weights


def log_count_ratios(good_counts: np.ndarray, bad_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of 0.
    """
    totals = np.array([good_counts.sum(), bad_counts.sum()]) + 1
    smoothing_term = SMOOTHING / totals.sum()
    return np.log(
        (good_counts / totals[0] + smoothing_term)
        / (bad_counts / totals[1] + smoothing_term)
    )


def _norm(sum_of_squares: np.ndarray | float) -> np.ndarray:
    return np.sqrt(sum_of_squares + 1)


def _fit_log_count_ratios(train_df: DataFrame) -> np.ndarray:
    partial_counts_df = repartition_small_input(train_df).mapInArrow(
        _count_features, "feature long, good long, bad long"
    )
    counts_df = partial_counts_df.groupBy("feature").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    table = counts_df.toArrow()
    features = table["feature"].to_numpy()
    counts = (
        np.bincount(features, table[name].to_numpy(), NUM_FEATURES)
        for name in ("good", "bad")
    )
    return log_count_ratios(*counts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for batch in slice_text_batches(batches):
        rows, features = extract_ngram_features(batch["text"])
        is_good = batch["good"].to_numpy(zero_copy_only=False)
        counts += np.bincount(2 * features + is_good[rows], minlength=len(counts))
    bad_counts = counts[::2]
    good_counts = counts[1::2]
    observed = np.flatnonzero(good_counts + bad_counts)
    yield pa.record_batch(
        {
            "feature": observed,
            "good": good_counts[observed],
            "bad": bad_counts[observed],
        }
    )


def _fit_weights(sample_df: DataFrame, ratios: np.ndarray, cost: float) -> np.ndarray:
    """Extract the bounded sample's features in parallel, then fit the SVM in a single task."""
    keyed_df = sample_df.select(F.xxhash64("text", "good").alias("lot"), "good", "text")
    examples_df = keyed_df.mapInArrow(
        _with_features, "lot long, good boolean, features array<int>"
    )
    single_partition_df = examples_df.repartition(1).sortWithinPartitions("lot")
    weights_df = single_partition_df.mapInArrow(
        partial(_solve_svm, ratios=ratios, cost=cost), "weight double"
    )
    weights = weights_df.toArrow()["weight"].to_numpy()
    return weights if len(weights) else np.zeros(NUM_FEATURES + 1)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        rows, features = extract_ngram_features(batch["text"])
        feature_lists = to_list_column(
            features, np.bincount(rows, minlength=len(batch))
        )
        yield batch.drop_columns("text").append_column("features", feature_lists)


def _solve_svm(
    batches: Iterator[pa.RecordBatch], ratios: np.ndarray, cost: float
) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        examples += [features.values.to_numpy() for features in batch["features"]]
        labels += batch["good"].to_pylist()
    yield pa.record_batch(
        {"weight": dual_coordinate_descent(examples, labels, ratios, cost)}
    )
