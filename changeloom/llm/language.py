"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct n-grams (one to four bytes of lower-cased
UTF-8) shared by two texts, normalised so that a text has similarity 1 to itself. A small sample of
training texts serves as Nystroem landmarks, and one kernel ridge regression per language is fitted
in their span. The normal equations are aggregated on the executors; only the totals are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.arrays import (
    get_byte_buffers,
    changes,
    distinct,
    to_list_column,
    sliding_byte_view,
    slice_text_batches,
)
from changeloom.llm.corpus import (
    CheckpointStore,
    bounded_sample,
    repartition_small_input,
    text_or_empty,
    select_texts,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
# Maximum number of cells in one dense text-by-n-gram matrix.
MAX_MATRIX_CELLS = 2**22
# This byte never occurs in UTF-8, so it can safely pad n-grams shorter than four bytes.
PADDING_BYTE = 0xFF


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit code of each distinct n-gram in each text."""
    data, offsets = get_byte_buffers(pc.utf8_lower(texts))
    data = np.insert(data, offsets[1:], PADDING_BYTE)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.int64) << 32, np.diff(offsets) + 1
    )
    keys = distinct(row_prefixes | sliding_byte_view(data, ">u4"))
    keys_by_length = []
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        # Shorter n-grams are prefixes of longer ones, so they are already sorted.
        keys = keys | (1 << 8 * (MAX_NGRAM_LENGTH - length)) - 1
        keys = keys[changes(keys)]
        is_complete = np.ones(len(keys), bool)
        ngram_bytes = keys.astype(">u4").view(np.uint8)
        for position in range(length):
            is_complete &= ngram_bytes[position::MAX_NGRAM_LENGTH] != PADDING_BYTE
        keys_by_length.append(keys[is_complete])
    keys = np.concatenate(keys_by_length)
    return keys >> 32, keys.astype(np.uint32)


@dataclass(frozen=True, eq=False)
class NgramPresenceMatrix:
    """Sparse binary matrix, in coordinate format, of the vocabulary n-grams in each text."""

    rows: np.ndarray
    columns: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        ngrams: np.ndarray,
        num_texts: int,
        vocabulary: np.ndarray,
    ) -> NgramPresenceMatrix:
        """Build the matrix. Out-of-vocabulary n-grams are dropped but still count in the norm."""
        indices = (
            pc.index_in(pa.array(ngrams), pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        scale = np.maximum(np.bincount(rows, minlength=num_texts), 1) ** -0.5
        return cls(rows[indices >= 0], indices[indices >= 0], scale)

    def block(self, start: int, stop: int) -> np.ndarray:
        """Return columns `start:stop` as a dense binary matrix."""
        matrix = np.zeros((len(self.scale), stop - start), np.float32)
        in_block = (self.columns >= start) & (self.columns < stop)
        matrix[self.rows[in_block], self.columns[in_block] - start] = 1
        return matrix

    def kernel(self, other: NgramPresenceMatrix, vocab_size: int) -> np.ndarray:
        """Return the pairwise similarities between these texts and those in `other`."""
        shared_counts = np.zeros((len(self.scale), len(other.scale)))
        for bounds in _column_blocks(vocab_size, max(shared_counts.shape)):
            shared_counts += self.block(*bounds) @ other.block(*bounds).T
        return shared_counts * np.outer(self.scale, other.scale)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """One-versus-rest kernel ridge regression.

    Scores are text presence x landmark presence x coefficients. `weights` is the product of the
    last two, with a row per n-gram in `vocabulary` and a column per language.
    """

    languages: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_rows: int = 20_000,
        landmarks: int = 256,
        ridge: float = 1e-2,
    ) -> LanguageModel:
        """Train on `text` and `lang`, skipping rows with no language label or no letters.

        Samples at most `max_rows` distinct rows and at most `landmarks` landmarks from them, both
        balanced across languages. With no training rows, the model always predicts `und`.
        """
        is_valid = F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
        labelled = docs.select(text_or_empty(), "lang").filter(is_valid)
        with CheckpointStore(docs.sparkSession) as checkpoints:
            sample = checkpoints.store(
                "sample", bounded_sample(labelled, max_rows, ["lang"])
            )
            languages = tuple(sorted(sample.agg(F.collect_set("lang")).first()[0]))
            if not languages:
                return cls(
                    (UNDETERMINED,),
                    np.zeros(1, np.uint32),
                    np.zeros((1, 1), np.float32),
                )
            vocabulary, marks = _build_landmark_features(
                bounded_sample(sample, landmarks, ["lang"])
            )
            sums = _build_normal_equations(sample, languages, vocabulary, marks)

        num_landmarks = len(marks.scale)
        vocab_size = len(vocabulary)
        system = sums[:, :num_landmarks] + ridge * marks.kernel(marks, vocab_size)
        coefficients = (
            np.linalg.lstsq(system, sums[:, num_landmarks:])[0] * marks.scale[:, None]
        )
        weights = [
            np.bincount(marks.columns, c[marks.rows], vocab_size)
            for c in coefficients.T
        ]
        return cls(languages, vocabulary, np.column_stack(weights).astype(np.float32))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text.

        The score is the highest language score, clipped to 0..1; ties are broken alphabetically.
        Null texts and texts with no letters get `und` with score 0. Null and duplicate ids pass
        through, other columns are ignored, and empty input gives empty output.
        """
        schema = "doc_id long, lang_pred string, score double"
        return repartition_small_input(select_texts(docs)).mapInArrow(
            self._predict, schema
        )

    def responses(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language score matrix: near 1 for a text's language, else near 0."""
        features = NgramPresenceMatrix.of(
            *extract_ngrams(texts), len(texts), self.vocabulary
        )
        blocks = _column_blocks(len(self.vocabulary), len(texts))
        sums = sum(
            features.block(start, stop) @ self.weights[start:stop]
            for start, stop in blocks
        )
        return sums * features.scale[:, None]

    def _predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            scores = self.responses(batch["text"])
            has_letter = pc.match_substring_regex(batch["text"], LETTER_PATTERN)
            predictions = pa.array(self.languages).take(scores.argmax(axis=1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
                    "score": pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
                }
            )


def _column_blocks(num_columns: int, rows: int) -> list[tuple[int, int]]:
    step = max(MAX_MATRIX_CELLS // rows, 1)
    return [
        (start, min(start + step, num_columns)) for start in range(0, num_columns, step)
    ]


def _build_landmark_features(
    landmark_docs: DataFrame,
) -> tuple[np.ndarray, NgramPresenceMatrix]:
    """Return the n-gram vocabulary and presence matrix of the landmarks."""

    def extract_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in slice_text_batches(batches, rows=1):
            ngrams = extract_ngrams(row["text"])[1].view(np.int32)
            yield pa.record_batch(
                {"lot": row["lot"], "grams": to_list_column(ngrams, [len(ngrams)])}
            )

    keyed = landmark_docs.select(F.xxhash64("text").alias("lot"), "text")
    table = (
        keyed.mapInArrow(extract_batch_ngrams, "lot long, grams array<int>")
        .toArrow()
        .sort_by("lot")
    )
    ngram_lists = table["grams"].combine_chunks()
    rows = ngram_lists.value_parent_indices().to_numpy()
    ngrams = ngram_lists.flatten().to_numpy().view(np.uint32)
    vocabulary = distinct(ngrams)
    return vocabulary, NgramPresenceMatrix.of(
        rows, ngrams, len(ngram_lists), vocabulary
    )


def _build_normal_equations(
    sample: DataFrame,
    languages: tuple[str, ...],
    vocabulary: np.ndarray,
    marks: NgramPresenceMatrix,
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the sample-to-landmark kernel and Y the one-hot labels."""
    sum_partition = partial(
        _compute_partial_sums, languages=languages, vocabulary=vocabulary, marks=marks
    )
    partials = repartition_small_input(sample).mapInArrow(
        sum_partition, "cell long, value double"
    )
    totals = (
        partials.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(len(marks.scale), -1)


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
    languages: tuple[str, ...],
    vocabulary: np.ndarray,
    marks: NgramPresenceMatrix,
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(marks.scale), len(marks.scale) + len(languages)))
    for batch in slice_text_batches(batches):
        features = NgramPresenceMatrix.of(
            *extract_ngrams(batch["text"]), len(batch), vocabulary
        )
        kernel = features.kernel(marks, len(vocabulary))
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        sums += kernel.T @ np.hstack(
            [kernel, labels[:, None] == np.arange(len(languages))]
        )
    if sums.any():
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})
