"""Encode full texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from changeloom.llm.arrays import (
    Words,
    to_binary_column,
    factorize,
    is_first_occurrence,
    lengths_to_offsets,
    ranges,
)

# Per-worker cache limits for words and token ids, about 100 MB in total.
CACHED_WORDS = 2**22
CACHED_IDS = 2**23
WORDS_PER_CALL = 512
# A tokenizer ignores whitespace if encoding this string whole and word by word gives the same ids.
SPACING_PROBE = " It's  a\ttest,\n\n12 \u0301café\r\n's 语 言\x0b\x0c! "


def load_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file's contents, which are sent to the executors with each job.

    `folder` defaults to the TOKENIZER_DIR environment variable.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder, whose cache is reused across tasks."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Produces the same ids as `Tokenizer.encode` without added special tokens.

    If the tokenizer ignores whitespace, a word always maps to the same ids. These are cached in a
    fixed-size table keyed by the word's 64-bit hash, and only cache misses are encoded.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._hashes = np.zeros(CACHED_WORDS, np.uint64)
        self._places = np.zeros((CACHED_WORDS, 2), np.int32)
        self._ids = np.empty(0, np.uint32)
        text_encoding = self._whole([SPACING_PROBE])
        word_encoding = self._each_word(SPACING_PROBE.split())
        self.by_words = np.array_equal(text_encoding[0], word_encoding[0])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_words:
            return self._whole(column.to_pylist())
        words = Words.of(column)
        starts, counts = self._look_up(words).T
        tokens_per_text = np.diff(
            lengths_to_offsets(counts)[lengths_to_offsets(words.per_text)]
        )
        return self._ids[ranges(starts, counts)], tokens_per_text

    def _look_up(self, words: Words) -> np.ndarray:
        """Return each word's (offset, count) in the token id cache, encoding any cache misses."""
        if len(self._ids) > CACHED_IDS:
            self._hashes[:], self._ids = 0, self._ids[:0]
        hashes = words.hashes()
        slots = (hashes % np.uint64(CACHED_WORDS)).astype(np.intp)
        spans = self._places.take(slots, 0)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        if len(misses):
            codes = factorize(hashes[misses])
            unique_misses = misses[is_first_occurrence(codes)]
            lengths = words.ends[unique_misses] - words.starts[unique_misses]
            word_bytes = words.data[ranges(words.starts[unique_misses], lengths)]
            new_words = to_binary_column(word_bytes, lengths_to_offsets(lengths)).cast(
                pa.string()
            )
            ids, counts = self._each_word(
                new_words.to_numpy(zero_copy_only=False).tolist()
            )
            new_spans = np.column_stack(
                [len(self._ids) + lengths_to_offsets(counts)[:-1], counts]
            )
            self._ids, spans[misses] = (
                np.concatenate([self._ids, ids]),
                new_spans[codes],
            )
            self._hashes[slots[unique_misses]] = hashes[unique_misses]
            is_cached = self._hashes[slots[unique_misses]] == hashes[unique_misses]
            self._places[slots[unique_misses][is_cached]] = new_spans[is_cached]
        return spans

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _each_word(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(counts)
