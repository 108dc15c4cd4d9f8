"""Vectorized word tokenization and n-gram fingerprinting for batches of texts."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tripmart.llm import ragged

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class NGrams(NamedTuple):
    """Word n-grams as parallel arrays: 64-bit fingerprint, text index and starting word position."""

    prints: np.ndarray
    texts: np.ndarray
    places: np.ndarray


class TokenizedTexts:
    """The words of all texts in one flat sequence; text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    A word is a maximal run of bytes not in the ASCII ``separators``. A null text has no words.
    ``lower`` lowercases A-Z only, so the result does not depend on the locale or Unicode version.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        self.data, self.byte_bounds = flatten_to_bytes(texts)
        if lower:
            self.data = self.data.lower()
        self._separators = separators

        is_word_byte = ~byte_mask(self.data, separators)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = self.data.translate(None, self._separators)
        return slice_buffer(
            word_bytes, ragged.bounds_of(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words in the batch, as bytes."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in :attr:`vocabulary`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.parent_indices(self.counts)

    @cached_property
    def prints(self) -> np.ndarray:
        """Each word's 64-bit fingerprint, which is stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes.view(np.int64)[self.codes]

    def grams(self, n: int, fingerprints: np.ndarray | None = None) -> NGrams:
        """Return each text's word n-grams. ``fingerprints`` overrides the word fingerprints."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        ngram_starts = ragged.concat_ranges(self.bounds[:-1], ngram_counts)
        text_indices = ragged.parent_indices(ngram_counts)
        window_hashes = ngram_fingerprints(
            self.prints if fingerprints is None else fingerprints, n
        )
        return NGrams(
            window_hashes[ngram_starts],
            text_indices,
            ngram_starts - self.bounds[text_indices],
        )


def ngram_fingerprints(fingerprints: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` fingerprints into a single fingerprint."""
    n_windows = max(len(fingerprints) - n + 1, 0)
    weighted_sums = np.zeros(n_windows, np.int64)
    for offset, multiplier in enumerate(ragged.mix64(np.arange(n)) | 1):
        weighted_sums += fingerprints[offset : offset + n_windows] * multiplier
    return ragged.mix64(weighted_sums)


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of all strings. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def slice_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the byte ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )
