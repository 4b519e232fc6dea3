"""Word tokenization and shingling for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from fleetsift.llm.kernels.hashing import ngram_hashes
from fleetsift.llm.kernels.ragged import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    parent_indices,
    ranges,
    runs,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, dictionary-encoded against a per-batch vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_words(self.vocabulary)[self.codes]


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


def isin_bytes(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> TokenizedBatch:
    """Split texts into words on ASCII ``separators``. Lowercasing applies only to A-Z."""
    data, text_offsets = flatten_binary_array(texts)
    content = data.tobytes()
    starts, ends = _find_word_boundaries(content, text_offsets, separators)
    word_bytes = content.translate(_LOWERCASE_TABLE if lower else None, separators)
    encoded = build_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedBatch(
        encoded.dictionary, codes, np.searchsorted(starts, text_offsets)
    )


def word_byte_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each ``split_words`` word, relative to its text."""
    data, text_offsets = flatten_binary_array(texts)
    starts, ends = _find_word_boundaries(data.tobytes(), text_offsets, WHITESPACE)
    text_starts = np.repeat(
        text_offsets[:-1], np.diff(np.searchsorted(starts, text_offsets))
    )
    return starts - text_starts, ends - text_starts


def _find_word_boundaries(
    content: bytes, text_offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, ...]:
    in_word = ~isin_bytes(content, separators)
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles and the count per text.

    A text shorter than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    counts = words.counts
    # Zero-pad short texts to one full shingle.
    padded_lengths = np.where(counts > 0, np.maximum(counts, width), 0)
    padded_offsets = lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], counts)] = words.hashes()
    n_shingles = np.maximum(padded_lengths - width + 1, 0)
    shingles = ngram_hashes(padded_hashes, width)[
        ranges(padded_offsets[:-1], n_shingles)
    ]
    for text_shingles in np.split(shingles, lengths_to_offsets(n_shingles)[1:-1]):
        text_shingles.sort()
    text_indices = parent_indices(n_shingles)
    distinct_indices, _ = runs(text_indices, shingles)
    return shingles[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(counts)
    )
