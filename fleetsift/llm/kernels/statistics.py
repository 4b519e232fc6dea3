"""Per-text character, word, line and repetition statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetsift.llm.kernels.ragged import (
    factorize,
    flatten_binary_array,
    flatten_list_array,
    parent_indices,
    ranges,
    row_sums,
)
from fleetsift.llm.kernels.words import TokenizedBatch, isin_bytes, split_words

# Bytes counted by each character statistic. In UTF-8, any byte outside 0x80-0xBF starts a character.
_CHARACTER_CLASSES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}

STATISTIC_NAMES = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTIC_NAMES`` counts for each text. All are exact, and 0 for null texts."""
    words = split_words(texts, lower=False)
    vocabulary_bytes, offsets = flatten_binary_array(words.vocabulary)
    counts = {"n_words": words.counts}
    for name, byte_values in _CHARACTER_CLASSES.items():
        counts_per_word = row_sums(
            isin_bytes(vocabulary_bytes.tobytes(), byte_values), offsets
        )
        counts[name] = row_sums(counts_per_word[words.codes], words.bounds)
    return counts | _count_lines(texts) | _compute_repetition_stats(words)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    lines, offsets = flatten_list_array(
        pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    )
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    text_indices = parent_indices(np.diff(offsets))[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        factorize((text_indices << 32) | codes)[1] >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _compute_repetition_stats(words: TokenizedBatch) -> dict[str, np.ndarray]:
    """Count each text's distinct words and the words covered by trigrams repeated in that text."""
    text_word_codes, distinct_keys = factorize(
        (parent_indices(words.counts) << 32) | words.codes
    )
    starts = ranges(words.bounds[:-1], np.maximum(words.counts - 2, 0))
    bigram_codes, _ = factorize(
        (text_word_codes[starts] << 32) | text_word_codes[starts + 1]
    )
    trigram_codes, _ = factorize((bigram_codes << 32) | text_word_codes[starts + 2])
    repeat_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    is_repeated = np.zeros(len(text_word_codes), bool)
    is_repeated[
        np.concatenate([repeat_starts, repeat_starts + 1, repeat_starts + 2])
    ] = True
    return {
        "n_distinct_words": np.bincount(
            distinct_keys >> 32, minlength=len(words.counts)
        ),
        "n_repeat_words": row_sums(is_repeated, words.bounds),
    }
