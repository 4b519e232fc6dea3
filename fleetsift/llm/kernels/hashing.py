"""Vectorized 64-bit n-gram hashing and sliding-window minimum selection."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values. Each seed gives a different hash."""
    mixed = values + np.uint64(GOLDEN_GAMMA * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = first * np.uint64(GOLDEN_GAMMA)
    combined ^= combined >> 32
    combined += second
    return combined


def ngram_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash the n-gram of ``width`` items starting at each position.

    Each input hash already covers ``covered`` items. Incomplete trailing n-grams are omitted.
    """
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def byte_ngram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute ``ngram_hashes`` over bytes, reading eight at a time when the width allows."""
    if min(width, len(data)) < 8:
        return ngram_hashes(mix64(data.astype(np.uint64)), width)
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return ngram_hashes(mix64(uint64_view), width, covered=8)


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    The selection depends only on the window's contents, so identical windows select the same
    element. Hashes are compared by their upper 32 bits, leaving the lower 32 to store the index.
    """
    keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _LOW_32_BITS_MASK).view(np.int64)
