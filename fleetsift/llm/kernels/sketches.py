"""Set sketches whose coordinates match with probability equal to the sets' Jaccard similarity.

Both sketch functions take the concatenated elements of non-empty sets and return one row per set.
"""

import numpy as np

from fleetsift.llm.kernels.hashing import combine, mix64
from fleetsift.llm.kernels.ragged import lengths_to_offsets, parent_indices

_EMPTY_BIN = np.iinfo(np.uint64).max
_RANDOM_BITS = 48


def minhash(elements: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Compute MinHash signatures, using a different permutation for each coordinate."""
    starts = lengths_to_offsets(sizes)[:-1]
    multipliers = mix64(np.arange(length, dtype=np.uint64)) | 1
    return np.stack(
        [
            np.minimum.reduceat(elements * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )


def fast_similarity_sketch(
    elements: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Compute the fast similarity sketch of Dahlgaard, Knudsen and Thorup (FOCS 2017).

    Each round hashes every element to a bin and a random value. A bin keeps the minimum value from
    the earliest round that filled it. A set is complete once all its bins are filled, so it costs
    about ``size + length * log(length)`` hashes, compared with ``size * length`` for MinHash. After
    ``length`` rounds, each remaining round targets one fixed bin, so no bin is left empty.
    """
    sketches = np.full((len(sizes), length), _EMPTY_BIN)
    set_indices = parent_indices(sizes)
    for round_index in range(2 * length):
        if not len(elements):
            break
        hashes = mix64(elements, seed=round_index)
        if round_index < length:
            bins = (((hashes & 0xFFFFFFFF) * length) >> 32).view(np.int64)
        else:
            bins = round_index - length
        values = (hashes >> (64 - _RANDOM_BITS)) | np.uint64(
            round_index << _RANDOM_BITS
        )
        np.minimum.at(sketches.reshape(-1), set_indices * length + bins, values)
        if (round_index & (round_index + 1)) == 0:
            # This check costs more than a round, so prune complete sets only after rounds 1, 2, 4, 8, ...
            is_incomplete = (sketches.max(axis=1) == _EMPTY_BIN)[set_indices]
            elements = elements[is_incomplete]
            set_indices = set_indices[is_incomplete]
    return sketches


def band_hashes(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed hash of the band index and its coordinates for each set and LSH band."""
    hashes = mix64(np.arange(n_bands, dtype=np.uint64))[np.newaxis].repeat(
        len(sketches), axis=0
    )
    for coordinates in np.hsplit(sketches, sketches.shape[1] // n_bands):
        hashes = combine(hashes, mix64(coordinates))
    return hashes.view(np.int64)
