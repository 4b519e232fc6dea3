"""Tuning of the LSH band and row counts for MinHash signatures."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class LSHBanding:
    """LSH parameters. Two signatures collide if all ``rows`` values match in at least one band."""

    bands: int
    rows: int

    @property
    def length(self) -> int:
        return self.bands * self.rows

    def miss_probability(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands


def tune_banding(similarity: float, max_miss: float, max_bands: int) -> LSHBanding:
    """Return the most selective banding with a false negative rate of at most ``max_miss``.

    The bound applies to pairs at ``similarity``; the rate is lower for more similar pairs.
    """
    if not (0 < similarity <= 1 and 0 < max_miss < 1):
        raise ValueError(
            "the similarity must lie in (0, 1] and the miss probability in (0, 1)"
        )
    if similarity == 1:
        return LSHBanding(bands=1, rows=max_bands)
    min_band_collision_prob = 1 - max_miss ** (1 / max_bands)
    rows = math.floor(math.log(min_band_collision_prob) / math.log(similarity))
    if rows < 1:
        raise ValueError(
            f"{max_bands} bands miss more than {max_miss} of pairs at {similarity}"
        )
    return LSHBanding(
        math.ceil(math.log(max_miss) / math.log1p(-(similarity**rows))), rows
    )
