"""Exact set membership over a known universe, using a cascade of Bloom filters.

The first filter holds the member keys. The second holds the first filter's false positives among
the non-members of the universe, the third holds the second's false positives among the members,
and so on until a filter has no false positives (Larisch et al., IEEE S&P 2017). A key is a member
if the first filter to reject it was built from non-members. Construction and lookup use only
built-in Spark functions.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.storage.folders import working_tables

FALSE_POSITIVE_RATE = 1 / 64

# The cascade is embedded in the query plan, so its total size is capped.
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class BloomFilter:
    level: int
    probes: int
    words: tuple[int, ...]

    def accepts(self, key: Column) -> Column:
        # Spark constant-folds this into one array, which is much faster than a literal per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        return F.forall(
            _bits(key, self.level, self.probes, len(self.words)),
            lambda bit: F.getbit(F.get(words, F.shiftright(bit, 6)), bit % 64) == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    filters: tuple[BloomFilter, ...]

    @property
    def n_bytes(self) -> int:
        return sum(8 * len(bloom.words) for bloom in self.filters)

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. The result is exact only for keys in the universe."""
        is_member = F.when(key.isNull(), False)
        for bloom in self.filters:
            is_member = is_member.when(~bloom.accepts(key), bloom.level % 2 == 1)
        return is_member.otherwise(len(self.filters) % 2 == 1)


def build_bloom_cascade(
    listed: DataFrame,
    universe: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomCascade:
    """Build a cascade that distinguishes the ``listed`` keys from all other keys in ``universe``.

    Both inputs need a string column ``key``; nulls and duplicates are ignored. The universe is
    scanned once, and only keys that pass the first filter are shuffled.
    """
    filters: list[BloomFilter] = []
    key = F.col("key")
    with working_tables(listed.sparkSession, "cascade") as checkpoint:
        included_df = checkpoint(listed.select("key").dropna().distinct())
        excluded_df = universe.select("key").dropna()
        for level in count():
            n_keys = included_df.count()
            if not n_keys:
                return BloomCascade(tuple(filters))
            n_hashes = max(round(-math.log2(false_positive_rate)), 1)
            n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
            if BloomCascade(tuple(filters)).n_bytes + 8 * n_words > max_bytes:
                raise ValueError(f"the cascade needs more than {max_bytes} bytes")
            filters.append(_build_bloom_filter(included_df, level, n_hashes, n_words))
            false_positives_df = excluded_df.filter(filters[-1].accepts(key))
            if level == 0:
                false_positives_df = false_positives_df.distinct().join(
                    included_df, "key", "anti"
                )
            included_df, excluded_df = checkpoint(false_positives_df), included_df


def _bits(key: Column, level: int, n_hashes: int, n_words: int) -> Column:
    hashes = (F.xxhash64(F.lit(level), F.lit(seed), key) for seed in range(n_hashes))
    return F.array(
        *(F.pmod(value, F.lit(64 * n_words)).cast("int") for value in hashes)
    )


def _build_bloom_filter(
    keys_df: DataFrame, level: int, n_hashes: int, n_words: int
) -> BloomFilter:
    words_by_index = dict(
        keys_df.select(
            F.explode(_bits(F.col("key"), level, n_hashes, n_words)).alias("bit")
        )
        .groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
        .collect()
    )
    return BloomFilter(
        level, n_hashes, tuple(words_by_index.get(i, 0) for i in range(n_words))
    )
