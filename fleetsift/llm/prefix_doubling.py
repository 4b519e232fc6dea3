"""Find suffixes that share a common prefix, using distributed prefix doubling.

Every byte has a position. Its rank at length ``h`` is the smallest position whose suffix starts
with the same ``h`` bytes. Each iteration sorts the rank pairs at ``p`` and ``p + offset`` and
reranks them, giving the ranks at length ``h + offset``. A position is dropped as soon as its rank
is unique, and the offset doubles until the target length is reached.

Within a repeated substring, consecutive positions have consecutive ranks, so rows are run-length
encoded: ``position + i`` has rank ``rank + i`` for every ``i < count``. The row count therefore
scales with the number of repeats rather than their size in bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.kernels.hashing import (
    byte_ngram_hashes,
    ngram_hashes,
    sliding_window_argmin,
)
from fleetsift.llm.kernels.ragged import (
    build_binary_array,
    lengths_to_offsets,
    factorize,
    flatten_binary_array,
    parent_indices,
    ranges,
    runs,
    split_batches_by_size,
    rebatch_by_key,
)
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import Store

# Maximum prefix length for the initial ranks, which are computed directly from the raw bytes.
INITIAL_PREFIX_BYTES = 50

# Runs are split wherever the rank is a multiple of this value. That bounds a sort bucket to
# RUN_LIMIT**2 / 2 distinct runs, no matter how often a passage repeats.
RUN_LIMIT = 256

# An initial bucket with more distinct chunks than this is skewed and is re-bucketed by full prefix
# hash. Only the largest buckets are split, which bounds the list sent to each task. Neither
# setting affects the result.
HEAVY_BUCKET_PIECES = 256
MAX_HEAVY_BUCKETS = 100_000

_CHUNK_SCHEMA = (
    "region bigint, position bigint, count bigint, bucket bigint, content binary"
)
_RANK_PAIR_SCHEMA = (
    "region bigint, position bigint, count bigint, rank bigint, next_rank bigint"
)


def find_repeated_positions(regions: DataFrame, length: int, store: Store) -> DataFrame:
    """Return runs ``region, position, count`` of positions whose next ``length`` bytes repeat.

    Each row of ``regions`` holds a byte string, ``content``, that starts at position ``region``.
    Regions must not overlap or be adjacent. Matches never cross a region boundary.
    """
    prefix_len = min(INITIAL_PREFIX_BYTES, max(length // 4, 1))
    ranks = store(
        _rerank(
            _build_initial_chunks(regions, prefix_len),
            partial(_factorize_prefixes, prefix_len),
        )
    )
    while prefix_len < length and not ranks.isEmpty():
        offset = min(prefix_len, length - prefix_len)
        ranks = store(
            _rerank(store(_build_rank_pairs(ranks, offset)), _factorize_rank_pairs)
        )
        prefix_len += offset
    return ranks.select("region", "position", "count")


def _rerank(
    rows: DataFrame, label: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Rank runs by ``content`` and drop positions whose rank is unique.

    Positions that can tie must share a ``bucket``. Identical runs are deduplicated before the
    sort, so even a passage that appears in a third of all documents is sorted only once.
    """
    distinct_runs = rows.groupBy("bucket", "content", "count").agg(
        F.min("position").alias("position"), F.count("*").alias("copies")
    )
    run_hash = F.xxhash64("content", "count").alias("shape")
    ranks = (
        distinct_runs.select("*", run_hash)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "content")
        .mapInArrow(
            partial(_rank_sorted_batches, label),
            "bucket bigint, shape bigint, skipped bigint, count bigint, rank bigint",
        )
    )
    occurrences = rows.select("region", "position", "bucket", run_hash)
    position = (F.col("position") + F.col("skipped")).alias("position")
    return lookup(occurrences, ranks, ["bucket", "shape"]).select(
        "region", position, "count", "rank"
    )


def _rank_sorted_batches(
    label: Callable[[pa.RecordBatch], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", rows=2048):
        counts = batch["count"].to_numpy()
        start_positions = batch["position"].to_numpy()
        labels = label(batch)
        run_idx = parent_indices(counts)
        positions = ranges(start_positions, counts)
        label_counts = np.bincount(labels, batch["copies"].to_numpy()[run_idx])
        min_positions = np.full(len(label_counts), np.iinfo(np.int64).max)
        np.minimum.at(min_positions, labels, positions)
        is_tied = label_counts[labels] > 1
        run_idx = run_idx[is_tied]
        positions = positions[is_tied]
        ranks = min_positions[labels[is_tied]]
        starts, lengths = runs(
            run_idx, positions - np.arange(len(positions)), ranks - positions
        )
        run_idx = run_idx[starts]
        yield pa.record_batch(
            {
                "bucket": batch["bucket"].take(run_idx),
                "shape": batch["shape"].take(run_idx),
                "skipped": positions[starts] - start_positions[run_idx],
                "count": lengths,
                "rank": ranks[starts],
            }
        )


def _build_initial_chunks(regions: DataFrame, seed: int) -> DataFrame:
    """Split regions into overlapping chunks so that equal ``seed``-byte prefixes share a bucket."""
    regions = regions.select("region", "content")
    heavy_buckets = (
        regions.mapInArrow(
            partial(_split_into_chunks, seed, np.empty(0, np.int64)), _CHUNK_SCHEMA
        )
        .select("bucket", F.xxhash64("content"))
        .distinct()
        .groupBy("bucket")
        .count()
        .filter(F.col("count") > HEAVY_BUCKET_PIECES)
        .orderBy(F.desc("count"), "bucket")
        .take(MAX_HEAVY_BUCKETS)
    )
    heavy_bucket_ids = np.array([row.bucket for row in heavy_buckets], np.int64)
    return regions.mapInArrow(
        partial(_split_into_chunks, seed, heavy_bucket_ids), _CHUNK_SCHEMA
    )


def _split_into_chunks(
    seed: int, heavy: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Chunk prefixes by minimizer (minimum n-gram hash), which adjacent prefixes tend to share."""
    ngram_size = max(seed // 3, 1)
    for batch in split_batches_by_size(batches, "content"):
        data, offsets = flatten_binary_array(batch["content"])
        counts = np.maximum(np.diff(offsets) - seed + 1, 0)
        row_idx = parent_indices(counts)
        byte_idx = ranges(offsets[:-1], counts)
        hashes = byte_ngram_hashes(data, ngram_size)
        buckets = hashes[
            sliding_window_argmin(hashes, seed - ngram_size + 1)[byte_idx]
        ].view(np.int64)
        starts, lengths = runs(buckets)
        is_heavy = np.repeat(np.isin(buckets[starts], heavy), lengths)
        if is_heavy.any():
            buckets[is_heavy] = ngram_hashes(hashes, seed, ngram_size)[
                byte_idx[is_heavy]
            ].view(np.int64)
        starts, lengths = runs(row_idx, buckets)
        row_idx = row_idx[starts]
        byte_idx = byte_idx[starts]
        sizes = lengths + seed - 1
        region = batch["region"].to_numpy()[row_idx]
        content = build_binary_array(
            data[ranges(byte_idx, sizes)], lengths_to_offsets(sizes)
        )
        yield pa.record_batch(
            {
                "region": region,
                "position": region + byte_idx - offsets[row_idx],
                "count": lengths,
                "bucket": buckets[starts],
                "content": content.cast(pa.binary()),
            }
        )


def _factorize_prefixes(seed: int, pieces: pa.RecordBatch) -> np.ndarray:
    data, offsets = flatten_binary_array(pieces["content"])
    prefix_hashes = byte_ngram_hashes(data, seed)[
        ranges(offsets[:-1], pieces["count"].to_numpy())
    ]
    return factorize(prefix_hashes)[0]


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Return runs of rank pairs for positions where both ``p`` and ``p + offset`` are still tied."""
    pairs = (
        ranks.repartition("region")
        .sortWithinPartitions("position")
        .mapInArrow(partial(_pair_rank_batches, offset), _RANK_PAIR_SCHEMA)
    )
    rank = F.col("rank")
    next_rank = F.col("next_rank")
    return pairs.select(
        "region",
        "position",
        "count",
        F.xxhash64(rank - rank % RUN_LIMIT, next_rank - rank).alias("bucket"),
        F.struct(rank, next_rank).alias("content"),
    )


def _pair_rank_batches(
    offset: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "region", rows=2048):
        counts = batch["count"].to_numpy()
        positions = ranges(batch["position"].to_numpy(), counts)
        ranks = ranges(batch["rank"].to_numpy(), counts)
        # A longer prefix can only repeat if every position up to the offset is still tied.
        pair_idx = np.flatnonzero(positions[offset:] - positions[:-offset] == offset)
        position = positions[pair_idx]
        rank = ranks[pair_idx]
        next_rank = ranks[pair_idx + offset]
        starts, lengths = runs(
            position - np.arange(len(pair_idx)),
            rank - position,
            next_rank - rank,
            rank // RUN_LIMIT,
        )
        yield pa.record_batch(
            {
                "region": batch["region"].take(
                    parent_indices(counts)[pair_idx[starts]]
                ),
                "position": position[starts],
                "count": lengths,
                "rank": rank[starts],
                "next_rank": next_rank[starts],
            }
        )


def _factorize_rank_pairs(pairs: pa.RecordBatch) -> np.ndarray:
    """Encode rank pairs as integers. Pairs with the same first rank and rank delta share a code."""
    rank, next_rank = (field.to_numpy() for field in pairs["content"].flatten())
    block_codes = factorize(rank // RUN_LIMIT)[0]
    delta_codes = factorize(next_rank - rank)[0]
    group_codes = factorize(block_codes * len(pairs) + delta_codes)[0]
    return ranges(group_codes * RUN_LIMIT + rank % RUN_LIMIT, pairs["count"].to_numpy())
