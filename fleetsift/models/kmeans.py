"""Deterministic k-means clustering for sets of items.

Signed feature hashing maps each item to one of ``DIMENSIONS`` coordinates and a sign. This
preserves distances in expectation regardless of item cardinality and gives the centroids a fixed
size. Initial centroids are sampled using content hashes and all sums across rows are integers, so
the result depends only on the sets, not on the row count or partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.storage.folders import materialize

DIMENSIONS = 4_096
MAX_ITERATIONS = 20

# Convergence threshold: stop when no centroid moves by more than this squared distance.
TOLERANCE = 1e-3


def cluster_sets(df: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster the rows, replacing the ``items`` array with a ``cluster`` index below ``n_clusters``.

    Produces fewer clusters if there are fewer than ``n_clusters`` distinct sets.
    """
    # Each hash bucket in ``cells`` is encoded as 2 * coordinate, plus 1 if the sign is negative.
    buckets = F.transform(
        "items", lambda item: F.pmod(F.hash(item), F.lit(2 * DIMENSIONS))
    )
    vectors = df.withColumn("cells", F.sort_array(buckets)).drop("items")
    vectors = materialize(vectors.withColumn("norm", _squared_norm()), "vectors")
    centroids = _init_centroids(vectors, n_clusters)
    for _ in range(MAX_ITERATIONS):
        centroids, prev_centroids = _update_centroids(vectors, centroids), centroids
        if ((centroids - prev_centroids) ** 2).sum(axis=1).max() <= TOLERANCE:
            break
    return vectors.withColumn("cluster", _nearest_centroid(centroids)["cluster"]).drop(
        "cells", "norm"
    )


def _squared_norm() -> Column:
    """Compute the squared L2 norm. ``cells`` is sorted, so a coordinate's buckets are adjacent."""

    def accumulate(acc: Column, bucket: Column) -> Column:
        coordinate = F.shiftright(bucket, 1)
        prev_value = F.when(coordinate == acc[0], acc[1]).otherwise(0)
        value = prev_value + 1 - 2 * (bucket % 2)
        return F.array(
            coordinate, value, acc[2] + value * value - prev_value * prev_value
        )

    return F.aggregate("cells", F.lit([-1, 0, 0]).cast("array<bigint>"), accumulate)[2]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and its ``cluster`` index."""

    def squared_distance(centroid: np.ndarray) -> Column:
        # Spark constant-folds this into one array, which is much faster than a literal per value.
        weights = F.split(F.lit(",".join(f"{x:.6g}" for x in centroid)), ",").cast(
            "array<double>"
        )

        def accumulate_dot(acc: Column, bucket: Column) -> Column:
            return acc + F.get(weights, F.shiftright(bucket, 1)) * (
                1 - 2 * (bucket % 2)
            )

        return (
            F.col("norm")
            - 2 * F.aggregate("cells", F.lit(0.0), accumulate_dot)
            + float(centroid @ centroid)
        )

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("cluster")
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _to_signed_counts(counts: np.ndarray) -> np.ndarray:
    return counts[..., 0::2] - counts[..., 1::2]


def _init_centroids(vectors: DataFrame, n_clusters: int) -> np.ndarray:
    """Initialize with k-means++, sampling rows by squared distance to the nearest chosen centroid.

    Uses deterministic weighted sampling: each distinct set derives an exponential variate from its
    hash, and the set with the highest ratio of weight to variate is selected.
    """
    distinct_vectors = materialize(
        vectors.groupBy("cells", "norm").count(), "distinct-vectors"
    )
    centroids = []
    for index in range(n_clusters):
        weight = F.col("count") * (
            _nearest_centroid(np.array(centroids))["distance"] if centroids else 1
        )
        exp_variate = -F.log(F.xxhash64(F.lit(index), "cells") / 2.0**64 + 0.5)
        candidates = distinct_vectors.select(
            "cells", (weight / exp_variate).alias("speed")
        )
        selected = candidates.orderBy(F.desc("speed"), "cells").first()
        if selected is None or selected.speed <= 0:
            break
        centroids.append(
            _to_signed_counts(np.bincount(selected.cells, minlength=2 * DIMENSIONS))
        )
    return np.array(centroids or [np.zeros(DIMENSIONS)], float)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its rows. Empty clusters keep their centroid."""
    # Append a sentinel bucket to every row so the same aggregation also counts cluster sizes.
    bucket_counts = (
        vectors.withColumn("cluster", _nearest_centroid(centroids)["cluster"])
        .select(
            "cluster", F.explode(F.array_append("cells", 2 * DIMENSIONS)).alias("cell")
        )
        .groupBy("cluster", "cell")
        .count()
    )
    counts = np.zeros((len(centroids), 2 * DIMENSIONS + 1))
    for cluster, bucket, count in bucket_counts.collect():
        counts[cluster, bucket] = count
    sizes = counts[:, -1:]
    return np.where(
        sizes > 0, _to_signed_counts(counts[:, :-1]) / np.maximum(sizes, 1), centroids
    )
