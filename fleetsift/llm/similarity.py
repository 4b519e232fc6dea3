"""Clusters of similar texts: sketch, band, verify on the full shingle sets, and connect.

A bucket may hold a third of all texts, so its pairs are never listed. Instead:

1. Each text is verified against the leader of each of its buckets, and the links are connected.
   For near copies of one original, that settles the bucket in linear time.
2. In a bucket that still spans several components, a text is dismissed if too few of its shingles
   occur outside its own component. That settles buckets formed by shared boilerplate.
3. Whatever is left is compared exactly, in tiles of bounded size.

The clusters are therefore those that verifying every colliding pair would give.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.banding import LSHBanding
from fleetsift.llm.corpus import text_digest
from fleetsift.llm.kernels.ragged import (
    lengths_to_offsets,
    factorize,
    flatten_list_array,
    build_list_array,
    runs,
    split_batches_by_size,
    rebatch_by_key,
)
from fleetsift.llm.kernels.sketches import band_hashes
from fleetsift.llm.kernels.words import build_shingle_sets
from fleetsift.operators.components import connected_components
from fleetsift.operators.joins import lookup, split_by_candidate_keys
from fleetsift.storage.folders import Store, materialize, working_tables

# Shingles on each side of one tile of exact comparisons.
TILE_SHINGLES = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are linked, and how the candidates are found."""

    shingle_words: int
    threshold: float
    banding: LSHBanding
    sketch: Callable[[np.ndarray, np.ndarray, int], np.ndarray]

    def reached(self, overlap, size, other_size):
        """The Jaccard test in whole numbers, for columns or arrays."""
        above, below = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return overlap * (above + below) >= (size + other_size) * above


def cluster_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """``digest, n_shingles, cluster`` for each distinct ``text`` that has a word.

    Texts share a cluster if a chain of links joins them. The cluster's number means nothing else.
    """
    texts = texts.select(text_digest(), "text")
    with working_tables(texts.sparkSession, "similarity") as store:
        nodes = store(
            texts.mapInArrow(
                partial(_sketch_batches, similarity),
                "digest binary, size bigint, buckets array<bigint>",
            )
            .dropDuplicates(["digest"])
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = store(_find_shared_buckets(nodes))
        candidates = store(
            members.groupBy("node").agg(F.sum("bucket_size").alias("collisions"))
        )
        sets = store(
            texts.dropDuplicates(["digest"])
            .join(
                nodes.join(candidates, "node", "semi").select("digest", "node"),
                "digest",
            )
            .select("node", "text")
            .mapInArrow(
                partial(_shingle_batches, similarity),
                "node bigint, size bigint, shingles array<bigint>",
            )
        )
        links = _verify_pairs(
            _build_leader_pairs(members, candidates), sets, similarity
        )
        components = store(connected_components(links))
        unsettled = store(_find_unresolved_members(members, components))
        clusters = _with_component(nodes, components)
        if not unsettled.isEmpty():
            viable = store(_prune_candidates(unsettled, sets, similarity, store))
            merged = connected_components(_compare_in_tiles(viable, sets, similarity))
            clusters = _with_component(
                clusters.drop("node").withColumnRenamed("component", "node"), merged
            )
        return materialize(
            clusters.selectExpr("digest", "size AS n_shingles", "component AS cluster"),
            "clusters",
        )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    banding = similarity.banding
    for batch in split_batches_by_size(batches, "text"):
        shingles, sizes = build_shingle_sets(batch["text"], similarity.shingle_words)
        digests = batch["digest"].filter(sizes > 0)
        sizes = sizes[sizes > 0]
        buckets = band_hashes(
            similarity.sketch(shingles, sizes, banding.length), banding.bands
        )
        per_text = build_list_array(
            buckets.reshape(-1), np.arange(len(sizes) + 1) * banding.bands
        )
        yield pa.record_batch({"digest": digests, "size": sizes, "buckets": per_text})


def _shingle_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        shingles, sizes = build_shingle_sets(batch["text"], similarity.shingle_words)
        per_text = build_list_array(shingles.view(np.int64), lengths_to_offsets(sizes))
        yield pa.record_batch(
            {"node": batch["node"], "size": sizes, "shingles": per_text}
        )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return lookup(entries, sizes.filter(F.col("bucket_size") > 1), ["bucket"])


def _build_leader_pairs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """The leader is the member with most collisions overall, which tends to be the original."""
    leaders = (
        members.join(candidates, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("collisions", "node"))["node"].alias("neighbour"))
    )
    followers = lookup(members, leaders, ["bucket"]).filter(
        F.col("node") != F.col("neighbour")
    )
    return followers.select("node", "neighbour").distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    leaders = sets.toDF("neighbour", "leader_size", "leader_shingles")
    overlap = F.size(F.array_intersect("shingles", "leader_shingles")).cast("bigint")
    return (
        lookup(pairs.join(sets, "node"), leaders, ["neighbour"])
        .filter(similarity.reached(overlap, F.col("size"), F.col("leader_size")))
        .select("node", "neighbour")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``; a node without links is its own."""
    placed = lookup(rows, components, ["node"], "left")
    return placed.withColumn("component", F.coalesce("component", "node"))


def _filter_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in more than one component."""
    spans = rows.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    return lookup(rows, spans.filter("spans"), [key], "semi")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    # In a bucket of two, the only pair has been verified.
    placed = _with_component(members.filter(F.col("bucket_size") > 2), components)
    return _filter_multi_component_keys(
        placed.select("bucket", "node", "component"), "bucket"
    )


def _prune_candidates(
    unsettled: DataFrame, sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """The members that might still link to another component in their bucket.

    A text's overlap with such a partner is at most the number of its shingles that occur outside
    its component. The partner is no smaller than that overlap or the bucket's smallest set.
    """
    likely, _ = split_by_candidate_keys(sets, unsettled, ["node"])
    suspects = likely.join(unsettled.select("node", "component").distinct(), "node")
    shingles = suspects.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    overlap, size = F.col("overlap"), F.col("size")
    hopeful = store(
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("node", "size")
        .agg(F.count("*").alias("overlap"))
        .filter(similarity.reached(overlap, size, overlap))
        .join(unsettled, "node")
    )
    smallest = hopeful.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return (
        lookup(hopeful, smallest, ["bucket"])
        .filter(similarity.reached(overlap, size, F.greatest("smallest", overlap)))
        .select("bucket", "node", "component", "size")
    )


def _compare_in_tiles(
    viable: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Links between components, from comparing each stray with all the rest of its bucket.

    A stray is a member outside the bucket's largest component. Strays are dealt to the rows of a
    grid and all members to its columns. Tiles that recur in other bands are compared once.
    """
    grids = (
        viable.groupBy("bucket", "component")
        .agg(F.sum("size").alias("load"))
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("load"),
            F.max(F.struct("load", "component")).alias("main"),
        )
        .filter(F.col("load") > F.col("main.load"))
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            F.ceil((F.col("load") - F.col("main.load")) / TILE_SHINGLES).alias("rows"),
            F.ceil(F.col("load") / TILE_SHINGLES).alias("columns"),
        )
    )
    is_stray = (F.col("component") != F.col("main")).alias("is_stray")
    tiles = (
        lookup(viable, grids, ["bucket"])
        .withColumn("tile", F.explode(_assign_tiles(is_stray)))
        .groupBy("bucket", "tile")
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "component", is_stray))).alias(
                "members"
            )
        )
        .select("members")
        .distinct()
        .select(F.xxhash64("members").alias("tile"), F.inline("members"))
    )
    likely, _ = split_by_candidate_keys(sets, viable, ["node"])
    return (
        lookup(tiles, likely, ["node"])
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_tile_edges, similarity), "node bigint, neighbour bigint"
        )
    )


def _assign_tiles(is_stray: Column) -> Column:
    rows = F.col("rows")
    columns = F.col("columns")
    draw = F.xxhash64("node")
    own_column = F.sequence(F.pmod(draw, columns), rows * columns - 1, columns)
    row_start = F.pmod(draw, rows) * columns
    own_row = F.sequence(row_start, row_start + columns - 1)
    return F.when(is_stray, F.array_union(own_column, own_row)).otherwise(own_column)


def _find_tile_edges(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", rows=256):
        links = [
            link
            for start, length in zip(*runs(batch["tile"].to_numpy()))
            for link in _find_spanning_edges(batch.slice(start, length), similarity)
        ]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.record_batch({"node": ends[:, 0], "neighbour": ends[:, 1]})


def _find_spanning_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Just enough links between the tile's components to connect what all its links connect."""
    shingles, bounds = flatten_list_array(tile["shingles"])
    codes, distinct = factorize(shingles.to_numpy())
    sizes = np.diff(bounds)
    components = tile["component"].to_numpy().copy()
    for stray in np.flatnonzero(tile["is_stray"].to_numpy(zero_copy_only=False)):
        in_stray = np.zeros(len(distinct), np.int64)
        in_stray[codes[bounds[stray] : bounds[stray + 1]]] = 1
        overlaps = np.add.reduceat(in_stray[codes], bounds[:-1])
        own = components[stray]
        for other in set(
            components[similarity.reached(overlaps, sizes[stray], sizes)]
        ) - {own}:
            components[components == other] = own
            yield own, other
