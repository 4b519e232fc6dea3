"""Detect word n-grams shared across documents, regardless of paragraph boundaries.

Each n-gram is bucketed by a single MinHash value, the minimum hash of its shingles. Identical
n-grams always collide, and adjacent n-grams usually share a bucket, so one row represents many of
them. Only n-grams that collide with another document's are then compared by their full hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.corpus import merge_overlapping_spans, build_output_schema
from fleetsift.llm.kernels.hashing import ngram_hashes, sliding_window_argmin
from fleetsift.llm.kernels.ragged import (
    flatten_list_array,
    parent_indices,
    ranges,
    runs,
    split_batches_by_size,
)
from fleetsift.llm.kernels.words import split_words, word_byte_offsets
from fleetsift.operators.joins import lookup, split_by_candidate_keys
from fleetsift.storage.folders import Store, materialize, working_tables


def find_shared_passages(texts: DataFrame, run_words: int) -> DataFrame:
    """Return ``row, n_passages, cuts`` for rows that share an n-gram with another document.

    An n-gram is ``run_words`` consecutive words. ``texts`` has a unique numeric ``row``, its parent
    ``document``, and ``text``. Each shared n-gram is kept in the lowest ``document`` containing it.
    For the other documents, ``cuts`` lists the merged byte spans ``[start, end)`` to remove, each
    with its lowest ``keeper`` document. ``n_passages`` counts both kept and removed spans.
    """
    if run_words < 1:
        raise ValueError("a passage needs at least one word")
    with working_tables(texts.sparkSession, "passages") as store:
        collisions = _find_colliding_ngrams(texts, run_words, store)
        prefiltered, _ = split_by_candidate_keys(texts, collisions, ["row"])
        candidates = prefiltered.join(collisions, "row")
        extra_fields = "row bigint, run bigint, start int, end int"
        hashed_ngrams = store(
            candidates.select("row", "document", "text", "starts").mapInArrow(
                partial(_hash_ngrams, run_words),
                build_output_schema(texts, "document", extra_fields),
            )
        )
        canonical_docs = (
            hashed_ngrams.groupBy("run")
            .agg(F.min("document").alias("keeper"), F.max("document").alias("last"))
            .filter(F.col("keeper") != F.col("last"))
            .drop("last")
        )
        is_cut = (F.col("document") != F.col("keeper")).alias("is_cut")
        shared = lookup(hashed_ngrams, canonical_docs, ["run"]).select(
            "row", is_cut, "start", "end", "keeper"
        )
        passages = merge_overlapping_spans(
            shared, F.min("keeper").alias("keeper"), keys=["row", "is_cut"]
        )
        cuts = F.collect_list(
            F.when(F.col("is_cut"), F.struct("start", "end", "keeper"))
        )
        aggregations = F.count("*").alias("n_passages"), F.sort_array(cuts).alias(
            "cuts"
        )
        return materialize(passages.groupBy("row").agg(*aggregations), "passages")


def apply_cuts(text: Column, cuts: Column) -> Column:
    """Remove the byte spans in ``cuts`` from ``text``, leaving it unchanged if ``cuts`` is null."""
    text_bytes = text.cast("binary")
    starts = F.array_prepend(cuts["end"], 0)
    ends = F.array_append(cuts["start"], F.length(text_bytes))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    return F.coalesce(F.array_join(segments, ""), text)


def _find_colliding_ngrams(texts: DataFrame, run_words: int, store: Store) -> DataFrame:
    """Return ``row, starts`` for the n-grams that share a MinHash bucket with another row.

    Each entry in ``starts`` covers ``count`` consecutive n-grams, beginning at word ``first``.
    """
    with working_tables(texts.sparkSession, "run-sketches") as temp_store:
        sketches = temp_store(
            texts.select("row", "text").mapInArrow(
                partial(_sketch_ngrams, run_words),
                "row bigint, bucket bigint, first int, count int",
            )
        )
        has_collision = (F.min("row") < F.max("row")).alias("collides")
        buckets = temp_store(
            sketches.groupBy("bucket").agg(has_collision).filter("collides")
        )
        prefiltered, _ = split_by_candidate_keys(sketches, buckets, ["bucket"])
        return store(
            lookup(prefiltered, buckets, ["bucket"], "semi")
            .groupBy("row")
            .agg(F.collect_list(F.struct("first", "count")).alias("starts"))
        )


def _sketch_ngrams(
    run_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Long enough that shingles rarely collide by chance, short enough that many adjacent n-grams
    # share the same minimum.
    shingle_words = max(run_words // 3, 1)
    for batch in split_batches_by_size(batches, "text"):
        words = split_words(batch["text"])
        ngram_counts = np.maximum(words.counts - run_words + 1, 0)
        text_idx = parent_indices(ngram_counts)
        word_idx = ranges(words.bounds[:-1], ngram_counts)
        shingles = ngram_hashes(words.hashes(), shingle_words)
        buckets = shingles[
            sliding_window_argmin(shingles, run_words - shingle_words + 1)[word_idx]
        ].view(np.int64)
        starts, lengths = runs(text_idx, buckets)
        yield pa.record_batch(
            {
                "row": batch["row"].take(text_idx[starts]),
                "bucket": buckets[starts],
                "first": (word_idx[starts] - words.bounds[text_idx[starts]]).astype(
                    np.int32
                ),
                "count": lengths.astype(np.int32),
            }
        )


def _hash_ngrams(
    run_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        words, (byte_starts, byte_ends) = split_words(batch["text"]), word_byte_offsets(
            batch["text"]
        )
        ngram_ranges, offsets = flatten_list_array(batch["starts"])
        first_words, counts = (field.to_numpy() for field in ngram_ranges.flatten())
        text_idx = parent_indices(np.diff(offsets))
        word_idx = ranges(words.bounds[text_idx] + first_words, counts)
        text_idx = np.repeat(text_idx, counts)
        yield pa.record_batch(
            {
                "document": batch["document"].take(text_idx),
                "row": batch["row"].take(text_idx),
                "run": ngram_hashes(words.hashes(), run_words)[word_idx].view(np.int64),
                "start": byte_starts[word_idx].astype(np.int32),
                "end": byte_ends[word_idx + run_words - 1].astype(np.int32),
            }
        )
