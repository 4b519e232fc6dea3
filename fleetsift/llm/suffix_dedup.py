"""Exact substring deduplication: remove long byte sequences that repeat in the corpus.

Repeats are found by prefix doubling. Most text is unique, so two lossless prefilters reduce the
input to that sort: identical texts are processed once, and a region is a candidate only if its
minimizers also occur elsewhere.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.corpus import (
    text_digest,
    merge_overlapping_spans,
    collect_sorted_spans,
    text_or_empty,
    join_on_digest,
)
from fleetsift.llm.kernels.hashing import byte_ngram_hashes, sliding_window_argmin
from fleetsift.llm.kernels.ragged import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    parent_indices,
    ranges,
    runs,
    split_batches_by_size,
)
from fleetsift.llm.prefix_doubling import find_repeated_positions
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import Store, materialize, working_tables

MIN_REPEAT_BYTES = 200

# Long texts are split into overlapping segments, each covering this many window start positions.
SEGMENT_BYTES = 1 << 16

# Each task assigns byte positions starting at its partition ID times this value.
_POSITIONS_PER_TASK = 1 << 40


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Find repeated spans and return ``doc_id, n_bytes, spans, kept_bytes`` for every row.

    Texts are encoded as UTF-8. A byte is removed if it lies in a window of ``min_bytes`` that also
    occurs elsewhere in the input, including in the same text or at an overlapping position. All
    occurrences are removed. ``spans`` holds the maximal removed ranges as zero-based
    ``[start, end)`` offsets. ``kept_bytes`` is the remainder and may contain partial characters.

    Null text is treated as empty. Each row is a separate document regardless of its ID, so
    duplicate rows of at least ``min_bytes`` lose all their text. Long texts are searched in full,
    other columns are ignored, and empty input produces an empty result.
    """
    docs_with_spans = join_on_digest(
        docs.select("doc_id", "text"), _find_spans_by_digest(docs, min_bytes)
    )
    content = _text_as_binary("doc.text")
    kept_bytes = F.array_join(_slices_outside_spans(), "").cast("binary")
    return docs_with_spans.withColumn("content", content).select(
        "doc.doc_id",
        F.length("content").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(kept_bytes, "content").alias("kept_bytes"),
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by ``repeated_spans`` from ``text``, keeping all rows and columns.

    Partially covered characters are also removed, so the text stays valid UTF-8. Nulls are
    preserved.
    """
    docs_with_spans = join_on_digest(docs, _find_spans_by_digest(docs, min_bytes))
    text = F.coalesce(
        F.array_join(_slices_outside_spans(whole_characters=True), ""), "doc.text"
    )
    updated_doc = F.col("doc").withField("text", text).alias("doc")
    return (
        docs_with_spans.withColumn("content", _text_as_binary("doc.text"))
        .select(updated_doc)
        .select("doc.*")
    )


def _text_as_binary(column: str) -> Column:
    return text_or_empty(column).cast("binary")


def _find_spans_by_digest(docs: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    n_bytes = F.length("content").cast("bigint")
    texts = docs.select(text_digest(), _text_as_binary("text").alias("content")).filter(
        n_bytes >= min_bytes
    )
    duplicate_text_spans = (
        texts.groupBy("digest", n_bytes.alias("end"))
        .count()
        .filter(F.col("count") > 1)
        .select("digest", F.lit(0).alias("start"), "end")
    )
    with working_tables(docs.sparkSession, "suffixes") as store:
        regions = _find_candidate_regions(
            _split_into_segments(texts, min_bytes), min_bytes, store
        )
        start = F.col("offset") + F.col("position") - F.col("region")
        end = start + F.col("count") + min_bytes - 1
        substring_spans = (
            find_repeated_positions(regions, min_bytes, store)
            .join(regions.drop("content"), "region")
            .select("digest", start.alias("start"), end.alias("end"))
        )
        spans = merge_overlapping_spans(
            substring_spans.unionByName(duplicate_text_spans)
        )
        return materialize(
            spans.groupBy("digest").agg(collect_sorted_spans()), "repeated-spans"
        )


def _split_into_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    segment_offsets = F.sequence(
        F.lit(0), F.length("content") - min_bytes, F.lit(SEGMENT_BYTES)
    )
    content = F.substring("content", F.col("base") + 1, SEGMENT_BYTES + min_bytes - 1)
    return texts.withColumn("base", F.explode(segment_offsets)).withColumn(
        "content", content
    )


def _find_candidate_regions(
    segments: DataFrame, min_bytes: int, store: Store
) -> DataFrame:
    """Return ``region, digest, offset, content`` for the regions that may contain a repeat.

    A window's minimizer (``anchor``) is its smallest n-gram hash. Equal windows have equal
    minimizers, so a window whose minimizer is selected at only one position is unique.
    """
    with working_tables(segments.sparkSession, "anchors") as temp_store:
        minimizers = temp_store(
            segments.mapInArrow(
                partial(_compute_minimizer_runs, min_bytes),
                "digest binary, base int, anchor bigint, first int, count int, recurs boolean",
            )
        )
        position_hash = F.xxhash64("digest", "base", "first")
        is_repeated = F.bool_or("recurs") | (
            F.min(position_hash) < F.max(position_hash)
        )
        repeated_minimizers = (
            minimizers.groupBy("anchor")
            .agg(is_repeated.alias("recurs"))
            .filter("recurs")
        )
        candidate_starts = temp_store(
            lookup(minimizers, repeated_minimizers, ["anchor"], "semi")
            .groupBy("digest", "base")
            .agg(
                F.sort_array(F.collect_set(F.struct("first", "count"))).alias("starts")
            )
        )
        return store(
            segments.dropDuplicates(["digest", "base"])
            .join(candidate_starts, ["digest", "base"])
            .mapInArrow(
                partial(_build_regions, min_bytes),
                "region bigint, digest binary, offset bigint, content binary",
            )
        )


def _compute_minimizer_runs(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share a minimizer."""
    ngram_size = max(min_bytes // 3, 1)
    for batch in split_batches_by_size(batches, "content"):
        data, offsets = flatten_binary_array(batch["content"])
        window_counts = np.diff(offsets) - min_bytes + 1
        row_idx = parent_indices(window_counts)
        window_starts = ranges(offsets[:-1], window_counts)
        hashes = byte_ngram_hashes(data, ngram_size)
        minimizer_idx = sliding_window_argmin(hashes, min_bytes - ngram_size + 1)[
            window_starts
        ]
        run_starts, run_lengths = runs(row_idx, hashes[minimizer_idx])
        row_idx = row_idx[run_starts]
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_idx),
                "base": batch["base"].take(row_idx),
                "anchor": hashes[minimizer_idx[run_starts]].view(np.int64),
                "first": (window_starts[run_starts] - offsets[row_idx]).astype(
                    np.int32
                ),
                "count": run_lengths.astype(np.int32),
                "recurs": minimizer_idx[run_starts]
                != minimizer_idx[run_starts + run_lengths - 1],
            }
        )


def _build_regions(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs of windows into regions and assign global positions to their bytes."""
    next_position = TaskContext.get().partitionId() * _POSITIONS_PER_TASK
    for batch in split_batches_by_size(batches, "content"):
        data, offsets = flatten_binary_array(batch["content"])
        starts, list_offsets = flatten_list_array(batch["starts"])
        first, count = (field.to_numpy().astype(np.int64) for field in starts.flatten())
        row_idx = parent_indices(np.diff(list_offsets))
        window_offsets = lengths_to_offsets(count)
        first_run_idx, run_counts = runs(row_idx, first - window_offsets[:-1])
        row_idx = row_idx[first_run_idx]
        first = first[first_run_idx]
        sizes = (
            window_offsets[first_run_idx + run_counts]
            - window_offsets[first_run_idx]
            + min_bytes
            - 1
        )
        content = build_binary_array(
            data[ranges(offsets[row_idx] + first, sizes)], lengths_to_offsets(sizes)
        )
        yield pa.record_batch(
            {
                "region": next_position + lengths_to_offsets(sizes + 1)[:-1],
                "digest": batch["digest"].take(row_idx),
                "offset": batch["base"].to_numpy()[row_idx] + first,
                "content": content.cast(pa.binary()),
            }
        )
        next_position += (sizes + 1).sum()


def _slices_outside_spans(whole_characters: bool = False) -> Column:
    """Return the slices of ``content`` outside ``spans``, or null if ``spans`` is null."""

    def align_boundary(offset: Column, step: int) -> Column:
        if not whole_characters:
            return offset
        # A UTF-8 character has at most three continuation bytes, each from 0x80 to 0xBF.
        candidates = [offset + step * distance for distance in range(4)]
        continuation_flags = [
            F.substring("content", pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in candidates
        ]
        return F.coalesce(
            *(F.when(~flag, pos) for flag, pos in zip(continuation_flags, candidates)),
            offset
        )

    def slice_content(start: Column, end: Column) -> Column:
        start = align_boundary(start.cast("int"), 1)
        end = align_boundary(end.cast("int"), -1)
        return F.substring("content", start + 1, end - start).cast("string")

    starts = F.array_prepend("spans.end", F.lit(0).cast("bigint"))
    ends = F.array_append("spans.start", F.length("content").cast("bigint"))
    return F.zip_with(starts, ends, slice_content)
