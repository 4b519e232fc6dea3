"""Detect benchmark contamination in training documents using winnowing fingerprints.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the minimum k-gram hash in each
sliding window. Texts that share a full window select the same k-gram, so joining on fingerprints
and extending each match word by word finds every shared span of at least that length.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.corpus import (
    text_digest,
    merge_overlapping_spans,
    build_output_schema,
    collect_sorted_spans,
    join_on_digest,
)
from fleetsift.llm.kernels.hashing import ngram_hashes, mix64, sliding_window_argmin
from fleetsift.llm.kernels.ragged import (
    lengths_to_offsets,
    build_list_array,
    parent_indices,
    ranges,
    runs,
    split_batches_by_size,
)
from fleetsift.llm.kernels.words import NON_ALPHANUMERIC, TokenizedBatch, split_words
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Size of the broadcast bitmap of benchmark fingerprints. Tasks emit only the document fingerprints
# whose bit is set. A larger benchmark only increases the false positive rate of this prefilter.
SIEVE_BITS = 1 << 26

_FINGERPRINT_SCHEMA = (
    "struct<fingerprint bigint, at bigint, before array<string>, onward array<string>>"
)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return ``doc_id, digest, n_words, n_hit, item_ids, spans, contaminated`` per document row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII alphanumeric
    and non-ASCII characters, with A-Z lowercased. Each item is split into sliding windows of
    ``window_words`` words; a shorter item is a single window. A document word counts as a hit if
    it lies within a matching window. ``spans`` holds the matching passages as zero-based word
    ranges ``[start, end)``.

    Null and empty texts have no words: such documents are clean and such items match nothing.
    Duplicate rows each get the same result. Items with the same ID count once, and an item with a
    null ID produces hits but is omitted from ``item_ids``. Long texts are not truncated, and extra
    columns are ignored. If ``docs`` is empty the result is empty, and if ``benchmark`` is empty
    all documents are clean.
    """
    benchmark_fingerprints = materialize(
        _build_benchmark_fingerprints(benchmark, window_words), "benchmark-prints"
    )
    spans = [
        row.span for row in benchmark_fingerprints.select("span").distinct().collect()
    ]
    prefilter = docs.sparkSession.sparkContext.broadcast(
        _build_prefilter(benchmark_fingerprints)
    )
    scanned = docs.select("doc_id", text_digest(), "text").mapInArrow(
        partial(_fingerprint_document_batches, sorted(spans), window_words, prefilter),
        build_output_schema(
            docs,
            "doc_id",
            f"digest binary, n_words bigint, prints array<{_FINGERPRINT_SCHEMA}>",
        ),
    )
    scanned = materialize(scanned, "document-prints")
    match_stats = _aggregate_matches(_extend_hits(scanned, benchmark_fingerprints))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return lookup(scanned.drop("prints"), match_stats, ["digest"], "left").select(
        "doc_id",
        "digest",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, preserving all input columns."""
    results = detect_contamination(docs, benchmark, window_words, min_hit_percent)
    contaminated_digests = materialize(
        results.filter("contaminated").select("digest").distinct(), "tainted"
    )
    return join_on_digest(docs, contaminated_digests, "anti").select("doc.*")


def _winnow(
    words: TokenizedBatch, hashes: np.ndarray, span: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, position and hash of the minimum n-gram per ``span``-word window."""
    ngram_size = span // 2 + 1
    ngrams = ngram_hashes(hashes, ngram_size)
    n_windows = np.maximum(words.counts - span + 1, 0)
    min_positions = sliding_window_argmin(ngrams, span - ngram_size + 1)[
        ranges(words.bounds[:-1], n_windows)
    ]
    run_starts, _ = runs(min_positions)
    positions = min_positions[run_starts]
    return (
        parent_indices(n_windows)[run_starts],
        positions,
        mix64(ngrams[positions], seed=span).view(np.int64),
    )


def _add_context_words(
    words: TokenizedBatch,
    text: np.ndarray,
    at: np.ndarray,
    fingerprint: np.ndarray,
    window_words: int,
) -> pa.Array:
    """Group fingerprints by text and attach up to one window of context words on each side."""
    order = np.argsort(text, kind="stable")
    text = text[order]
    at = at[order]
    fingerprint = fingerprint[order]
    vocabulary = words.vocabulary.cast(pa.binary()).view(pa.string())
    n_left = np.minimum(at - words.bounds[text], window_words - 1)
    n_right = np.minimum(words.bounds[text + 1] - at, window_words)
    left_context = vocabulary.take(words.codes[-ranges(1 - at, n_left)])
    right_context = vocabulary.take(words.codes[ranges(at, n_right)])
    fingerprint_batch = pa.record_batch(
        {
            "fingerprint": fingerprint,
            "at": at - words.bounds[text],
            "before": build_list_array(left_context, lengths_to_offsets(n_left)),
            "onward": build_list_array(right_context, lengths_to_offsets(n_right)),
        }
    )
    return build_list_array(
        fingerprint_batch.to_struct_array(),
        np.searchsorted(text, np.arange(len(words.bounds))),
    )


def _build_benchmark_fingerprints(benchmark: DataFrame, window_words: int) -> DataFrame:
    scanned = benchmark.select("item_id", "text").mapInArrow(
        partial(_fingerprint_benchmark_batches, window_words),
        build_output_schema(
            benchmark,
            "item_id",
            f"needed bigint, span bigint, prints array<{_FINGERPRINT_SCHEMA}>",
        ),
    )
    return (
        scanned.select("item_id", "needed", "span", F.inline("prints"))
        .groupBy("fingerprint", "before", "onward", "needed", "span")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _fingerprint_benchmark_batches(
    window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fingerprint benchmark items.

    The span of a short item is rounded down to a power of two, so documents need only a few
    winnowing passes.
    """
    for batch in split_batches_by_size(batches, "text"):
        min_match_words = np.minimum(
            split_words(batch["text"], NON_ALPHANUMERIC).counts, window_words
        )
        spans = np.where(
            min_match_words < window_words,
            (1 << np.frexp(min_match_words)[1]) >> 1,
            min_match_words,
        )
        for span in np.unique(spans[spans > 0]).tolist():
            mask = spans == span
            words = split_words(batch["text"].filter(mask), NON_ALPHANUMERIC)
            fingerprints = _add_context_words(
                words, *_winnow(words, words.hashes(), span), window_words
            )
            item_ids = batch["item_id"].filter(mask)
            yield pa.record_batch(
                {
                    "item_id": item_ids,
                    "needed": min_match_words[mask],
                    "span": spans[mask],
                    "prints": fingerprints,
                }
            )


def _build_prefilter(benchmark_fingerprints: DataFrame) -> np.ndarray:
    blocks = (
        benchmark_fingerprints.select(
            F.pmod("fingerprint", F.lit(SIEVE_BITS)).cast("int").alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, bit & 63))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(SIEVE_BITS // 64, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _fingerprint_document_batches(
    spans: list[int],
    window_words: int,
    sieve: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        hashes = words.hashes()
        passes = [_winnow(words, hashes, span) for span in spans or [window_words]]
        text_indices, positions, fingerprints = map(np.concatenate, zip(*passes))
        bit_indices = fingerprints % SIEVE_BITS
        mask = ((sieve.value[bit_indices >> 6] >> (bit_indices & 63)) & 1) == 1
        candidates = _add_context_words(
            words, text_indices[mask], positions[mask], fingerprints[mask], window_words
        )
        columns = {"n_words": words.counts, "prints": candidates}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "digest": batch["digest"]} | columns
        )


def _extend_hits(scanned: DataFrame, benchmark_fingerprints: DataFrame) -> DataFrame:
    """Extend fingerprint matches in both directions and keep those that cover a full window."""
    doc_fingerprints = (
        scanned.filter(F.size("prints") > 0)
        .dropDuplicates(["digest"])
        .select("digest", F.inline("prints"))
    )
    item_fingerprints = benchmark_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    return (
        lookup(doc_fingerprints, item_fingerprints, ["fingerprint"])
        .withColumn(
            "start", F.col("at") - _common_prefix_length("before", "item_before")
        )
        .withColumn("end", F.col("at") + _common_prefix_length("onward", "item_onward"))
        .filter(F.col("end") - F.col("start") >= F.col("needed"))
        .select("digest", "start", "end", "item_ids")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    item_ids = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    return (
        merge_overlapping_spans(matches, item_ids.alias("item_ids"))
        .groupBy("digest")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(item_ids).alias("item_ids"),
            collect_sorted_spans(),
        )
    )
