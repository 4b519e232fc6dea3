"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.corpus import build_output_schema
from fleetsift.llm.decision_list import Rule, learn_rules
from fleetsift.llm.kernels.ragged import split_batches_by_size
from fleetsift.llm.kernels.statistics import STATISTIC_NAMES, compute_text_statistics
from fleetsift.storage.folders import working_tables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 50_000

# Features available to the rules, as (numerator, denominator). Ratios normalize for text length.
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> list[Rule]:
    """Learn rules that identify documents whose ``quality`` label is 0 rather than 1.

    Rules are fitted on a seeded sample of at most ``max_examples`` labelled documents, and only the
    sample's features are collected to the driver. Documents shorter than ``MIN_WORDS`` are excluded
    because they are rejected anyway. Label rows containing a null are ignored. Multiple labels for
    one id are resolved by majority vote, with ties counted as good. Returns an empty list unless
    both classes are present.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    with working_tables(docs.sparkSession, "examples") as store:
        labelled = store(
            labels.filter(F.col("quality").isNotNull())
            .groupBy("doc_id")
            .agg((F.avg(F.col("quality").cast("int")) < 0.5).alias("is_bad"))
            .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        )
        # Downsample first to keep the sort small; oversampling by 2x leaves more than enough rows.
        fraction = 2 * max_examples / max(labelled.count(), 1)
        downsampled = labelled.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        sample = store(downsampled.orderBy(sample_hash, "doc_id").limit(max_examples))
        texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        features = F.struct(
            *(value.alias(name) for name, value in _feature_columns().items())
        )
        examples = (
            _with_text_statistics(texts, F.struct("doc_id", "is_bad"))
            .filter(F.col("n_words") >= MIN_WORDS)
            .groupBy("row.doc_id", "row.is_bad")
            .agg(F.min(features).alias("features"))
            .select(sample_hash.alias("draw"), "is_bad", "features.*")
            .toArrow()
            .sort_by("draw")
        )
    feature_arrays = {name: examples[name].to_numpy() for name in RATIO_FEATURES}
    return learn_rules(feature_arrays, examples["is_bad"].to_numpy())


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the text statistics and ``base_failed, rule, kept`` for every row.

    Words are delimited by ASCII whitespace. A text fails the base rules if it has fewer than
    ``MIN_WORDS`` words, or if more than ``MAX_REPEAT_PERCENT`` of them are in repeated trigrams.
    ``rule`` describes the first matching learned rule, and ``kept`` is true if the text passes the
    base rules and matches no learned rule. Null or empty text has all-zero statistics and fails.
    Rows are evaluated independently, on their full text and without a shuffle, so null ids and
    duplicate rows are allowed. Other columns are ignored, and empty input gives an empty result.
    """
    evaluated = _apply_quality_rules(
        _with_text_statistics(docs, F.struct("doc_id")), rules
    )
    return evaluated.select(
        "row.doc_id", *STATISTIC_NAMES, "base_failed", "rule", "kept"
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return (
        _apply_quality_rules(_with_text_statistics(docs, F.struct("*")), rules)
        .filter("kept")
        .select("row.*")
    )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Compile the decision list into a single CASE WHEN expression over the text statistics."""
    features = _feature_columns()
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def _feature_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }


def _apply_quality_rules(stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    rule_columns = {
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        "rule": first_matching_rule(rules),
    }
    passes_rules = ~F.col("base_failed") & F.col("rule").isNull()
    return stats.withColumns(rule_columns).withColumn("kept", passes_rules)


def _with_text_statistics(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return the ``passthrough`` struct as column ``row``, followed by the text statistics."""
    packed = docs.select(passthrough.alias("row"), "text")
    extra_fields = ", ".join(f"{name} bigint" for name in STATISTIC_NAMES)
    return packed.mapInArrow(
        _compute_batch_statistics, build_output_schema(packed, "row", extra_fields)
    )


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        yield pa.record_batch(
            {"row": batch["row"]} | compute_text_statistics(batch["text"])
        )
