import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetsift.llm import queries
from fleetsift.llm.decision_list import Condition, Rule, learn_rules
from fleetsift.llm.kernels.statistics import compute_text_statistics
from fleetsift.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    check_passthrough_and_collect,
    generate_text,
    table,
    words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def base_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(st.none() | st.text("aA#😀  \n\r", max_size=40), min_size=1, max_size=5)
)
@settings(deadline=None)
def test_text_statistics_match_python_reference(texts):
    actual = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(actual[name].tolist() for name in BASE_METRIC_COLUMNS))) == list(
        map(base_statistics, texts)
    )


def test_learn_rules_recovers_ground_truth_from_noisy_labels():
    rng = np.random.default_rng(4)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.02))
    predictions = np.any([rule.covers(features) for rule in rules], axis=0)
    assert (predictions == true_labels).mean() > 0.99
    assert len(rules) <= 4


def test_threshold_tightens_when_later_rule_covers_borderline_examples():
    examples = (
        [(0, 0, False)] * 30 + [(10, 0, True)] * 30 + [(0, 1, True), (1, 1, True)] * 9
    )
    a, b, labels = map(np.array, zip(*examples))
    assert list(map(str, learn_rules({"a": a, "b": b}, labels))) == ["a > 5", "b > 0.5"]


def test_constant_feature_yields_no_rules():
    assert learn_rules({"a": np.ones(30)}, np.arange(30) % 2 == 0) == []


def test_rules_from_bounded_sample_generalize_to_held_out_labels(spark, sample_corpus):
    docs_df, labels_df = (
        queries.read_table(spark, sample_corpus, t) for t in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    rules = learn_quality_rules(
        docs_df, labels_df.filter(~is_held_out), max_examples=220
    )
    evaluated_df = (
        evaluate_quality(docs_df, rules)
        .join(labels_df.filter(is_held_out), "doc_id")
        .filter("n_words >= 50")
    )
    outcomes = rows(evaluated_df, "kept", "quality")
    assert sum(kept == bool(quality) for kept, quality in outcomes) >= 0.97 * len(
        outcomes
    )
    assert rules == learn_quality_rules(
        docs_df.repartition(2), labels_df.filter(~is_held_out), 220
    )


def test_query_reports_base_statistics(spark, small_corpus):
    docs = rows(queries.read_table(spark, small_corpus, "documents"), "doc_id", "text")
    actual = rows(queries.quality_rules(spark, small_corpus))
    assert [row[:6] for row in actual] == [
        (doc_id, *base_statistics(text)) for doc_id, text in docs
    ]
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual)


def test_applies_base_rules_then_first_matching_rule(spark):
    numbers = [str(n) for n in range(100)]
    long_text = generate_text(random.Random(4), 150_000)
    passing_texts = [
        " ".join(numbers[:50]),
        " ".join(["x"] * 50 + numbers[:50]),
        long_text,
    ]
    failing_texts = [
        " ".join(numbers[:49]),
        " ".join(["x"] * 51 + numbers[:50]),
        "# ".join(numbers),
    ]
    docs = [
        *enumerate([*passing_texts, *failing_texts, *EDGE_CASE_TEXTS]),
        (None, passing_texts[0]),
        (0, passing_texts[0]),
    ]
    rules = [
        Rule((Condition("symbols_per_word", True, threshold),))
        for threshold in (0.5, 0.1)
    ]
    df = documents(spark, docs)
    actual = check_passthrough_and_collect(drop_low_quality(df, rules), df)
    assert_same_rows(actual, [doc for doc in docs if doc[1] in passing_texts])
    rule_matches_df = evaluate_quality(df, rules).filter("rule IS NOT NULL")
    assert rows(rule_matches_df, "doc_id", "base_failed", "rule") == [
        (5, False, str(rules[0]))
    ]


def test_unusable_labels_and_empty_input_yield_no_rules(spark):
    docs_df = documents(
        spark, [(1, generate_text(random.Random(1), 80))] * 2 + [(None, "x"), (2, None)]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (None, 0), (1, None), (9, 0)]
    labels_df = table(spark, label_rows, doc_id=pa.int64(), quality=pa.int32())
    assert learn_quality_rules(docs_df, labels_df) == []
    assert learn_quality_rules(documents(spark, []), labels_df.limit(0)) == []
    assert evaluate_quality(documents(spark, []), []).collect() == []
