import math
import pickle
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from fleetsift.llm import queries
from fleetsift.llm.kernels.maxent import (
    BRANCHING_FACTOR,
    CONTEXT_OFFSETS,
    NUM_SLOTS,
    MaxEntModel,
    scatter_subtract_rows,
)
from fleetsift.llm.language_model import (
    load_language_model,
    save_language_model,
    score_texts,
    train_language_model,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower, generate_text, words


def tokens(text: str | None) -> list[str | None]:
    return [*words(lower(text)), None]


def expected_unigram_rows(docs: list[tuple], train_docs: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train_docs for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    doc_freqs = [
        (doc_id, [counts[token] for token in tokens(text)]) for doc_id, text in docs
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((c + 0.1) / total) for c in freqs),
        )
        for doc_id, freqs in doc_freqs
    ]


def test_slot_probabilities_sum_to_one_for_random_weights():
    rng = np.random.default_rng(5)
    priors = rng.dirichlet(np.ones(NUM_SLOTS))
    model = MaxEntModel(
        rng.normal(size=(64, BRANCHING_FACTOR)).astype(np.float32), priors
    )
    history = rng.integers(
        2**63, size=(len(CONTEXT_OFFSETS), 1), dtype=np.uint64
    ).repeat(NUM_SLOTS, axis=1)
    lift = model.log10_lift(history, np.arange(NUM_SLOTS))
    assert (priors * 10**lift).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("n_rows", [1, 50, 5000])
def test_scatter_subtract_rows_is_bitwise_equal_to_numpy_subtract_at(n_rows):
    rng = np.random.default_rng(5)
    table, updates = (
        rng.normal(size=(n, BRANCHING_FACTOR)).astype(np.float32) for n in (n_rows, 300)
    )
    row_indices = rng.integers(n_rows, size=len(updates))
    expected = table.copy()
    np.subtract.at(expected, row_indices, updates)
    scatter_subtract_rows(table, row_indices, updates)
    assert table.tobytes() == expected.tobytes()


def test_learn_counts_every_feature_occurrence_in_unpickled_array():
    rng = np.random.default_rng(5)
    weights, feature_counts = pickle.loads(
        pickle.dumps((np.zeros((64, BRANCHING_FACTOR), "f4"), np.zeros(64)))
    )
    history = rng.integers(2**63, size=(len(CONTEXT_OFFSETS), 100), dtype=np.uint64)
    model = MaxEntModel(weights, np.full(NUM_SLOTS, 1 / NUM_SLOTS))
    slots = np.full(100, 7)
    model.learn(history, slots, feature_counts)
    assert feature_counts.sum() == 2 * history.size
    assert (model.log10_lift(history, slots) > 0).all()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_corpus):
    docs = rows(queries.read_table(spark, sample_corpus, "documents"), "doc_id", "text")
    train_docs = [doc for doc in docs if crc32(str(doc[0]).encode()) % 10]
    scored_rows = queries.language_model_scores(spark, sample_corpus).collect()
    unigram_rows = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_same_rows(unigram_rows, expected_unigram_rows(docs, train_docs))
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokens(text)) for _, text in train_docs)
    }
    held_out = [row for row in scored_rows if row.held_out]
    assert len(held_out) == len(docs) - len(train_docs)
    assert sum(row.score > row.base_score for row in held_out) >= 0.9 * len(held_out)


def test_reloaded_model_captures_word_order_and_rare_word_counts(spark, tmp_path):
    rng = random.Random(5)
    ordered_text = " ".join(f"w{n}" for n in range(40))
    train_docs = [(n, f"{ordered_text} {generate_text(rng, 10)}") for n in range(60)]
    train_docs += (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(7, generate_text(rng, 100_000))]
        + train_docs[:1]
    )
    docs = [
        *train_docs,
        (-1, ordered_text),
        (-2, " ".join(ordered_text.split()[::-1])),
        (-3, "unseen"),
    ]
    model = train_language_model(
        documents(spark, train_docs), steps=2, frequent_words=200
    )
    save_language_model(model, str(tmp_path))
    model = load_language_model(spark, str(tmp_path))
    assert len(model.lexicon["hash"]) <= 200 < model.n_distinct
    scored_rows = score_texts(documents(spark, docs), model).collect()
    assert_same_rows(
        [row[:4] for row in scored_rows], expected_unigram_rows(docs, train_docs)
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[-1] > scores[-2] + 20
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_trained_on_empty_corpus_gives_neutral_scores(spark):
    model = train_language_model(documents(spark, []), steps=1)
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert row == pytest.approx((1, 3, 0, 0, 0, 1), abs=1e-6)
