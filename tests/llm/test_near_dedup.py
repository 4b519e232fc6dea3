import random

import numpy as np
import pytest

from fleetsift.llm import similarity
from fleetsift.llm.banding import LSHBanding
from fleetsift.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.compare import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    nulls_last,
    check_passthrough_and_collect,
    generate_text,
)


def expected_rows(docs: list[tuple]) -> list[tuple]:
    labels = corpora.brute_force_cluster_labels([text for _, text in docs])
    result = []
    for (doc_id, text), cluster in zip(docs, labels):
        canonical_id = min(
            (doc[0] for doc, label in zip(docs, labels) if label == cluster),
            key=nulls_last,
        )
        result.append(
            (doc_id, len(corpora.shingles(text)), canonical_id, doc_id == canonical_id)
        )
    return result


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(3)
    original = generate_text(rng, 120)
    long_text = generate_text(rng, 120_000)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    numeric_texts = [" ".join(map(str, range(n))) for n in (44, 34, 26)]
    texts = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(80)]
    texts += [
        *edit_chain,
        *numeric_texts,
        long_text,
        apply_random_edits(rng, long_text, 900),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        original.upper(),
        original.replace(" ", "\t\n"),
        "ONE",
        "one two",
        "one  Two",
    ]
    rng.shuffle(texts)
    unrelated_text = generate_text(rng, 30)
    edge_case_docs = [
        (None, original),
        (None, unrelated_text),
        (None, unrelated_text),
        (-5, edit_chain[3]),
        (-5, edit_chain[3]),
    ]
    return [*enumerate(texts), *edge_case_docs, (0, generate_text(rng, 9))]


def test_clusters_match_brute_force_pairwise_comparison(spark, docs):
    assert_same_rows(rows(near_duplicates(documents(spark, docs))), expected_rows(docs))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, docs):
    labels = corpora.brute_force_cluster_labels([text for _, text in docs])
    groups = [
        [doc for doc, label in zip(docs, labels) if label == cluster]
        for cluster in set(labels)
    ]
    expected = [min(group, key=lambda doc: nulls_last(doc[0])) for group in groups]
    df = documents(spark, docs)
    assert_same_rows(
        check_passthrough_and_collect(drop_near_duplicates(df), df), expected
    )


def test_finds_all_duplicates_when_texts_share_one_lsh_bucket(spark, docs, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_SHINGLES", 500)
    single_bucket_config = similarity.SimilarityConfig(
        5,
        0.75,
        LSHBanding(1, 1),
        lambda _, sizes, length: np.zeros((len(sizes), length), np.uint64),
    )
    short_docs = [doc for doc in docs if len(doc[1] or "") < 10_000]
    result_df = near_duplicates(documents(spark, short_docs), single_bucket_config)
    assert_same_rows(rows(result_df), expected_rows(short_docs))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
