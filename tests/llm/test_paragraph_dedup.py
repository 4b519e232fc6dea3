import random
import re
from collections import defaultdict

import pytest

from fleetsift.llm.paragraph_dedup import (
    MIN_WORDS,
    PASSAGE_WORDS,
    remove_repeated_paragraphs,
    find_repeated_paragraphs,
)
from tests.compare import assert_same_rows
from tests.frames import measure_shuffle_bytes
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    nulls_last,
    check_passthrough_and_collect,
    generate_text,
)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(1)
    shared_paragraphs = [
        generate_text(rng, n) for n in (MIN_WORDS - 1, MIN_WORDS, 60, 90, 150)
    ]

    def generate_paragraph() -> str:
        if rng.random() < 0.5:
            return generate_text(rng, rng.choice([0, 5, 40]))
        return apply_random_edits(
            rng, rng.choice(shared_paragraphs), rng.choice([0, 0, 1, 2, 9])
        )

    texts = [
        "\n".join(generate_paragraph() for _ in range(rng.randint(1, 6)))
        for _ in range(40)
    ]
    repeated_text = generate_text(rng, 30)
    long_text = generate_text(rng, 100_000)
    texts += [
        *EDGE_CASE_TEXTS,
        f"{repeated_text}\n{repeated_text}",
        f"{long_text}\n{shared_paragraphs[2]}\n{apply_random_edits(rng, long_text, 50)}",
    ]
    for n_words in (PASSAGE_WORDS - 1, PASSAGE_WORDS, 130):
        passage = generate_text(rng, n_words)
        texts += [
            f"{generate_text(rng, 70)} a{n} {passage} z{n} {generate_text(rng, 70)}"
            for n in range(2)
        ]
        texts.append(passage.replace(" ", "\n"))
    texts += ["la\n" * 200, "la\n" * 60, "only here\n" * 90]
    duplicate_row = 99, generate_text(rng, 75)
    return [
        *enumerate(texts),
        (None, f"{repeated_text}\nend"),
        duplicate_row,
        duplicate_row,
    ]


def expected_paragraph_rows(docs: list[tuple]) -> list[tuple]:
    sorted_docs = sorted(set(docs), key=lambda doc: nulls_last(doc[0]))
    lines = {doc: (doc[1] or "").split("\n") for doc in sorted_docs}
    positions = [(doc, idx) for doc in sorted_docs for idx in range(len(lines[doc]))]
    positions = [
        (doc, idx)
        for doc, idx in positions
        if len(corpora.words(lines[doc][idx])) >= MIN_WORDS
    ]
    labels = corpora.brute_force_cluster_labels(
        [lines[doc][idx] for doc, idx in positions]
    )
    result = []
    for doc in docs:
        line_labels = [
            (idx, label)
            for (source_doc, idx), label in zip(positions, labels)
            if source_doc == doc
        ]
        first_occurrences = {
            idx: positions[labels.index(label)] for idx, label in line_labels
        }
        removed = {
            idx: first[0][0]
            for idx, first in first_occurrences.items()
            if first != (doc, idx)
        }
        text = doc[1] and "\n".join(
            line for idx, line in enumerate(lines[doc]) if idx not in removed
        )
        n_repeated = sum(labels.count(label) > 1 for _, label in line_labels)
        result.append(
            (doc[0], sum(map(bool, lines[doc])), n_repeated, (*removed.items(),), text)
        )
    return result


def extract_word_runs(text: str | None) -> list[tuple]:
    """Return (words, start byte, end byte) for each n-gram of PASSAGE_WORDS words."""
    matches = list(re.finditer(rb"\S+", corpora.lower(text).encode()))
    words = [match[0] for match in matches]
    return [
        (
            tuple(words[idx : idx + PASSAGE_WORDS]),
            matches[idx].start(),
            last_match.end(),
        )
        for idx, last_match in enumerate(matches[PASSAGE_WORDS - 1 :])
    ]


def expected_rows(docs: list[tuple]) -> list[tuple]:
    paragraph_rows = expected_paragraph_rows(docs)
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, *_, text in paragraph_rows:
        for ngram, _, _ in extract_word_runs(text):
            doc_ids_by_ngram[ngram].add(doc_id)
    result = []
    for (doc_id, original), (*paragraph_fields, text) in zip(docs, paragraph_rows):
        retained_spans, removed_spans = [], []
        for ngram, start, end in extract_word_runs(text):
            if len(doc_ids_by_ngram[ngram]) > 1:
                canonical_id = min(doc_ids_by_ngram[ngram], key=nulls_last)
                spans = retained_spans if canonical_id == doc_id else removed_spans
                if spans and start <= spans[-1][1]:
                    start, _, prev_canonical_id = spans.pop()
                    canonical_id = min(canonical_id, prev_canonical_id, key=nulls_last)
                spans.append((start, end, canonical_id))
        for start, end, _ in reversed(removed_spans):
            text = (text.encode()[:start] + text.encode()[end:]).decode()
        n_removed_chars = len(original or "") - len(text or "")
        result.append(
            (
                *paragraph_fields,
                len(retained_spans + removed_spans),
                tuple(removed_spans),
                n_removed_chars,
                text,
            )
        )
    return result


def test_keeps_first_occurrence_of_each_paragraph_cluster_and_passage(spark, docs):
    actual = [
        tuple(
            tuple(map(tuple, value)) if isinstance(value, list) else value
            for value in row
        )
        for row in find_repeated_paragraphs(documents(spark, docs)).collect()
    ]
    assert_same_rows(actual, expected_rows(docs))
    assert sum(len(row[3]) for row in actual) > 20
    assert sum(len(row[5]) for row in actual) >= 5


def test_removal_modifies_only_text_column(spark):
    shared_text = generate_text(random.Random(2), 50)
    prefix = generate_text(random.Random(3), 40)
    suffix = generate_text(random.Random(4), 40)
    texts = [
        shared_text,
        f"a\n{shared_text} more\n\nb",
        shared_text,
        None,
        f"{prefix} {shared_text} {suffix}",
    ]
    df = documents(spark, enumerate(texts))
    actual = check_passthrough_and_collect(remove_repeated_paragraphs(df), df)
    assert_same_rows(
        actual,
        list(enumerate([shared_text, "a\n\nb", "", None, f"{prefix}  {suffix}"])),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_paragraphs(documents(spark, [])).collect() == []


def test_passage_removal_does_not_shuffle_unaffected_texts(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    # Use random hex words so that shuffle compression can't shrink the texts.
    texts = [rng.randbytes(12_000).hex(" ", 200) for _ in range(100)]
    passage = generate_text(rng, PASSAGE_WORDS)
    texts += [
        f"{generate_text(rng, 70)} {passage} {generate_text(rng, 70)}" for _ in range(2)
    ]
    df = documents(spark, enumerate(texts))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(find_repeated_paragraphs(df).collect())
    )
    assert len(actual) == len(texts) and [row.doc_id for row in actual if row.cuts] == [
        101
    ]
    # The paragraph step shuffles the texts twice; the passage step must not add a third shuffle.
    assert 0 < shuffle_bytes < 2.2 * sum(map(len, texts))
