import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from fleetsift.llm import prefix_doubling, queries, suffix_dedup
from fleetsift.llm.suffix_dedup import remove_repeated_spans, repeated_spans
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    check_passthrough_and_collect,
    generate_text,
)


def expected_rows(docs: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, size, repeated spans, remaining bytes) by counting all `length`-byte n-grams."""
    texts = [(text or "").encode() for _, text in docs]
    ngram_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if ngram_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, masked in zip(text, removal_mask) if not masked),
            )
        )
    return result


def actual_rows(spark, docs: list[tuple], length: int) -> list[tuple]:
    result = repeated_spans(documents(spark, docs), length).collect()
    return [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result
    ]


def test_repeated_spans_match_brute_force(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 300)
    long_text = generate_text(rng, 30_000)
    digits = "".join(rng.choices("0123456789", k=1000))
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, 20)}"
        for _ in range(25)
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 12)) for _ in range(15)]
    texts += [
        f"a{digits[:199]}b",
        f"c{digits[:199]}d",
        f"e{digits[200:400]}f",
        digits[200:400],
    ]
    texts += [
        digits[400:550],
        digits[550:700],
        digits[400:700],
        digits[700:899],
        digits[700:899],
    ]
    texts += ["a" * 200, "b" * 201, "cd" * 100 + "c", "ef" * 101, "so " * 900]
    texts += [long_text, long_text[55_000:61_000], *EDGE_CASE_TEXTS]
    duplicate_row = 7, generate_text(rng, 50)
    docs = [*enumerate(texts), (None, passage), duplicate_row, duplicate_row]
    assert_same_rows(actual_rows(spark, docs, 200), expected_rows(docs, 200))


@pytest.mark.parametrize("length", [3, 21])
def test_segmentation_and_skew_handling_do_not_change_results(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "SEGMENT_BYTES", 37)
    monkeypatch.setattr(prefix_doubling, "RUN_LIMIT", 4)
    monkeypatch.setattr(prefix_doubling, "HEAVY_BUCKET_PIECES", 3)
    monkeypatch.setattr(prefix_doubling, "MAX_HEAVY_BUCKETS", 1)
    rng = random.Random(length)
    alphabet = "aaab" if length > 10 else "abcdefghijklmnopqrstuvwxyzäöü0123456789"
    docs = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 300)))) for n in range(30)
    ]
    assert_same_rows(actual_rows(spark, docs, length), expected_rows(docs, length))


def test_removal_leaves_no_partial_utf8_characters(spark):
    # In UTF-8, é and è share their first byte; é and ũ share their second.
    docs = [(1, "aé0123456789éb"), (2, "cũ0123456789èd"), (3, None), (4, "é")]
    df = documents(spark, docs)
    actual = check_passthrough_and_collect(remove_repeated_spans(df, min_bytes=10), df)
    assert_same_rows(actual, [(1, "ab"), (2, "cd"), (3, None), (4, "é")])


def test_query_matches_brute_force(spark, small_corpus):
    docs = rows(queries.read_table(spark, small_corpus, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected_rows(docs, 200)
    ]
    assert rows(queries.suffix_dedup(spark, small_corpus)) == expected


def test_empty_input_returns_no_rows(spark):
    assert repeated_spans(documents(spark, [])).collect() == []
