import random
import re

import pyarrow as pa
import pytest

from fleetsift.llm import decontamination
from fleetsift.llm.decontamination import detect_contamination, drop_contaminated
from tests.compare import assert_same_rows, values
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    check_passthrough_and_collect,
    generate_text,
)


def benchmark(spark, items: list[tuple]):
    return corpora.with_conflicting_columns(
        corpora.table(spark, items, item_id=pa.int64(), text=pa.string())
    )


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.lower(text)))


def expected_row(doc: tuple, items: list[tuple]) -> tuple:
    doc_tokens = split(doc[1])
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, split(text)) for item_id, text in items if split(text)
    ):
        ngram_size = min(len(item_tokens), 13)
        ngrams = {
            item_tokens[start : start + ngram_size]
            for start in range(len(item_tokens) - ngram_size + 1)
        }
        for start in range(len(doc_tokens)):
            if doc_tokens[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        doc_tokens
    )
    return (
        doc[0],
        len(doc_tokens),
        len(matched_positions),
        tuple(sorted(matched_item_ids - {None})),
        contaminated,
    )


@pytest.fixture(scope="module")
def tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(6)
    texts = [f"q{n} {generate_text(rng, n - 1)}" for n in (*range(1, 16), 40, 60)]
    texts += [f"{texts[-1]} longer", "la " * 30, "?!", None]
    items = [
        *enumerate(texts),
        (3, "the same id"),
        (None, "an item without id"),
        (16, texts[16]),
    ]

    def sample_excerpt() -> str:
        tokens = (rng.choice(items)[1] or "").split(" ")
        start = rng.choice([0, 0, 1, len(tokens) // 2])
        return rng.choice([" ", ", ", "\n_"]).join(
            tokens[start:][: rng.choice([12, 13, 14, 99])]
        )

    docs = [
        f"{generate_text(rng, rng.choice([0, 300]))} {sample_excerpt()} {sample_excerpt()}"
        for _ in range(150)
    ]
    docs += [f"{texts[12]} {generate_text(rng, n)}" for n in (247, 248)]
    docs += [
        *EDGE_CASE_TEXTS,
        "LA " * 12,
        "LA " * 50,
        f"{generate_text(rng, 90_000)} {texts[15]}",
    ]
    return [*enumerate(docs), (None, texts[14]), (0, texts[13]), (0, texts[13])], items


@pytest.mark.parametrize("sieve_bits", [64, decontamination.SIEVE_BITS])
def test_detects_all_ngram_matches_regardless_of_prefilter_size(
    spark, tables, monkeypatch, sieve_bits
):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", sieve_bits)
    docs, items = tables
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in detect_contamination(
            documents(spark, docs), benchmark(spark, items)
        ).collect()
    ]
    assert_same_rows(actual, [expected_row(doc, items) for doc in docs])


def test_drops_only_contaminated_rows(spark, tables):
    docs, items = tables
    df = documents(spark, docs)
    clean_rows = check_passthrough_and_collect(
        drop_contaminated(df, benchmark(spark, items)), df
    )
    assert_same_rows(
        clean_rows, [doc for doc in docs if not expected_row(doc, items)[-1]]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert values(
        detect_contamination(documents(spark, [(1, "a")]), benchmark(spark, [])),
        "n_hit",
    ) == [0]
