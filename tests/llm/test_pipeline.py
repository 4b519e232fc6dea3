import random
from pathlib import Path

import pyarrow as pa
import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from fleetsift.storage.folders import materialize
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    check_passthrough_and_collect,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

RNG = random.Random(12)
PASSAGE = generate_text(RNG, 70)
ITEM = generate_text(RNG, 20)
CLEAN_TEXTS = {n: generate_text(RNG, 150) for n in range(12)}


def corpus(spark, texts: list[tuple]):
    docs = [
        (doc_id, text, f"source {(doc_id or 0) % 2}", len(text or ""))
        for doc_id, text in texts
    ]
    int_type, string_type = pa.int64(), pa.string()
    return with_conflicting_columns(
        table(
            spark,
            docs,
            doc_id=int_type,
            text=string_type,
            source=string_type,
            n_chars=int_type,
        )
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Write a corpus with content for each stage to remove, and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    low_quality = {
        n: generate_text(RNG, 80).replace(" ", "### ") for n in range(20, 28)
    }
    duplicates = {30: CLEAN_TEXTS[0], 31: apply_random_edits(RNG, CLEAN_TEXTS[1], 2)}
    overlapping = {
        n: f"{generate_text(RNG, 100)} {n}{PASSAGE}{n % 10}" for n in (40, 41)
    }
    contaminated = {50: f"{generate_text(RNG, 100)} {ITEM}"}
    texts = [
        *(CLEAN_TEXTS | low_quality | duplicates | overlapping | contaminated).items(),
        (2, CLEAN_TEXTS[2]),
        (60, None),
    ]
    labels = [(n, 1) for n in range(8)] + [(n, 0) for n in range(20, 26)]
    tables = {
        "documents": corpus(spark, texts),
        "labels": table(spark, labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": table(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string()),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return corpus_dir


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    mixed_rows = rows(run(spark, str(folder)), "doc_id", "text", "n_chars", "mix_epoch")
    assert len(mixed_rows) == len(set(mixed_rows))
    texts = {doc_id: text for doc_id, text, _, _ in mixed_rows}
    assert texts.keys() == {*CLEAN_TEXTS, 40, 41}
    assert CLEAN_TEXTS.items() <= texts.items()
    assert texts[40].endswith(" 400") and texts[41].endswith(" 411")
    assert all(n_chars == len(text) for _, text, n_chars, _ in mixed_rows)
    sampled_tokens, available_tokens = (
        sum(map(len, map(words, t)))
        for t in ([r[1] for r in mixed_rows], texts.values())
    )
    assert sampled_tokens == pytest.approx(1.5 * available_tokens, rel=0.05)


@pytest.mark.parametrize(
    "name, stage", PIPELINE_STAGES, ids=[name for name, _ in PIPELINE_STAGES]
)
def test_stage_handles_edge_case_rows(spark, folder, name, stage):
    long_text = generate_text(random.Random(1), 40_000)
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (70, "said twice"),
        (70, "said twice"),
    ]
    docs_df = corpus(spark, texts)
    result_df = materialize(stage(spark, docs_df, str(folder)), "stage")
    if name == "source_mix":
        sampled_docs = set(rows(result_df, "doc_id", "text"))
        assert sampled_docs == {(doc_id, text) for doc_id, text in texts if words(text)}
    else:
        expected = {"quality_rules": [(None, long_text)], "near_dedup": texts[:-1]}.get(
            name, texts
        )
        assert_same_rows(
            [row[:2] for row in check_passthrough_and_collect(result_df, docs_df)],
            expected,
        )


@pytest.mark.parametrize("stage", [stage for _, stage in PIPELINE_STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, corpus(spark, []), str(folder)).collect() == []
