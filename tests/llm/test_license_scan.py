import random

import pytest

from fleetsift.llm import queries
from fleetsift.llm.license_scan import MAX_MISS_RATE, scan_licenses, tune_window_banding
from fleetsift.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from tests.compare import assert_same_rows, rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    uses_python_udf,
    shingles,
)


def licenses(result_df) -> list[tuple]:
    return [(row.doc_id, tuple(row.licenses)) for row in result_df.collect()]


@pytest.mark.parametrize("stride, size", [(1, 1), (4, 3), (32, 17), (1024, 513)])
def test_window_banding_meets_miss_bound_at_worst_case_similarity(stride, size):
    min_similarity = 0.75 * size / (3 * stride + 0.25 * size)
    assert (
        tune_window_banding(stride, size, 0.75, MAX_MISS_RATE).miss_probability(
            min_similarity
        )
        <= MAX_MISS_RATE
    )


def test_detects_each_template_at_any_offset_without_matching_similar_licenses(spark):
    rng = random.Random(10)
    cases = [
        (
            f"{generate_text(rng, rng.randint(0, 70))}\n{text.upper()} {generate_text(rng, rng.randint(0, 9))}",
            name,
        )
        for name, text in LICENSE_TEMPLATES
    ]
    mit_notice = "Released under\n * the MIT License."
    cases += [
        (f"{generate_text(rng, 100_000)} {mit_notice}", "MIT"),
        (f"{mit_notice} Licensed under CC BY 4.0", "CC-BY-4.0", "MIT"),
        ("all rights were reserved under the MIT license plate",),
        *((text,) for text in EDGE_CASE_TEXTS),
    ]
    docs = [*enumerate(cases), (None, cases[1]), (0, cases[0])]
    result_df = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (text, *_) in docs])
    )
    assert not uses_python_udf(result_df)
    assert_same_rows(
        licenses(result_df), [(doc_id, tuple(names)) for doc_id, (_, *names) in docs]
    )


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(11)
    templates = [
        LicenseTemplate(f"made-up-{n}", generate_text(rng, n))
        for n in (24, 37, 70, 140)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 300))} {apply_random_edits(rng, text, rng.randint(0, 8))} end"
        for _, text in rng.choices(templates, k=60)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        containments = [
            len(shingles(text) & shingles(t.text)) / len(shingles(t.text))
            for t in templates
        ]
        expected += [
            (doc_id, t.license, score)
            for t, score in zip(templates, containments)
            if score >= 0.75
        ]
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), [*templates, LicenseTemplate("none", "?")]
    )
    notices_df = result_df.selectExpr("doc_id", "inline(notices)")
    assert_same_rows(rows(notices_df, "doc_id", "license", "containment"), expected)
    assert 10 < len(expected) < 50


def test_query_detects_notices_in_sample_corpus(spark, sample_corpus):
    license_by_notice = {
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Released under the MIT License": "MIT",
    }
    texts = dict(
        rows(queries.read_table(spark, sample_corpus, "documents"), "doc_id", "text")
    )
    for doc_id, detected in rows(
        queries.license_notices(spark, sample_corpus), "doc_id", "licenses"
    ):
        text = texts.pop(doc_id)
        assert {
            name for notice, name in license_by_notice.items() if notice in text
        } <= set(detected.split(","))
        assert not detected or "icense" in text or "rights reserved" in text
    assert not texts


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert values(scan_licenses(documents(spark, [(1, "a b")]), []), "licenses") == [[]]
