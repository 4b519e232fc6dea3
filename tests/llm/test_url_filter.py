import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetsift.llm.bloom_cascade import build_bloom_cascade
from fleetsift.llm.queries import URL_RULES
from fleetsift.llm.url_filter import (
    drop_blocked,
    build_keyword_blocklist,
    evaluate_urls,
)
from tests.compare import assert_same_rows, rows, values
from tests.llm.corpora import (
    pages,
    check_passthrough_and_collect,
    uses_python_udf,
    table,
)

LONG_PATH = "/es/" + "x" * 200_000
LONG_HOST = "ads." * 100_000 + "bad.com"

# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (
        "HTTP://WWW.Example.ORG/es/1?q=/en/",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    (
        f"ftp://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("http://a.bad.com/fr/", "a.bad.com", "/fr/", "com/fr/", "allow"),
    ("http://a.bad.com/en/", "a.bad.com", "/en/", None, "block"),
    (f"http://{LONG_HOST}", LONG_HOST, "", None, "block"),
    ("http://notbad.com/en/", "notbad.com", "/en/", None, "allow"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    ("x://tie.net/a://org/\n", "tie.net", "/a://org/\n", "tie.net/a", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture
def lists(spark):
    edge_case_rules = [
        ("tie.net", "/a", "allow"),
        ("TIE.net", "/a", "block"),
        (None, "/", "block"),
    ]
    string_type = pa.string()
    rules_df = table(
        spark,
        [*URL_RULES, *edge_case_rules],
        host=string_type,
        path=string_type,
        verdict=string_type,
    )
    return rules_df, table(
        spark, [("Bad.com",), ("bad.com",), (None,)], domain=string_type
    )


def keys(spark, *range_args: int):
    return spark.range(*range_args).select(F.col("id").cast("string").alias("key"))


def test_bloom_cascade_is_exact_on_universe_despite_filter_false_positives(spark):
    universe_df = keys(spark, 30_000)
    cascade = build_bloom_cascade(
        keys(spark, 0, 40_000, 37), universe_df, false_positive_rate=1 / 16
    )
    assert len(cascade.filters) >= 3 and cascade.n_bytes < 3000
    matched_keys = values(universe_df.filter(cascade.contains(F.col("key"))), "key")
    assert matched_keys == sorted(map(str, range(0, 30_000, 37)))


def test_bloom_cascade_raises_when_max_bytes_exceeded(spark):
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_bloom_cascade(keys(spark, 1000), keys(spark, 1000), max_bytes=100)


def test_verdict_uses_longest_matching_rule_then_falls_back_to_blocklist(spark, lists):
    cases = [*enumerate(CASES), (None, CASES[0]), (0, CASES[0])]
    df = pages(spark, [(page_id, case[0], None) for page_id, case in cases])
    verdicts_df = evaluate_urls(df, *lists)
    assert not uses_python_udf(verdicts_df)
    assert "Join" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        rows(verdicts_df.drop("listed_domain")),
        [(page_id, *case[1:]) for page_id, case in cases],
    )
    allowed = [
        (page_id, case[0], None) for page_id, case in cases if case[-1] == "allow"
    ]
    assert_same_rows(
        check_passthrough_and_collect(drop_blocked(df, *lists), df), allowed
    )


def test_keyword_blocklist_matches_whole_words_in_domain(spark):
    urls = (
        "http://m.big-casino.example/",
        "http://roads.example/",
        "http://x.example/casino",
        None,
    )
    blocklist_df = build_keyword_blocklist(
        pages(spark, [(1, url, None) for url in (*urls, f"://{LONG_HOST}")])
    )
    assert values(blocklist_df, "domain") == ["ads.bad.com", "big-casino.example"]


def test_handles_empty_pages_rules_and_blocklist(spark, lists):
    assert evaluate_urls(pages(spark, []), *lists).collect() == []
    single_page_df = pages(spark, [(1, "http://bad.com/de/", "")])
    assert values(
        evaluate_urls(single_page_df, *(df.limit(0) for df in lists)), "verdict"
    ) == ["allow"]
