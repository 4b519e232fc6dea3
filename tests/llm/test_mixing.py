import random
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetsift.llm import mixing, queries
from fleetsift.llm.mixing import allocate_documents, mix_documents, build_inventory
from fleetsift.llm.token_flow import (
    STEPS_PER_EPOCH,
    compute_capped_targets,
    solve_token_flow,
)
from tests.compare import rows
from tests.frames import get_final_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns, words


def make_docs_with_source(spark, docs: list[tuple]):
    return with_conflicting_columns(
        table(spark, docs, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def test_capped_targets_redistribute_excess_within_caps():
    sizes = {"a": 10, "b": 40, "c": 150, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        "d": 0,
    }
    assert compute_capped_targets(sizes, weights, 80, 2) == {
        "a": 20,
        "b": 40,
        "c": 20,
        "d": 0,
    }
    assert compute_capped_targets(sizes, {"a": 1}, 300, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(20))
def test_token_flow_matches_brute_force_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    sizes = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}

    def score_flow(flow: dict[tuple, int]) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in flow.items():
            outflow[pattern] += amount
            inflow[source] += amount
        if inflow - Counter(quotas) or any(outflow[p] > 2 * sizes[p] for p in sizes):
            return -1, 0
        cost = sum(
            token * STEPS_PER_EPOCH // sizes[p]
            for p in sizes
            for token in range(outflow[p])
        )
        return outflow.total(), -cost

    arcs = [(pattern, source) for pattern in patterns for source in pattern]
    candidates = product(*(range(quotas[source] + 1) for _, source in arcs))
    flows = solve_token_flow(sizes, quotas, 2)
    actual = {
        (pattern, source): n
        for pattern in flows
        for source, n in flows[pattern].items()
    }
    assert score_flow(actual) == max(
        score_flow(dict(zip(arcs, amounts))) for amounts in candidates
    )


def test_token_flow_reroutes_along_chain_of_saturated_sources():
    pairs = list(pairwise(range(30)))
    flows = solve_token_flow(
        dict.fromkeys([*pairs, (0,)], 1), dict.fromkeys(range(30), 1), 1
    )
    assert flows == {pair: {pair[1]: 1} for pair in pairs} | {(0,): {0: 1}}


def test_token_flow_fills_tight_quotas_from_many_patterns_without_oversampling():
    sizes = dict.fromkeys(combinations(range(16), 5), 160)
    # The solver tries each pattern's first source first, so most tokens must be rerouted.
    quotas = Counter()
    for pattern, size in sizes.items():
        quotas[pattern[-1]] += size
    assert solve_token_flow(sizes, quotas, 2) == {
        pattern: {pattern[-1]: 160} for pattern in sizes
    }


def test_overlapping_sources_meet_targets_without_unnecessary_oversampling(spark):
    rng = random.Random(2)
    patterns = (
        ["web"],
        ["web"],
        ["web", "code"],
        ["code", "web", "code"],
        ["books"],
        [],
        None,
    )
    docs = [(n, patterns[n % 7], rng.randint(1, 200)) for n in range(7000)]
    df = table(
        spark, docs, doc_id=pa.int64(), tags=pa.list_(pa.string()), tokens=pa.int64()
    )
    targets = {"web": 150_000, "code": 180_000, "books": 150_000}

    def collect_mix(seed: int) -> list[tuple]:
        inventory = build_inventory(df, F.col("tags"), F.col("tokens"), seed)
        return rows(
            mix_documents(inventory, targets),
            "doc_id",
            "tokens",
            "mix_epoch",
            "mix_source",
        )

    tokens_by_source = Counter()
    mixed_rows = collect_mix(seed=0)
    for doc_id, size, epoch, source in mixed_rows:
        assert source in docs[doc_id][1] and epoch <= (source == "books")
        tokens_by_source[source] += size
    assert tokens_by_source == pytest.approx(targets, rel=0.001)
    assert mixed_rows == collect_mix(seed=0) != collect_mix(seed=1)


def test_query_meets_source_targets_within_tolerance(spark, sample_corpus):
    docs = rows(queries.read_table(spark, sample_corpus, "documents"), "doc_id", "text")
    actual = sorted(queries.source_mix(spark, sample_corpus).collect())
    assert [row[:2] for row in actual] == [
        (doc_id, len(words(text))) for doc_id, text in docs
    ]
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    targets = {row.source: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in actual))
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.005)


def test_edge_case_rows_are_sampled_whole_or_skipped(spark):
    docs = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        (None, "long " * 200_000, "é"),
        (1, "a b", "Z"),
        (1, "a b", "Z"),
        (2, None, ""),
    ]
    df = make_docs_with_source(spark, docs).withColumn("mix_epoch", F.lit("replaced"))
    inventory = build_inventory(df)
    assert list(inventory.source_sizes) == ["", "Z", "é", None]
    mixed_df = mix_documents(inventory, dict.fromkeys(inventory.source_sizes, 10**9))
    assert mixed_df.columns == [*df.columns, "mix_source"]
    expected = [
        (doc_id, source, epoch)
        for doc_id, text, source in docs
        if words(text)
        for epoch in (0, 1)
    ]
    assert Counter(rows(mixed_df, "doc_id", "mix_source", "mix_epoch")) == Counter(
        expected
    )
    assert allocate_documents(inventory, {}).filter(
        F.size("credits") == 0
    ).count() == len(docs)


def test_empty_input_returns_empty_mix(spark):
    inventory = build_inventory(make_docs_with_source(spark, []))
    assert (
        mix_documents(inventory, queries.compute_mix_targets(inventory)).collect() == []
    )


def test_mix_is_identical_with_and_without_broadcast_join(
    spark, spark_settings, monkeypatch
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inventory = build_inventory(
        make_docs_with_source(spark, [(n, "word " * n, "a") for n in range(40)])
    )
    broadcast_df = mix_documents(inventory, {"a": 1000})
    monkeypatch.setattr(mixing, "MAX_BROADCAST_LOTS", 2)
    shuffled_df = mix_documents(inventory, {"a": 1000})
    assert "Broadcast" in get_final_plan(
        broadcast_df
    ) and "Broadcast" not in get_final_plan(shuffled_df)
    assert rows(broadcast_df) == rows(shuffled_df)


def test_build_inventory_rejects_too_many_patterns(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="sets of sources"):
        build_inventory(
            make_docs_with_source(spark, [(n, "word", str(n)) for n in range(3)])
        )
