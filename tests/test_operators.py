"""Test the generic operators against brute-force results on skewed data with one hot key."""

from collections import Counter, defaultdict
from functools import partial
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from fleetsift.operators import joins, merges
from fleetsift.operators.components import connected_components
from fleetsift.operators.dedupe import deduplicate_by_arrival
from fleetsift.operators.intervals import with_min_in_window, with_session_start
from fleetsift.operators.joins import (
    grid_join,
    lookup,
    repeat_rows,
    split_by_candidate_keys,
)
from fleetsift.operators.median import exact_median
from fleetsift.operators.ordered import MIN, SUM, KeyOrder, numbered
from tests.compare import assert_same_rows, rows, values
from tests.frames import get_final_plan, frame

# Make small tables behave like large ones: no automatic broadcast joins or partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def random_skewed_key(rng: Random) -> str | None:
    return rng.choice(["hot"] * 6 + [None, None, "a", f"k{rng.randrange(50)}"])


def largest_task_share(df) -> float:
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def one_hot_key(spark):
    """Return a skewed DataFrame of 60,000 rows, two thirds of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0)
    return spark.range(60_000, numPartitions=12).select(
        key.alias("key"), F.col("id").alias("seq")
    )


def test_deduplicate_by_arrival_keeps_entire_first_row(spark):
    data = [(1, 2, "x"), (1, 1, None), (None, 4, "z")] * 2
    df = frame(spark, "key int, seq int, a string", data)
    assert rows(deduplicate_by_arrival(df, "key")) == [(None, 4, "z"), (1, 1, None)]


def test_deduplicate_by_arrival_reduces_hot_key_before_shuffle(one_hot_key):
    plan = get_final_plan(deduplicate_by_arrival(one_hot_key, "key"))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    facts_df = frame(spark, "key int, n int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    lookup_df = frame(
        spark, "key int, name string", [(1, "one"), (3, "three"), (None, "none")]
    )
    assert rows(lookup(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("join", [lookup, partial(grid_join, cell_rows=1)])
def test_join_keys_of_different_types_match(spark, join):
    int_keys_df = spark.range(10).selectExpr("int(id % 5) AS key")
    assert join(int_keys_df, spark.range(5).toDF("key"), ["key"]).count() == 10


def test_lookup_allows_aqe_skew_join_between_aggregations(one_hot_key, spark_settings):
    spark_settings(LARGE_DATA_CONF)
    counts_df = one_hot_key.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        return "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum("seq"), F.max("count"))
        )

    assert uses_skew_join(lookup(one_hot_key, counts_df, ["key"]))
    assert not uses_skew_join(one_hot_key.join(counts_df, "key"))


def test_repeat_rows_is_exact_and_distributes_large_counts(spark):
    counts = [("a", 1), ("b", 1000), ("c", 1001), (None, 250_007)]
    repeated_df = repeat_rows(
        frame(spark, "key string, copies bigint", counts), "copies"
    )
    assert_same_rows(rows(repeated_df.groupBy("key").count()), counts)
    assert largest_task_share(repeated_df) < 2 / spark.sparkContext.defaultParallelism


def test_repeat_rows_does_not_repartition_small_counts(spark):
    small_counts_df = spark.range(100, numPartitions=1).withColumn(
        "copies", F.col("id") + 1
    )
    assert largest_task_share(repeat_rows(small_counts_df, "copies")) == 1


def test_grid_join_emits_each_matching_pair_once(spark):
    rng = Random(1)
    left_df, right_df = (
        frame(
            spark,
            f"key string, {name} int",
            [(random_skewed_key(rng), n % 70) for n in range(size)],
        )
        for name, size in (("a", 120), ("b", 90))
    )
    assert rows(grid_join(left_df, right_df, ["key"], cell_rows=7)) == rows(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize(
    "settings", [{}, {"spark.sql.autoBroadcastJoinThreshold": "-1"}]
)
def test_grid_join_distributes_hot_key_across_partitions(
    spark, spark_settings, settings
):
    spark_settings(settings)
    left_df, right_df = (
        spark.range(4000).selectExpr("id div 9999 AS key", f"id AS {n}") for n in "ab"
    )
    pairs_df = grid_join(left_df, right_df, ["key"])
    partition_sizes = values(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 16_000_000 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("size", [0, 10, 1500])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_brute_force(spark, size, backwards):
    rng = Random(size)
    data = [
        (
            random_skewed_key(rng),
            rng.randrange(400),
            rng.choice([None, rng.randrange(10**6)]),
        )
        for _ in range(size)
    ]
    df = frame(spark, "key string, at bigint, value bigint", data)
    order = KeyOrder.of(df, ["key"], ["at"])
    result_df = order.running(df, "total", SUM, F.col("value"), backwards)
    result_df = order.running(result_df, "least", MIN, F.col("value"), backwards)

    def compute_expected(key, ts) -> tuple:
        window_values = (
            v for k, t, v in data if k == key and (t >= ts if backwards else t <= ts)
        )
        non_null = [value for value in window_values if value is not None]
        return (sum(non_null), min(non_null)) if non_null else (None, None)

    assert bool(order.hot_keys) == (size > 100)
    actual = rows(result_df, "key", "at", "value", "total", "least")
    assert_same_rows(actual, [(*row, *compute_expected(*row[:2])) for row in data])


def test_global_row_numbering_handles_special_floats_and_characters(spark):
    rng = Random(2)
    scores = [float("-inf"), 0.0, 1.5, float("inf"), float("nan")]
    data = [(rng.randrange(5), f'{rng.choice("aé😀\n\\")}"{n}') for n in range(900)]
    df = frame(
        spark, "score double, name string", [(scores[idx], name) for idx, name in data]
    )
    result_df = numbered(df, [], [F.col("score"), F.col("name")], "position")
    assert rows(result_df, "position", "name") == [
        (n, r[1]) for n, r in enumerate(sorted(data), 1)
    ]


def test_row_numbering_distributes_hot_key_across_partitions(
    one_hot_key, spark_settings
):
    spark_settings(LARGE_DATA_CONF)
    result_df = numbered(one_hot_key, ["key"], [F.col("seq")], "position")
    assert largest_task_share(result_df.filter(F.col("position") > 0)) < 0.4
    assert "from_json" not in get_final_plan(
        result_df
    ), "the cut points must not be parsed for each row"


def test_exact_median_matches_brute_force(spark):
    rng = Random(3)
    value_pool = [0.0, 0.0, 5.0, 1e15, *(100 + rng.random() for _ in range(60))]
    data = [(random_skewed_key(rng), rng.choice(value_pool)) for _ in range(800)]
    data += [("two", 1.0), ("two", 1000.0), ("one", 7.0)]
    groups = defaultdict(list)
    for key, value in data:
        groups[key].append(value)
    df = frame(spark, "key string, value double", [*data, ("one", None)])
    expected = [(key, median(group)) for key, group in groups.items()]
    assert_same_rows(rows(exact_median(df, ["key"], "value", "median")), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, 1000 + n) for n in range(300)]
    edges_df = frame(
        spark, "node int, neighbour int", [*chain, *star, (5000, 5001), (5001, 5000)]
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    expected = [set(range(201)), set(range(1000, 1300)), {5000, 5001}]
    assert sorted(members.values(), key=min) == expected
    assert all(label in nodes for label, nodes in members.items())


def test_session_continues_when_gap_equals_threshold(spark):
    timestamps = [-11, -1, 0, 0, 10, 21, 29, 39, 50]
    df = frame(spark, "key int, at bigint", [*((1, ts) for ts in timestamps), (2, 15)])
    result_df = with_session_start(df, "key", "at", 10, "start")
    session_sizes = Counter(rows(result_df, "key", "start"))
    assert session_sizes == {(1, -11): 5, (1, 21): 3, (1, 50): 1, (2, 15): 1}


def test_with_min_in_window_matches_brute_force(spark):
    rng = Random(4)
    probes = [(rng.choice("aaab"), rng.randrange(-40, 60)) for _ in range(300)]
    events = [
        (rng.choice("aaac"), rng.randrange(-30, 30), rng.random()) for _ in range(300)
    ]
    result_df = with_min_in_window(
        frame(spark, "key string, at bigint", probes),
        frame(spark, "key string, at bigint, value double", events),
        ["key"],
        "at",
        12,
        "value",
    )
    expected = [
        (
            key,
            ts,
            min(
                (v for k, t, v in events if k == key and ts <= t <= ts + 12),
                default=None,
            ),
        )
        for key, ts in probes
    ]
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize("size", [3, merges.MAX_BROADCAST_KEYS + 1])
def test_filter_new_keys_broadcasts_only_within_size_limit(spark, spark_settings, size):
    spark_settings(LARGE_DATA_CONF)
    new_keys_df = merges.filter_new_keys(
        spark.range(100), spark.range(99, 102), ["id"], size
    )
    assert values(new_keys_df, "id") == [100, 101]
    plan = get_final_plan(new_keys_df)
    assert ("Broadcast" in plan, "hashpartitioning" in plan) == (size == 3, size > 3)


def test_update_matching_writes_nulls_and_never_inserts(spark):
    schema = "key int, origin string, status string"
    target_df = frame(spark, schema, [(1, "first", "old"), (2, "first", "old")])
    updates_df = frame(spark, schema, [(1, "second", None), (3, "second", "new")])
    result_df = merges.update_matching(target_df, updates_df, "key", keep=["origin"])
    assert rows(result_df) == [(1, "first", None), (2, "first", "old")]


def test_delete_where_keeps_rows_when_condition_is_null(spark):
    target_df = frame(spark, "n int", [(1,), (2,), (None,)])
    assert values(merges.delete_where(target_df, F.col("n") == 1), "n") == [None, 2]


@pytest.mark.parametrize(
    ("words", "most_passing"), [(joins.SIEVE_WORDS, 110), (8, 400)]
)
def test_split_by_candidate_keys_preserves_rows_without_false_negatives(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    input_rows = [(key,) for key in [*range(2000), 20, 21, None]]
    lookup_keys = [(key,) for key in range(0, 2000, 20)]
    splits = split_by_candidate_keys(
        frame(spark, "key int", input_rows),
        frame(spark, "key bigint", lookup_keys),
        ["key"],
    )
    candidates, non_candidates = map(rows, splits)
    assert_same_rows(candidates + non_candidates, input_rows)
    assert not set(lookup_keys) & set(non_candidates)
    assert len(candidates) <= most_passing
