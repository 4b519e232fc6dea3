"""Test sketches, ML models and greedy selection against exact results or holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from fleetsift.queries import incidents, models
from fleetsift.queries.definitions import build_standalone_sql
from tests.compare import assert_same_rows, connect_duckdb, rows
from tests.landing import endpoint, january, epoch_millis, mitigation, make_task_event


@pytest.fixture(scope="module")
def large_feeds(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["large_feeds", "unruly_feeds"])
def feeds(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(feeds_path: str, query: str) -> list[tuple]:
    with connect_duckdb(feeds_path) as connection:
        return connection.sql(build_standalone_sql(query)).fetchall()


def test_approx_affected_endpoints_is_close_to_exact_distinct_counts(spark, feeds):
    exact_rows = run_exact_query(
        feeds,
        """SELECT publisher, date_trunc('month', created_at)::DATE AS month, count(*),
            count(DISTINCT endpoint_id), count(DISTINCT (endpoint_id, cve))
        FROM sync_incidents WHERE event_type = 'DetectedVulnerability' AND cve <> 'Error'
        GROUP BY publisher, ROLLUP (month) HAVING month IS NOT NULL OR grouping(month) = 1""",
    )
    exact_counts = {row[:2]: row[2:] for row in exact_rows}
    result = rows(incidents.approx_affected_endpoints(spark, feeds))
    assert_same_rows([row[:3] for row in result], [row[:3] for row in exact_rows])
    for row in result:
        assert row[3:] == pytest.approx(exact_counts[row[:2]][1:], rel=0.03, abs=1)


def test_quantiles_are_within_rank_error_bound(spark, feeds):
    groups = defaultdict(list)
    durations = run_exact_query(
        feeds, "SELECT severity, month, hours FROM monthly_mitigations"
    )
    for severity, month, hours in durations:
        for key in {(severity, month), (severity, None)}:
            groups[key].append(hours)
    result = rows(incidents.mitigation_time_quantiles(spark, feeds))
    assert_same_rows([row[:2] for row in result], list(groups))
    for severity, month, count, *quantiles, max_hours in result:
        hours = sorted(groups[severity, month])
        assert (count, max_hours) == (len(hours), hours[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(hours, value) / count <= probability + 0.005
            assert bisect_right(hours, value) / count >= probability - 0.005


def test_pilot_ring_matches_greedy_max_coverage(spark, feeds):
    pairs = run_exact_query(
        feeds,
        """SELECT DISTINCT endpoint_id, product_id FROM installed_software
        SEMI JOIN sync_endpoints USING (endpoint_id) WHERE product_id IS NOT NULL""",
    )
    weights = Counter(product for _, product in pairs)
    products = defaultdict(set)
    for endpoint_id, product in pairs:
        products[endpoint_id].add(product)
    expected = []
    while weights and len(expected) < 20:
        best = max(sorted(products), key=lambda e: sum(weights[p] for p in products[e]))
        gains = [
            weights.pop(product) for product in products[best] if product in weights
        ]
        coverage = 1 - weights.total() / len(pairs)
        expected.append((len(expected) + 1, best, sum(gains), len(gains), coverage))
    assert_same_rows(rows(models.pilot_ring(spark, feeds)), expected)


def test_task_failure_model_auc_and_calibration_on_holdout(spark, large_feeds):
    predictions = pd.DataFrame(rows(models.predict_task_failure(spark, large_feeds)))
    labeled = predictions.set_axis(["key", "failed", "score"], axis=1).dropna()
    failed = labeled.failed.astype(bool)
    auc = (labeled.score.rank()[failed].mean() - (failed.sum() + 1) / 2) / (
        ~failed
    ).sum()
    assert auc > 0.62
    assert labeled.score.mean() == pytest.approx(failed.mean(), abs=0.03)


def test_all_holdout_tasks_are_scored_despite_missing_values(spark, unruly_feeds):
    predictions = rows(models.predict_task_failure(spark, unruly_feeds))
    labels = run_exact_query(
        unruly_feeds,
        """SELECT created_nano, CASE action_status WHEN 'Failed' THEN true
            WHEN 'Succeeded' THEN false END
        FROM task_states WHERE created_nano >= epoch_ns(TIMESTAMP '2023-12-01')""",
    )
    assert_same_rows([row[:2] for row in predictions], labels)
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_predicted_hours_beat_mean_baseline_and_are_deterministic(
    spark, large_feeds, spark_settings
):
    result = rows(models.predict_mitigation_hours(spark, large_feeds))
    actual, predicted = np.log([row[1:] for row in result]).T
    baseline_sql = "SELECT avg(ln(hours)) FROM monthly_mitigations WHERE hours > 0 AND month < '2023-12-01'"
    [(mean,)] = run_exact_query(large_feeds, baseline_sql)
    assert np.linalg.norm(actual - predicted) < 0.8 * np.linalg.norm(actual - mean)
    spark_settings({"spark.sql.shuffle.partitions": "3"})
    assert rows(models.predict_mitigation_hours(spark, large_feeds)) == result


def test_models_fall_back_to_defaults_without_training_data(spark, landing):
    landing.land("task_events", make_task_event(january(1), january(2), "Failed"))
    detected_ms = epoch_millis(january(1, hours=22))
    landing.land("incident_events", mitigation(january(2), detected_ms=detected_ms))
    [(_, failed, score)] = rows(models.predict_task_failure(spark, landing.path))
    [(_, actual, predicted)] = rows(
        models.predict_mitigation_hours(spark, landing.path)
    )
    assert (failed, score, actual, predicted) == (True, 0.5, 2.0, 24.0)
    assert models.pilot_ring(spark, landing.path).isEmpty()
    assert models.software_profile_clusters(spark, landing.path).isEmpty()


def test_clusters_explain_variance_and_are_deterministic(
    spark, large_feeds, spark_settings
):
    result = rows(models.software_profile_clusters(spark, large_feeds))
    members = pd.DataFrame(
        result, columns=["id", "products", "cluster", "size"]
    ).set_index("id")
    pairs_sql = "SELECT DISTINCT endpoint_id, product_id FROM installed_software"
    installed = np.array(
        [pair for pair in run_exact_query(large_feeds, pairs_sql) if None not in pair]
    )
    vectors = pd.crosstab(*installed.T)
    residuals = vectors - vectors.groupby(members.cluster).transform("mean")
    assert (residuals.values**2).sum() < 0.7 * (
        (vectors - vectors.mean()).values ** 2
    ).sum()
    assert list(members.products) == list(vectors.sum(axis=1))
    assert members.cluster.nunique() <= 8
    for cluster, group in members.groupby("cluster"):
        assert (group.index.min(), set(group["size"])) == (cluster, {len(group)})
    spark_settings({"spark.sql.shuffle.partitions": "3"})
    assert rows(models.software_profile_clusters(spark, large_feeds)) == result


def test_endpoints_with_identical_software_share_cluster(spark, landing):
    installed = [(1, 7), (1, 7), (2, 7), (3, 8), (3, 9), (4, None), (None, 7)]
    landing.land(
        "installed_software", *(endpoint(e, product_id=p) for e, p in installed)
    )
    clusters = rows(models.software_profile_clusters(spark, landing.path))
    assert clusters == [(1, 1, 1, 2), (2, 1, 1, 2), (3, 2, 3, 1)]


@pytest.mark.parametrize("missing", [0, 1])
def test_rare_products_form_clusters_despite_many_common_products(
    spark, landing, missing
):
    def get_product_ids(endpoint_id: int) -> list[int]:
        rare_ids = range(2000 + 50 * (endpoint_id % 8), 2050 + 50 * (endpoint_id % 8))
        return [*range(endpoint_id), *range(endpoint_id + missing, 1024), *rare_ids]

    installed = (
        {"endpoint_id": n, "product_id": p}
        for n in range(256)
        for p in get_product_ids(n)
    )
    landing.land("installed_software", *installed)
    actual = rows(
        models.software_profile_clusters(spark, landing.path),
        "endpoint_id",
        "cluster_id",
    )
    assert actual == [(endpoint_id, endpoint_id % 8) for endpoint_id in range(256)]


def test_empty_software_feed_yields_no_clusters(spark, landing):
    assert rows(models.software_profile_clusters(spark, landing.path)) == []
