"""Test report behavior that the SQL comparisons miss: options, row order and query plans."""

import re

import pytest

from fleetsift.normalize.groups import parse_legacy_group_members
from fleetsift.normalize.software import filter_rated_applications
from fleetsift.queries import incidents, inventory, scanner, software, vulnerabilities
from fleetsift.reports.software import get_risk_page, rank_by_risk
from fleetsift.sources.feeds import Feeds
from tests.compare import rows, values
from tests.frames import get_final_plan, frame
from tests.landing import make_asset, endpoint


def test_reports_use_documented_sort_order(spark, unruly_feeds):
    summary = scanner.severity_summary(spark, unruly_feeds).collect()
    matched_assets = scanner.assets_in_both_feeds(spark, unruly_feeds).collect()
    critical_cves = scanner.open_critical_cves(spark, unruly_feeds).collect()
    for sort_keys in (
        [row.sort_order for row in summary],
        [row.unified_asset_id for row in matched_assets],
        [
            (row.cvss is not None, -(row.cvss or 0), -row.affected_assets)
            for row in critical_cves
        ],
    ):
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_get_risk_page_matches_page_of_full_ranking(spark, sample_feeds):
    apps_df = filter_rated_applications(Feeds(spark, sample_feeds).read("applications"))
    second_page_df = rank_by_risk(apps_df, page_size=7).filter(
        "risk_level = 'Medium' AND page_no = 2"
    )
    page_hashes = [
        row.product_hash
        for row in get_risk_page(apps_df, "Medium", offset=7, size=7).collect()
    ]
    assert list(enumerate(page_hashes, 8)) == rows(
        second_page_df, "position", "product_hash"
    )
    assert len(page_hashes) == 7


def test_apps_with_patch_filters_by_risk_level(spark, sample_feeds):
    patchable_df = software.apps_with_patch(spark, sample_feeds, "Low")
    assert set(values(patchable_df, "risk_level")) == {"Low"}


def test_legacy_group_members_are_truncated_to_shortest_list(spark):
    data = [(1, "a||c", "1|2", "x|y|z"), (2, "", "n/a", "")]
    export_df = frame(
        spark, "group_id int, names string, ids string, hashes string", data
    )
    assert rows(parse_legacy_group_members(export_df)) == [
        (1, 1, "a", 1, "x"),
        (1, 2, "", 2, "y"),
        (2, 1, "", None, ""),
    ]


def test_near_miss_hostnames_compares_code_points_and_deduplicates_pairs(
    spark, landing
):
    agent_names = ["server-11", "ñandú-😀1", "both-01", "short"]
    scanner_names = [
        "server-111",
        "server-1",
        "sevrer-11",
        "ñandú-x1.corp",
        "both-01",
        "both-02",
    ]
    landing.land(
        "agent_endpoints",
        *(endpoint(n, endpoint_name=name) for n, name in enumerate(agent_names))
    )
    landing.land(
        "scanner_assets",
        *(make_asset(name, name) for name in [*scanner_names, "shorts"])
    )
    assert rows(inventory.near_miss_hostnames(spark, landing.path)) == [
        ("SERVER-11", "SERVER-1", "delete"),
        ("SERVER-11", "SERVER-111", "insert"),
        ("ÑANDÚ-😀1", "ÑANDÚ-X1", "replace"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        incidents.open_backlog_daily,
        incidents.detection_spikes,
        inventory.endpoint_posture,
        inventory.near_miss_hostnames,
        software.app_risk_counts,
        vulnerabilities.count_drift,
        vulnerabilities.score_at_detection,
        vulnerabilities.vulnerability_changes,
        vulnerabilities.vulnerability_age,
        vulnerabilities.exploit_priorities,
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs_and_prune_summary_columns(
    spark, sample_feeds, spark_settings, query
):
    spark_settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_final_plan(query(spark, sample_feeds))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not any(
        "summary" in columns for columns in re.findall("ReadSchema: (.*)", plan)
    )
