"""Test poll selection and how much feed data it scans."""

from dataclasses import replace
from datetime import datetime

import pytest

from fleetsift.plans.inventory import sync_endpoints
from fleetsift.plans.reconcile import backfill_history
from fleetsift.queries.definitions import get_query_sql
from fleetsift.queries.runs import feed_counts
from fleetsift.sources.feeds import (
    Feeds,
    get_latest_poll_rows,
    get_latest_poll,
    get_polls_after,
)
from fleetsift.storage.positions import ReadPosition
from tests.compare import assert_matches_sql, rows, values
from tests.frames import count_rows_read, count_rows_scanned
from tests.landing import make_asset, make_detection, endpoint, make_finding, january


@pytest.fixture
def ten_polls(context, landing):
    for day in range(1, 11):
        landing.land("agent_endpoints", *map(endpoint, range(50)), run_at=january(day))
    return context.feeds.read("agent_endpoints")


def test_scan_skips_earlier_polls(ten_polls):
    assert count_rows_scanned(get_latest_poll_rows(ten_polls)) == 50
    assert (
        count_rows_scanned(
            get_polls_after(ten_polls, ReadPosition(january(8), 400)).rows
        )
        == 100
    )


def test_read_resumes_at_same_poll_only_if_it_has_new_rows(ten_polls):
    assert get_polls_after(ten_polls, ReadPosition(january(8), 400)).since == january(9)
    assert get_polls_after(ten_polls, ReadPosition(january(8), 399)).since == january(8)
    assert get_polls_after(ten_polls, get_latest_poll(ten_polls).end) is None


def test_polls_are_ordered_by_run_at_when_seq_is_out_of_order(context, landing):
    landing.land(
        "agent_endpoints", endpoint(1, seq=1), endpoint(2, seq=9), run_at=january(2)
    )
    landing.land("agent_endpoints", endpoint(3, seq=5), run_at=january(1))
    feed_df = context.feeds.read("agent_endpoints")
    assert values(get_latest_poll_rows(feed_df), "endpoint_id") == [1, 2]
    assert values(
        get_polls_after(feed_df, ReadPosition(january(1), 5)).rows, "endpoint_id"
    ) == [1, 2]


def test_old_feed_partitions_are_pruned(spark, context, ten_polls, tmp_path):
    feed_dir = tmp_path / "partitioned" / "agent_endpoints.parquet"
    ten_polls.write.partitionBy("run_at").parquet(str(feed_dir))
    # Deliberately corrupt the oldest partition so the read fails unless it is pruned.
    [oldest_file] = feed_dir.glob("run_at=2024-01-01*/*.parquet")
    oldest_file.write_bytes(b"not parquet")
    feed_df = Feeds(spark, str(feed_dir.parent)).read("agent_endpoints")
    polls = get_polls_after(feed_df, ReadPosition(january(9), 450))
    assert set(values(polls.rows, "run_at")) == {january(10)}
    partitioned = replace(context, feeds=Feeds(spark, str(feed_dir.parent)))
    for run_context, latest_run_at in (
        (partitioned, january(10)),
        (partitioned.at(january(4)), january(4)),
    ):
        sync_endpoints(run_context)
        assert context.warehouse.endpoints.position().run_at == latest_run_at


def test_feed_counts_time_range_includes_old_events(spark, landing):
    landing.land(
        "incident_events",
        make_detection(datetime(2000, 1, 1)),
        make_detection(january(2)),
    )
    counts_df = feed_counts(spark, landing.path).filter("log_name = 'incidents'")
    expected_range = "2000-01-01 00:00:00.000", "2024-01-02 00:00:00.000"
    assert rows(counts_df, "first_event", "last_event") == [expected_range]


def test_history_backfill_scans_incidents_once_for_all_dates(
    spark, context, landing, spark_settings
):
    landing.land("agent_endpoints", endpoint(1), run_at=january(1))
    for day in range(1, 11):
        landing.land("scanner_assets", make_asset("u", "host-1"), run_at=january(day))
        fixed = make_finding("u", "CVE-5", vulnerability_state="FIXED")
        landing.land("scanner_findings", fixed, run_at=january(day))
        # Redeliver the same key daily with a different CVE, sometimes with a lower sequence number.
        duplicate = make_detection(
            january(20), f"CVE-{day}", seq=1000 + day * (-1) ** day
        )
        landing.land(
            "incident_events",
            make_detection(january(day)),
            duplicate,
            run_at=january(day),
        )
    spark_settings({"spark.sql.maxMetadataStringLength": "10000"})
    status_store = spark._jsparkSession.sharedState().statusStore()
    backfill_history(context)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().takeRight(200)
    plans = [
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    ]
    assert sum(plan.count(context.feeds.path("incident_events")) for plan in plans) == 1
    history_df = context.warehouse.mitigation_history.read()
    assert history_df.count() == 10
    assert_matches_sql(history_df, get_query_sql("mitigation_history"), landing.path)


def test_history_backfill_reads_only_relevant_polls_per_date(spark, context, landing):
    days, hosts = range(1, 7), range(40)
    for day in days:
        records_by_feed = {
            "agent_endpoints": [endpoint(n) for n in hosts],
            "scanner_assets": [make_asset(f"u{n}", f"host-{n}") for n in hosts],
            "scanner_findings": [make_finding(f"u{n}") for n in hosts],
        }
        for feed, records in records_by_feed.items():
            landing.land(feed, *records, run_at=january(day))
    input_row_count = len(days) * len(records_by_feed) * len(hosts)
    assert (
        count_rows_read(spark, lambda: backfill_history(context)) <= 3 * input_row_count
    )
    totals = values(context.warehouse.mitigation_history.read(), "total_detected")
    assert totals == [len(hosts)] * len(days)


@pytest.mark.parametrize("partitioned", [False, True])
def test_history_backfill_handles_overlapping_repeated_and_missing_polls(
    spark, context, landing, tmp_path, partitioned
):
    def land_poll(feed: str, run_at: datetime, *records: dict) -> None:
        landing.land(feed, *records, run_at=run_at)

    duplicate = make_finding("u", "CVE-2", seq=2, vulnerability_state="FIXED")
    land_poll(
        "scanner_assets",
        january(1),
        make_asset("u", "host-1", seq=5),
        make_asset(None, seq=50),
    )
    land_poll(
        "scanner_findings",
        january(1),
        make_finding("u", seq=1),
        make_finding("u", None, seq=90),
    )
    land_poll(
        "agent_endpoints",
        january(2),
        endpoint(1, seq=7),
        endpoint(2, endpoint_name=None, seq=70),
    )
    land_poll(
        "incident_events",
        january(2),
        make_detection(january(1)),
        make_detection(january(2), number=2),
    )
    land_poll("scanner_assets", january(3), make_asset("u", "host-1", seq=60))
    land_poll("scanner_findings", january(3), make_finding("u", "superseded", seq=3))
    land_poll(
        "scanner_assets",
        january(3, hours=6),
        make_asset("u", "host-1", seq=1),
        make_asset("v", seq=9),
    )
    land_poll(
        "scanner_findings",
        january(3, hours=6),
        duplicate,
        duplicate,
        make_finding("v", seq=40),
    )
    land_poll(
        "agent_endpoints", january(4), endpoint(1, endpoint_name="korval-1", seq=8)
    )
    land_poll("scanner_assets", january(5), make_asset("u", "host-1", seq=6))
    land_poll("agent_endpoints", january(6), endpoint(3, seq=1))
    if partitioned:
        for feed in (
            "scanner_assets",
            "scanner_findings",
            "agent_endpoints",
            "incident_events",
        ):
            writer = context.feeds.read(feed).write.partitionBy("run_at")
            writer.parquet(str(tmp_path / "partitioned" / f"{feed}.parquet"))
        context = replace(context, feeds=Feeds(spark, str(tmp_path / "partitioned")))
    backfill_history(context)
    history_df = context.warehouse.mitigation_history.read()
    assert history_df.count() == 3
    assert_matches_sql(history_df, get_query_sql("mitigation_history"), landing.path)
