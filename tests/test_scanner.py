"""Tests for scanner table upserts and reconciliation of the agent and scanner feeds."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from fleetsift.plans import inventory, reconcile, scanner
from fleetsift.sources.feeds import Feeds
from tests.compare import rows, values
from tests.landing import (
    LandingZone,
    make_asset,
    make_detection,
    endpoint,
    make_finding,
    january,
    mitigation,
)


def test_upsert_overwrites_with_null_but_preserves_insert_only_columns(
    context, landing
):
    for day, address, first_found in (
        (24, ["10.0.0.1"], "2024-01-01T00:00:00Z"),
        (28, None, None),
    ):
        landing.land(
            "scanner_assets",
            make_asset("u", ipv4=address),
            make_asset(None),
            run_at=january(day),
        )
        scored_finding = make_finding(
            "u", first_found=first_found, v3_base_score=0.0, v2_base_score=day / 4
        )
        landing.land(
            "scanner_findings",
            scored_finding,
            make_finding("stranger"),
            run_at=january(day),
        )
        counts = dict(rows(scanner.scanner_sync(context)))
    assert counts == {
        "assets": 1,
        "findings": 1,
        "unified_agent": 0,
        "unified_scanner": 1,
    }
    warehouse = context.warehouse
    assets = rows(
        warehouse.scanner_assets.read(), "hostname", "ip_address", "created_at"
    )
    assert assets == [("Unknown Host", None, january(24))]
    findings = rows(
        warehouse.scanner_findings.read(), "cvss", "first_found", "updated_at"
    )
    assert findings == [(7.0, january(1), january(28))]
    reasons = {
        "scanner_assets": "missing asset_uuid",
        "scanner_findings": "unknown asset",
    }
    for feed, reason in reasons.items():
        assert values(warehouse.quarantine(feed).read(), "reason") == [reason] * 2


def test_empty_scanner_feed_creates_tables_and_rerun_is_noop(context):
    tables = (context.warehouse.scanner_assets, context.warehouse.scanner_findings)
    assert set(values(scanner.scanner_sync(context), "row_count")) == {0}
    versions = [table.location() for table in tables]
    scanner.scanner_sync(context)
    assert all(versions) and versions == [table.location() for table in tables]


def test_asset_delete_cascades_to_findings_and_persists_after_resync(context, landing):
    landing.land(
        "scanner_assets", make_asset("stays"), make_asset("goes"), run_at=january(24)
    )
    landing.land(
        "scanner_findings",
        make_finding("stays"),
        make_finding("goes"),
        run_at=january(24),
    )
    landing.land("scanner_assets", make_asset("stays"), run_at=january(28))
    for _ in range(2):
        scanner.scanner_sync(context)
        scanner.delete_unreported_assets(context)
        assert values(context.warehouse.scanner_assets.read(), "asset_uuid") == [
            "stays"
        ]
        assert values(context.warehouse.scanner_findings.read(), "asset_uuid") == [
            "stays"
        ]


def test_orphan_rows_are_quarantined_until_their_host_is_known(context, landing):
    landing.land(
        "scanner_findings", make_finding("u"), make_finding("u"), run_at=january(24)
    )
    landing.land("scanner_findings", make_finding("u"))
    landing.land("scanner_assets", make_asset("u"))
    landing.land("agent_endpoints", endpoint(1))
    landing.land(
        "incident_events",
        *(make_detection(january(1), endpoint_id=n) for n in (1, 2, None))
    )
    inventory.sync_endpoints(context)
    scanner.upsert_assets(context)
    scanner.quarantine_orphans(context)
    unknown_hosts = rows(
        context.warehouse.unknown_hosts.read(), "feed", "asset_key", "orphan_rows"
    )
    assert unknown_hosts == [("agent", "2", 1), ("scanner", "u", 2)]
    assert context.warehouse.orphans.read().count() == 3


def test_reconciliation_joins_many_to_many_and_never_matches_null_keys(
    spark, context, landing
):
    landing.land("scanner_assets", make_asset("u", "KORVAL-1.corp.example"))
    landing.land(
        "scanner_findings",
        make_finding("u", '["CVE-1", "CVE-2"]', vulnerability_state="FIXED"),
        make_finding("u", "CVE-1", severity_default_id=None),
        make_finding("u", None),
    )
    landing.land("agent_endpoints", endpoint(1, endpoint_name="korval-1"))
    events = [
        make_detection(january(1)),
        make_detection(january(2)),
        mitigation(january(3)),
    ]
    landing.land("incident_events", *events, make_detection(january(4), None))
    for _ in range(2):
        reconcile.reconcile_feeds(context)
        gap_counts_df = (
            spark.table("security_gap")
            .groupBy("cve_id", "source_detection", "severity")
            .count()
        )
        assert rows(gap_counts_df) == [
            (None, "AGENT_ONLY", "High", 1),
            ("CVE-1", "AMBAS", "3", 3),
            ("CVE-1", "AMBAS", "High", 3),
            ("CVE-2", "SCANNER_ONLY", "3", 1),
            ("N/A", "SCANNER_ONLY", "3", 1),
        ]
        trend = rows(spark.table("mitigation_evolution"))
        assert trend == [(date(2024, 1, 31), "KORVAL", Decimal("44.44"))]
    assert rows(spark.table("no_cve_by_severity")) == [("3", 1), ("High", 1)]
    assert rows(context.warehouse.asset_dimension.read()) == [
        ("KORVAL-1", "KORVAL", january(31))
    ]


def test_empty_feed_reuses_existing_staging_tables(spark, context, landing, tmp_path):
    landing.land("scanner_assets", make_asset("u", "host-1"))
    landing.land("scanner_findings", make_finding("u"))
    reconcile.reconcile_feeds(context)
    assert values(context.warehouse.findings.read(), "source_detection") == [
        "SCANNER_ONLY"
    ]

    agent_only = LandingZone(tmp_path / "agent-only")
    agent_only.land("agent_endpoints", endpoint(1))
    agent_only.land("incident_events", make_detection(january(1)))
    for landing_zone in (agent_only, LandingZone(tmp_path / "empty")):
        reconcile.reconcile_feeds(
            replace(context, feeds=Feeds(spark, landing_zone.path))
        )
        assert values(context.warehouse.findings.read(), "source_detection") == [
            "AMBAS"
        ]


def test_run_overwrites_only_its_own_history_date(spark, context, landing):
    states = {january(24): "OPEN", january(28): "OPEN", january(28, hours=4): "Fixed"}
    for poll_time, state in states.items():
        landing.land("scanner_assets", make_asset("u"), run_at=poll_time)
        landing.land(
            "scanner_findings",
            make_finding("u", vulnerability_state=state),
            run_at=poll_time,
        )
        reconcile.reconcile_feeds(context.at(poll_time))
    trend = spark.table("mitigation_evolution").collect()
    assert [(day.day, percentage) for day, _, percentage in trend] == [
        (24, 0),
        (28, 100),
    ]
