"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from fleetsift import JobContext, Settings
from fleetsift.plans import runs
from fleetsift.plans.deadlines import audit_deadlines
from fleetsift.queries import (
    incidents,
    inventory,
    reconciliation,
    software,
    tasks,
    vulnerabilities,
)
from tests.compare import assert_same_rows, rows
from tests.landing import (
    make_vulnerability_page,
    make_asset,
    attempt,
    make_detection,
    endpoint,
    make_finding,
    january,
    epoch_millis,
    mitigation,
    make_task_event,
)


@pytest.fixture
def check(spark, landing):
    def assert_query_returns(query, *expected: tuple, where: str = "true") -> None:
        assert_same_rows(rows(query(spark, landing.path).filter(where)), list(expected))

    return assert_query_returns


def land_scores(landing, *scores: tuple[int, str, float]) -> None:
    lines = (
        {
            "file_name": f"scores-2024-01-{day:02}.csv.gz",
            "line_text": f"{cve},{epss},0.5",
        }
        for day, cve, epss in scores
    )
    landing.land("score_lines", *(line | {"fetched_at": january(31)} for line in lines))


def make_patch_page(endpoint_number: int, *patch_names: str) -> dict:
    buckets = [{"id": name} for name in patch_names]
    return endpoint(
        endpoint_number,
        page_offset=0,
        total_count=len(patch_names),
        patch_buckets=buckets,
    )


def test_episodes_reopen_and_ignore_unmatched_mitigations(landing, check):
    landing.land(
        "incident_events",
        *(mitigation(january(day)) for day in (1, 4, 5)),
        make_detection(january(3), severity="Low"),
        make_detection(january(2, minutes=30)),
        make_detection(january(6), severity="Low"),
        make_detection(january(7), cve=None),
    )
    check(
        incidents.exposure_episodes,
        (1, "CVE-1", 1, "High", january(2, minutes=30), january(4), 2, 47.5),
        (1, "CVE-1", 2, "Low", january(6), None, 1, None),
    )


def test_survival_rounds_days_down_and_keeps_open_episodes_at_risk(landing, check):
    landing.land(
        "incident_events",
        *(
            make_detection(january(day), cve)
            for cve, day in {"A": 1, "B": 3, "C": 6, "D": 30}.items()
        ),
        mitigation(january(2, milliseconds=-1), "A"),
        mitigation(january(4), "B"),
        mitigation(january(9), "C"),
    )
    check(
        incidents.mitigation_survival,
        ("High", 0, 4, 1, 0.75),
        ("High", 1, 3, 1, 0.5),
        ("High", 3, 1, 1, 0.0),
    )


def test_backlog_includes_earlier_episodes_and_days_without_events(landing, check):
    landing.land(
        "incident_events",
        make_detection(datetime(2023, 5, 31, 23, 59), "A"),
        make_detection(datetime(2023, 6, 2), "B"),
        mitigation(datetime(2023, 6, 2, 23, 59), "B"),
        mitigation(datetime(2023, 6, 3), "A"),
    )
    check(
        incidents.open_backlog_daily,
        (date(2023, 6, 1), "High", 0, 0, 1),
        (date(2023, 6, 2), "High", 1, 1, 1),
        (date(2023, 6, 3), "High", 0, 1, 0),
        (date(2024, 1, 31), "High", 0, 0, 0),
        where="report_date NOT BETWEEN '2023-06-04' AND '2024-01-30'",
    )


def test_subtotals_aggregate_source_rows_and_exclude_negative_durations(landing, check):
    def make_timed_mitigation(
        day: int, hours_open: int, severity: str, endpoint_number: int = 1
    ) -> dict:
        detected_ms = epoch_millis(january(day, hours=-hours_open))
        return mitigation(
            january(day),
            severity=severity,
            number=endpoint_number,
            detected_ms=detected_ms,
        )

    landing.land("agent_endpoints", endpoint(1), endpoint(2))
    groups = ({"group_id": n, "group_name": "Sales", "endpoint_id": 2} for n in (7, 8))
    landing.land("endpoint_groups", *groups)
    valid_events = (
        make_timed_mitigation(1, 0, "High"),
        make_timed_mitigation(2, 3, "High"),
        make_timed_mitigation(3, 12, "Low", 2),
    )
    landing.land(
        "incident_events",
        *valid_events,
        make_timed_mitigation(4, -1, "Low"),
        make_timed_mitigation(5, 9, "Low", 99),
    )
    month = date(2024, 1, 1)
    check(
        incidents.group_mitigation_kpis,
        ("All Assets", month, "High", 2, 1, 1.5, 1.5),
        ("All Assets", month, "Low", 1, 1, 12.0, 12.0),
        ("All Assets", month, None, 3, 2, 5.0, 3.0),
        ("All Assets", None, None, 3, 2, 5.0, 3.0),
        ("Sales", month, "Low", 1, 1, 12.0, 12.0),
        ("Sales", month, None, 1, 1, 12.0, 12.0),
        ("Sales", None, None, 1, 1, 12.0, 12.0),
    )


def test_spike_requires_full_baseline_window_five_detections_and_over_3x_baseline(
    landing, check
):
    daily_counts = [("tie", 1, 56), ("tie", 29, 6), ("above", 1, 55), ("above", 29, 6)]
    daily_counts += [("early", 28, 9), ("few", 29, 4), ("new", 30, 5)]
    events = (
        make_detection(
            january(day, hours=hour, seconds=n),
            "aZ"[n % 2],
            os={"publisher_name": publisher},
        )
        for hour, (publisher, day, count) in enumerate(daily_counts)
        for n in range(count)
    )
    landing.land("incident_events", *events)
    check(
        incidents.detection_spikes,
        ("above", date(2024, 1, 29), 6, 55 / 28, "Z"),
        ("new", date(2024, 1, 30), 5, 0.0, "a"),
    )


def test_as_of_join_ignores_scores_dated_after_detection(landing, check):
    land_scores(landing, (10, "CVE-2024-0001", 0.1), (20, "CVE-2024-0001", 0.2))
    detection_times = january(10, seconds=-1), january(10), january(20, seconds=-1)
    events = (
        make_detection(ts, "CVE-2024-0001", created_nano=n)
        for n, ts in enumerate(detection_times)
    )
    landing.land(
        "incident_events",
        *events,
        make_detection(january(25), "unscored", created_nano=9),
    )
    check(
        vulnerabilities.score_at_detection,
        (0, 1, "CVE-2024-0001", None, None, 0.2),
        (1, 1, "CVE-2024-0001", date(2024, 1, 10), 0.1, 0.2),
        (2, 1, "CVE-2024-0001", date(2024, 1, 10), 0.1, 0.2),
        (9, 1, "unscored", None, None, None),
    )


def test_feed_statuses_determine_conflicts_and_fleet_exposure(landing, check):
    landing.land("agent_endpoints", endpoint(1), endpoint(2, endpoint_name=""))
    landing.land(
        "scanner_assets", make_asset("u", "HOST-1.corp"), make_asset("nameless")
    )
    states = [
        ("A", "FIXED"),
        ("A", None),
        ("B", "Patched"),
        ("C", "FIXED"),
        ("N/A", "OPEN"),
    ]
    findings = (
        make_finding("u", cve, vulnerability_state=state) for cve, state in states
    )
    landing.land("scanner_findings", *findings, make_finding("nameless", "A"))
    landing.land(
        "incident_events",
        make_detection(january(1), "A", created_nano=9),
        mitigation(january(1), "A", created_nano=10),
        make_detection(january(1), "B", created_nano=11),
        mitigation(january(1), "C", created_nano=12),
        mitigation(january(1), "A", created_nano=13, number=2),
    )
    check(
        reconciliation.feed_status_conflicts,
        ("HOST-1", "A", "Agent", 10, 2, 2),
        ("HOST-1", "B", "Scanner", 11, 1, 1),
    )
    check(
        reconciliation.cve_fleet_exposure,
        ("A", 2, 0, 2, 2, 1, None),
        ("B", 1, 1, 0, 1, 1, None),
        ("C", 1, 0, 0, 0, 0, None),
    )


def test_endpoint_posture_counts_distinct_values_and_defaults_to_zero(landing, check):
    landing.land("agent_endpoints", endpoint(1), endpoint(2, endpoint_hash=None))
    landing.land(
        "endpoint_groups", *({"group_id": n, "endpoint_id": 1} for n in (7, 7, 8))
    )
    landing.land(
        "installed_software", *(endpoint(1, product_id=n) for n in (5, 5, None))
    )
    critical_record = {"vulnerability": {"id": 1, "cve": "A", "severity": "Critical"}}
    page = make_vulnerability_page(1, "B", "B")
    landing.land(
        "vulnerability_pages", page | {"records": [critical_record, *page["records"]]}
    )
    landing.land("patch_pages", make_patch_page(1, "P", "P", "Q", "R"))
    versions = (1, 1, "Failed"), (1, 2, "Succeeded"), (3, 3, "Failed")
    landing.land(
        "task_events",
        *(
            make_task_event(january(created), january(updated), status)
            for created, updated, status in versions
        ),
    )
    landing.land("incident_events", attempt(january(1)), attempt(january(1)))
    landing.land(
        "scanner_assets", make_asset("u", " HOST-1 "), make_asset("v", "host-2.corp")
    )
    check(
        inventory.endpoint_posture,
        (1, "host-1", 2, 1, 2, 1, 3, 1, 1, True),
        (2, "host-2", 0, 0, 0, 0, 0, 0, 0, False),
    )


def test_outcomes_count_latest_versions_and_break_ties_by_code_point(landing, check):
    def make_failed_task(day: int, message: str) -> dict:
        package = {"status": "Failed", "message": message}
        return make_task_event(january(day), january(day), "Failed", package=package)

    landing.land(
        "task_events",
        make_task_event(january(1), january(1, seconds=90), "Succeeded", number=2),
        make_task_event(january(1), january(1), "Waiting", number=2),
        *(
            make_failed_task(day, message)
            for day, message in enumerate(["a", "Z", "", ""], 2)
        ),
        make_task_event(january(8), january(8), "Running", automation_id=None),
    )
    check(
        tasks.automation_outcomes,
        (1, 5, 2, 1, 4, 0, 0, 0.2, 1.5, "Z"),
        (None, 1, 1, 0, 0, 0, 1, None, None, None),
    )


def test_offline_period_ends_only_when_poll_reports_alive(landing, check):
    for day, alive in {1: False, 2: None, 4: False, 5: True, 6: False}.items():
        last_contact_ms = epoch_millis(january(day)) if day != 4 else None
        snapshot = endpoint(1, alive=alive, updated_ms=last_contact_ms)
        landing.land("agent_endpoints", snapshot, run_at=january(day))
    check(
        inventory.offline_spells,
        (1, january(1), january(4), 2, None, january(5)),
        (1, january(6), january(6), 1, january(6), None),
    )


def test_versions_are_padded_and_compared_numerically(landing, check):
    versions = [
        (1, "3.9"),
        (1, "2"),
        (2, " 3,10 "),
        (3, "3.10.0"),
        (4, "03.9.1"),
        (5, "9-beta"),
    ]
    installations = (
        endpoint(n, product_id=7, version_name=version) for n, version in versions
    )
    landing.land("installed_software", *installations)
    check(
        software.software_version_lag,
        (1, 7, "3.9.0.0", "3.10.0.0", 2),
        (4, 7, "3.9.1.0", "3.10.0.0", 1),
    )


def test_patches_rank_by_critical_then_total_exposures_then_id(landing, check):
    def make_record(
        patch_id: int, cve: str, severity: str = "Low", patch_name: str | None = None
    ) -> dict:
        vulnerability = {"id": 1, "cve": cve, "severity": severity}
        return {
            "vulnerability": vulnerability,
            "patch": {"id": patch_id, "name": patch_name},
        }

    land_scores(landing, (1, "CVE-2024-0001", 0.9), (2, "CVE-2024-0001", 0.3))
    records = [
        make_record(9, "CVE-2024-0001", "Critical", name) for name in ("b", "a", None)
    ]
    records += [
        make_record(8, "B"),
        make_record(8, "C"),
        make_record(7, "D"),
        make_record(6, "E"),
        make_record(0, "F"),
    ]
    landing.land("vulnerability_pages", make_vulnerability_page(1, records=records))
    check(
        vulnerabilities.patch_impact,
        (9, "a", 1, 1, 1, 1, 0.3, 1),
        (8, None, 1, 2, 2, 0, None, 2),
        (6, None, 1, 1, 1, 0, None, 3),
        (7, None, 1, 1, 1, 0, None, 4),
    )


def test_exposure_is_overdue_only_strictly_after_its_deadline(spark, landing, tmp_path):
    landing.land("agent_endpoints", endpoint(1))
    landing.land(
        "incident_events",
        *(
            make_detection(january(day), cve)
            for cve, day in {"A": 1, "B": 2, "C": 26}.items()
        ),
        mitigation(january(3), "A"),
        mitigation(january(5), "B"),
    )
    settings = Settings(as_of=january(31), deadline_days={"High": 2})
    context = JobContext.open(
        spark, landing.path, str(tmp_path / "warehouse"), settings
    )
    runs.scheduled_refresh(context, ["endpoints", "incidents"])
    expected_totals = (
        "All Assets",
        date(2024, 1, 1),
        "High",
        2,
        3,
        1,
        1,
        1,
        2 / 3,
        2.0,
        3.0,
    )
    assert_same_rows(rows(audit_deadlines(context)), [expected_totals])
    overdue_df = context.warehouse.late_exposures.read()
    assert rows(overdue_df, "cve", "due_at") == [("B", january(4)), ("C", january(28))]


def test_refetch_plan_lists_missing_responses_and_pagination_gaps(landing, check):
    landing.land("agent_endpoints", *map(endpoint, (1, 2, 3, 4)))
    pages = (
        make_vulnerability_page(1, "A", "B", page_offset=offset, total_count=10)
        for offset in (0, 1, 5, 12)
    )
    landing.land(
        "vulnerability_pages",
        *pages,
        make_vulnerability_page(2, total_count=None),
        make_vulnerability_page(4),
    )
    check(
        vulnerabilities.refetch_plan,
        ("vulnerabilities", january(31), "hash-1", 3, 2, "gap"),
        ("vulnerabilities", january(31), "hash-1", 7, 3, "gap"),
        ("vulnerabilities", january(31), "hash-2", 0, None, "no_answer"),
        ("vulnerabilities", january(31), "hash-3", 0, None, "not_asked"),
    )


def test_incident_log_is_replayed_up_to_each_poll_with_nanosecond_precision(
    landing, check
):
    poll_nanos = epoch_millis(january(10)) * 10**6
    landing.land(
        "vulnerability_pages", make_vulnerability_page(1, "A", "B"), run_at=january(10)
    )
    landing.land("vulnerability_pages", make_vulnerability_page(1), run_at=january(11))
    landing.land(
        "incident_events",
        mitigation(january(10), "A"),
        make_detection(january(10), "B", created_nano=poll_nanos + 1),
    )
    check(
        vulnerabilities.audit_incident_log,
        (january(10), "hash-1", "A", "still_listed", poll_nanos),
        (january(10), "hash-1", "B", "never_logged", None),
        (january(11), "hash-1", "B", "not_listed", poll_nanos + 1),
    )


def test_pending_patch_reports_failures_since_last_success(landing, check):
    landing.land("patch_pages", make_patch_page(1, "P-1", "untried"))
    attempts = [
        (1, "Failed"),
        (1, "Succeeded"),
        (1, "Failed"),
        (2, "Succeeded"),
        (2, "Succeeded"),
    ]
    events = (
        make_task_event(january(day), january(day), status, n)
        for day, (n, status) in enumerate(attempts, 1)
    )
    landing.land("task_events", *events)
    check(
        tasks.pending_patch_attempts,
        ("hash-1", "P-1", 3, 2, 1, january(1), "Failed", "", january(3), 1),
        ("hash-1", "untried", 0, 0, 0, None, None, None, None, 0),
    )
