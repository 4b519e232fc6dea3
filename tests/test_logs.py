"""Test event log ingestion and task state maintenance."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from fleetsift.functions.times import to_epoch_nanos
from fleetsift.normalize.events import ASSET_EVENTS, IMPERSONATION, INCIDENTS, TASKS
from fleetsift.plans import inventory, logs, tasks
from tests.compare import rows, values
from tests.landing import (
    attempt,
    make_detection,
    endpoint,
    make_event,
    january,
    mitigation,
    make_task_event,
)


def test_incidents_use_defaults_expected_by_dashboards(context, landing):
    landing.land(
        "incident_events",
        make_event(
            "DetectedVulnerability",
            january(1),
            detected_ms=5,
            os={},
            product={"name": "App"},
        ),
        mitigation(
            january(2), detected_ms=5, product={"publisher_id": 7, "name": "App"}
        ),
    )
    logs.sync_log(context, INCIDENTS)
    columns = ("cve", "severity", "publisher", "product", "patch_id", "detected_ms")
    assert rows(context.warehouse.events(INCIDENTS), *columns) == [
        ("CVE-1", "High", "7", "App", 0, 5),
        ("Error", "Error", "Error", "", 0, 0),
    ]


def test_sync_stores_late_events_and_ignores_duplicates(context, landing):
    landing.land(
        "incident_events", make_detection(january(20), "CVE-1"), run_at=january(21)
    )
    logs.sync_log(context, INCIDENTS)
    duplicate = make_detection(january(20), "CVE-2")
    late = make_detection(datetime(2023, 3, 1), "CVE-3")
    landing.land("incident_events", duplicate, late, run_at=january(22))
    logs.sync_log(context, INCIDENTS)
    assert values(context.warehouse.events(INCIDENTS), "cve") == ["CVE-1", "CVE-3"]


def test_sync_resumes_from_cursor_and_completes_partial_poll(context, landing):
    landing.land(
        "incident_events", make_detection(january(1), "CVE-1"), run_at=january(21)
    )
    logs.sync_log(context, INCIDENTS)
    landing.land(
        "incident_events",
        make_detection(january(2), "behind the cursor"),
        run_at=january(20),
    )
    landing.land(
        "incident_events", make_detection(january(3), "CVE-3"), run_at=january(21)
    )
    logs.sync_log(context, INCIDENTS)
    assert values(context.warehouse.events(INCIDENTS), "cve") == ["CVE-1", "CVE-3"]


def test_sync_is_idempotent_after_crash_before_cursor_save(context, landing):
    landing.land(
        "incident_events",
        make_detection(january(1)),
        make_detection(january(2), endpoint_id=None),
    )
    logs.store_events(context, INCIDENTS, context.feeds.read("incident_events"))
    logs.sync_log(context, INCIDENTS)
    assert context.warehouse.events(INCIDENTS).count() == 1
    [(reason, record)] = rows(
        context.warehouse.quarantine("incidents").read(), "reason", "record"
    )
    assert reason == "missing endpoint_id"
    assert json.loads(record)["created_nano"] == to_epoch_nanos(january(2))


def test_each_log_applies_its_own_event_types_and_validation_rules(context, landing):
    landing.land(
        "incident_events",
        make_event(
            "NewEndpoint",
            january(1),
            endpoint_id=None,
            endpoint_name=None,
            endpoint_os="Os",
        ),
        attempt(january(2), process=None),
        attempt(january(2), "second.exe"),
    )
    logs.sync_log(context, ASSET_EVENTS)
    logs.sync_log(context, IMPERSONATION)
    warehouse = context.warehouse
    changes = rows(
        warehouse.events(ASSET_EVENTS), "endpoint_name", "publisher", "product"
    )
    assert changes == [("n/a", "Error", "Os")]
    assert values(warehouse.events(IMPERSONATION), "source_process") == ["second.exe"]
    reasons = values(warehouse.quarantine("impersonation").read(), "reason")
    assert reasons == ["missing process.name"]


def test_backfill_loads_slice_boundaries_once_and_excludes_range_bounds(
    context, landing
):
    start = datetime(2023, 1, 1)
    slice_boundary = datetime(2023, 1, 31)
    end = datetime(2023, 3, 5)
    just_after_start = make_detection(start, created_nano=to_epoch_nanos(start) + 1)
    landing.land(
        "incident_events",
        *map(mitigation, (start, slice_boundary, end)),
        just_after_start
    )
    for _ in range(2):
        slices_df = logs.backfill_incidents(context, "2023-01-01", "2023-03-05")
        assert rows(
            slices_df, "slice_no", "slice_end", "detections", "mitigations"
        ) == [
            (0, slice_boundary, 1, 0),
            (1, datetime(2023, 3, 2), 0, 1),
            (2, end, 0, 0),
        ]
    assert context.warehouse.events(INCIDENTS).count() == 2
    assert context.warehouse.cursor("incidents").load() is None


@pytest.mark.parametrize(
    "days", [("1/1/2023", "2023-02-01"), ("2023-02-01", "2023-02-01")]
)
def test_backfill_rejects_invalid_date_range(context, days):
    with pytest.raises(ValueError):
        logs.backfill_incidents(context, *days)


def test_rebuilt_cursors_ignore_future_events_and_allow_sync_to_resume(
    context, landing
):
    future_event = make_detection(datetime(2030, 1, 1))
    landing.land(
        "incident_events", make_detection(january(10)), future_event, run_at=january(11)
    )
    logs.sync_log(context, INCIDENTS)
    Path(context.warehouse.cursor("incidents").path).unlink()

    logs.rebuild_cursors(context)
    positions = {
        row.feed: row for row in context.warehouse.feed_positions.read().collect()
    }
    assert positions["incidents"][1:] == (
        2,
        to_epoch_nanos(january(10)),
        to_epoch_nanos(january(10)),
    )
    assert positions["tasks"][1:] == (0, None, to_epoch_nanos(datetime(2022, 1, 1)))
    assert context.warehouse.cursor("incidents").load().run_at == january(10)

    landing.land("incident_events", make_detection(january(2)), run_at=january(12))
    logs.sync_log(context, INCIDENTS)
    assert context.warehouse.events(INCIDENTS).count() == 3


def test_paired_task_fields_are_blank_when_either_is_missing(context, landing):
    partial_fields = {
        "task_user": {"first_name": "Ana"},
        "package": {"status": "Failed"},
    }
    task_event = make_task_event(
        january(1), january(1), "", patch={"file_name": "f"}, **partial_fields
    )
    landing.land("task_events", task_event)
    logs.sync_log(context, TASKS)
    columns = ("user_name", "action_status", "message", "patch_file_name")
    assert rows(context.warehouse.events(TASKS), *columns) == [("", "", "", "")]


def test_task_states_keep_latest_version_and_ignore_stale_updates(context, landing):
    polls = {
        10: [
            make_task_event(january(1), january(9), "Failed"),
            make_task_event(january(2), january(2), "Waiting"),
        ],
        11: [make_task_event(january(3), january(3), "Waiting")],
        12: [
            make_task_event(january(1), january(8), "Running"),
            make_task_event(january(2), january(7), "Succeeded"),
        ],
    }
    for day, task_events in polls.items():
        landing.land("task_events", *task_events, run_at=january(day))
        logs.sync_log(context, TASKS)
        tasks.update_task_states(context)
    assert rows(
        context.warehouse.task_states.read(), "created_at", "action_status"
    ) == [
        (january(1), "Failed"),
        (january(2), "Succeeded"),
        (january(3), "Waiting"),
    ]


def test_refresh_updates_only_automations_with_recent_waiting_tasks(context, landing):
    landing.land(
        "task_events",
        make_task_event(january(26), january(26), "Waiting", automation_id=1),
        make_task_event(january(23), january(23), "Waiting", automation_id=2),
    )
    logs.sync_log(context, TASKS)
    tasks.update_task_states(context)
    landing.land(
        "task_events",
        make_task_event(
            january(26), january(29), "Succeeded", automation_id=1, number=9
        ),
        make_task_event(january(26), january(28), "Running", automation_id=1),
        make_task_event(january(23), january(30), "Succeeded", automation_id=2),
        make_task_event(january(27), january(27), "Waiting", automation_id=1),
    )
    for _ in range(2):
        tasks.refresh_waiting_tasks(context)
        states_df = context.warehouse.task_states.read()
        assert rows(
            states_df, "automation_id", "action_status", "endpoint_id", "endpoint_name"
        ) == [
            (1, "Succeeded", 1, "host-9"),
            (2, "Waiting", 1, "host-1"),
        ]


def test_next_sync_reingests_deleted_tasks(context, landing):
    december = datetime(2023, 12, 1)
    landing.land(
        "task_events", make_task_event(december, december, "Waiting"), run_at=december
    )
    landing.land(
        "task_events",
        make_task_event(january(25), january(25), "Waiting", automation_id=None),
        make_task_event(january(26), january(26), "Running", automation_id=2),
    )
    logs.sync_log(context, TASKS)
    assert tasks.delete_waiting_tasks(context, january(24)) == 1
    assert tasks.delete_automation_tasks(context, january(24), 2) == 1
    assert tasks.delete_automation_tasks(context, january(24), 1) == 0
    assert values(context.warehouse.events(TASKS), "created_at") == [december]
    logs.sync_log(context, TASKS)
    assert context.warehouse.events(TASKS).count() == 3


def test_audit_reboots_registers_pending_reboots_view(spark, context, landing):
    landing.land("agent_endpoints", endpoint(1), endpoint(2))
    landing.land(
        "task_events",
        make_task_event(january(1), january(28, hours=23), "PendingReboot", number=1),
        make_task_event(january(2), january(3), "PendingReboot", number=2),
        make_task_event(january(2), january(4), "Succeeded", number=2),
        make_task_event(january(5), january(5), "PendingReboot", number=3),
    )
    inventory.sync_endpoints(context)
    logs.sync_log(context, TASKS)
    tasks.audit_reboots(context)
    assert rows(spark.table("pending_reboots"), "hostname", "days_pending") == [
        ("host-1", 3)
    ]
