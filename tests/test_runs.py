"""Tests for scheduled runs, incremental loads and the CLI."""

import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from fleetsift import JobContext, cli
from fleetsift.normalize.events import INCIDENTS, TASKS
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.plans import runs, scanner
from fleetsift.plans.answers import sync_changed
from fleetsift.sources.csv_reports import read_report
from tests.compare import rows, values
from tests.landing import (
    make_vulnerability_page,
    make_asset,
    make_detection,
    endpoint,
    make_finding,
    january,
    make_task_event,
)


def test_initial_sync_uses_lookback_window_and_later_syncs_are_incremental(
    spark, context, landing
):
    event_times = {
        "too old": datetime(2023, 12, 31),
        "recent": january(1),
        "right now": january(31),
    }
    landing.land(
        "incident_events",
        *(make_detection(event_time, cve) for cve, event_time in event_times.items()),
    )
    landing.land("agent_endpoints", endpoint(1))
    assert runs.sync(context, lookback_months=1) == {}
    assert values(spark.table("incidents_enriched"), "cve") == ["recent"]
    assert context.warehouse.endpoint_status.read().count() == 1

    next_poll = january(31, hours=4)
    landing.land(
        "incident_events", make_detection(january(2), "late"), run_at=next_poll
    )
    landing.land("agent_endpoints", endpoint(2), run_at=next_poll)
    assert runs.sync(context.at(next_poll)) == {}
    assert {"recent", "right now", "late"} <= set(
        values(spark.table("incidents_enriched"), "cve")
    )
    assert values(context.warehouse.endpoints.read(), "endpoint_id") == [1]


def test_report_failure_is_recorded_and_setup_is_retried(context, landing):
    landing.land("incident_events", make_detection(january(1)))
    file = landing.land(
        "task_events", make_task_event(january(1), january(1), "Waiting")
    )
    original_bytes = file.read_bytes()
    # Truncate the file so the tasks report fails.
    file.write_bytes(original_bytes[:-20])

    assert list(runs.sync(context)) == ["tasks"]
    assert values(context.warehouse.failures.read(), "report") == ["tasks"]
    assert context.warehouse.events(INCIDENTS).count() == 1
    assert context.warehouse.setup.load() is None

    file.write_bytes(original_bytes)
    assert runs.sync(context) == {}
    assert [context.warehouse.events(kind).count() for kind in (INCIDENTS, TASKS)] == [
        1,
        1,
    ]
    assert context.warehouse.setup.load() is not None


def test_refresh_runs_one_or_all_reports(context, landing):
    landing.land("agent_endpoints", endpoint(1))
    assert runs.scheduled_refresh(context, ["apps"]) == {}
    assert context.warehouse.apps.exists() and not context.warehouse.endpoints.exists()
    assert runs.scheduled_refresh(context, list(runs.REPORTS)) == {}
    assert context.warehouse.endpoints.read().count() == 1
    with pytest.raises(ValueError, match="unknown reports"):
        runs.scheduled_refresh(context, ["weather"])


def test_endpoints_load_before_any_other_report_starts(context, monkeypatch):
    steps = []

    def record_start_and_end(name: str, _: JobContext) -> None:
        steps.append(name)
        time.sleep(0.05)
        steps.append(name)

    monkeypatch.setattr(
        runs,
        "REPORTS",
        {name: partial(record_start_and_end, name) for name in runs.REPORTS},
    )
    runs.scheduled_refresh(context, list(runs.REPORTS)[::-1])
    assert steps[:2] == ["endpoints"] * 2 and steps[-2:] == ["waiting_tasks"] * 2


def test_poll_with_unchanged_counts_does_not_rewrite_table(context, landing):
    table = context.warehouse.answered(VULNERABILITIES)
    locations = set()
    for day in (30, 31):
        landing.land("agent_endpoints", endpoint(1), run_at=january(day))
        landing.land(
            "vulnerability_pages",
            make_vulnerability_page(1, "CVE-1"),
            run_at=january(day),
        )
        sync_changed(context, VULNERABILITIES)
        assert table.position().run_at == january(day)
        locations.add(table.location())
    assert len(locations) == 1


def test_cli_runs_jobs_and_queries_their_views(spark, context, landing, tmp_path):
    landing.land("scanner_assets", make_asset("u", "north-1"))
    landing.land("scanner_findings", make_finding("u"))
    path_args = ["--feeds", landing.path, "--warehouse", context.warehouse.root]
    (tmp_path / "rules.toml").write_text('group_keywords = ["SOUTH", "NORTH"]')
    options = ["--settings", str(tmp_path / "rules.toml"), "--database", "command_line"]
    cli.main([*path_args, *options, "--as-of", "2024-01-31T22:00-05:00", "reconcile"])
    findings_df = spark.newSession().table("command_line.findings")
    assert rows(findings_df, "hostname", "detection_date") == [
        ("NORTH-1", datetime(2024, 2, 1, 3))
    ]
    assert values(spark.newSession().table("command_line.security_gap"), "cve_id") == [
        "CVE-1"
    ]
    statement = "SELECT string(snapshot_date), group_name FROM mitigation_history"
    cli.main([*path_args, "sql", statement, "--csv", str(tmp_path / "out")])
    output_df = read_report(
        spark, str(tmp_path / "out"), {"day": "string", "name": "string"}
    )
    assert rows(output_df) == [("2024-02-01", "NORTH")]


def test_list_superseded_prints_only_versions_older_than_current(
    context, landing, capsys
):
    table = context.warehouse.apps
    for _ in range(2):
        table.overwrite(table.read())
    Path(table.path, "v00000003").mkdir()
    cli.main(
        [
            "--feeds",
            landing.path,
            "--warehouse",
            context.warehouse.root,
            "list-superseded",
        ]
    )
    assert capsys.readouterr().out.splitlines() == [f"{table.path}/v00000001"]


@pytest.mark.parametrize(
    "command",
    [
        "refresh --report endpoints",
        "resume-endpoints",
        "scanner",
        "log tasks --start 2024-01-01",
        "backfill 2024-01-01 2024-01-31",
        "delete-tasks 2024-01-24 --automation 3",
        "scores",
        "export software incidents incidents_clean mitigation_time",
        "export",
        "report",
        "deadlines",
        "stream patch_confirmations",
        "backfill-history",
        "delete-unreported-assets",
        "quarantine-orphans",
        "audit-reboots",
        "rebuild-cursors",
    ],
)
def test_every_command_handles_empty_feeds(context, landing, command):
    cli.main(
        [
            "--feeds",
            landing.path,
            "--warehouse",
            context.warehouse.root,
            *command.split(),
        ]
    )
