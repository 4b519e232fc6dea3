"""Test metastore views: their contents, and use in new sessions, without feeds and after loads."""

import pytest

from fleetsift import JobContext
from fleetsift.concurrency import run_concurrently
from fleetsift.plans import reconcile, runs, scanner, tasks, views
from fleetsift.queries.published import publish_views
from fleetsift.queries.support import SETTINGS
from tests.compare import values
from tests.landing import make_detection, endpoint, january


@pytest.fixture(scope="module")
def dashboard(spark, unruly_feeds, tmp_path_factory):
    """Load a warehouse, publish its views without access to the feeds and return a new session."""
    warehouse_path = str(tmp_path_factory.mktemp("published"))
    context = JobContext.open(spark, unruly_feeds, warehouse_path, SETTINGS)
    reports = ["endpoints", "group_members", "incidents", "tasks", "vulnerabilities"]
    reports += ["apps", "catalogue", "patch_tags"]
    run_concurrently(
        spark,
        lambda: runs.raise_on_failures(runs.scheduled_refresh(context, reports)),
        lambda: scanner.scanner_sync(context),
        lambda: reconcile.reconcile_findings(context),
        lambda: reconcile.backfill_history(context),
    )
    tasks.audit_reboots(context)
    views.publish_persistent_views(
        JobContext.open(spark, "no feeds", warehouse_path, SETTINGS), "lasting"
    )
    return spark.newSession()


def test_views_preserve_report_sort_order(dashboard):
    for view_name, sort_column in (
        ("severity_summary", "sort_order"),
        ("top_vulnerable_assets", "position"),
    ):
        sort_values = [
            row[sort_column]
            for row in dashboard.table(f"lasting.{view_name}").collect()
        ]
        assert len(sort_values) > 1 and sort_values == sorted(sort_values)


def test_views_reflect_later_loads_without_republishing(spark, context, landing):
    for _ in range(2):
        views.publish_persistent_views(
            context, "following", ["incidents_enriched", "unified_assets"]
        )
    assert spark.newSession().table("following.unified_assets").isEmpty()
    for day in (1, 2):
        landing.land("agent_endpoints", endpoint(day), run_at=january(day))
        landing.land(
            "incident_events",
            make_detection(january(1, days=31 * day)),
            run_at=january(day),
        )
        writer_context = JobContext.open(
            spark, landing.path, context.warehouse.root, SETTINGS
        )
        assert runs.scheduled_refresh(writer_context, ["endpoints", "incidents"]) == {}
        reader_session = spark.newSession()
        assert values(reader_session.table("following.unified_assets"), "hostname") == [
            f"host-{day}"
        ]
        assert reader_session.table("following.incidents_enriched").count() == day
