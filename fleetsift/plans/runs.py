"""Scheduled runs for the agent, each consisting of a list of named reports.

A failed report is recorded in the ``failures`` table and doesn't stop the others. Every run
returns its failures keyed by report name, so the caller can alert on them.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.functions.times import subtract_months
from fleetsift.normalize.events import ASSET_EVENTS, IMPERSONATION, INCIDENTS, TASKS
from fleetsift.normalize.patches import PATCHES
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.plans import answers, inventory, logs, tasks, views
from fleetsift.schema import create_literal_df
from fleetsift.storage.positions import ReadPosition

logger = logging.getLogger(__name__)

Report = Callable[[JobContext], object]
Failures = dict[str, Exception]

LOOKBACK_MONTHS = (6, 1)


def _sync_and_refresh_tasks(context: JobContext) -> None:
    tasks.update_task_states(context)
    tasks.refresh_waiting_tasks(context)


REPORTS: dict[str, Report] = {
    "endpoints": inventory.sync_endpoints,
    "endpoint_status": inventory.append_endpoint_status,
    "groups": inventory.sync_groups,
    "group_members": inventory.sync_group_members,
    "apps": inventory.sync_applications,
    "catalogue": inventory.sync_catalogue,
    "patch_tags": inventory.sync_patch_tags,
    "attributes": inventory.sync_attributes,
    "risk_factors": inventory.sync_risk_factors,
    "vulnerabilities": partial(answers.sync_changed, kind=VULNERABILITIES),
    "patches": partial(answers.sync_changed, kind=PATCHES),
    "tasks": partial(logs.sync_log, kind=TASKS),
    "incidents": partial(logs.sync_log, kind=INCIDENTS),
    "asset_events": partial(logs.sync_log, kind=ASSET_EVENTS),
    "impersonation": partial(logs.sync_log, kind=IMPERSONATION),
    "waiting_tasks": _sync_and_refresh_tasks,
}

# Reports run in stage order: most depend on the endpoints table, and waiting_tasks on the task log.
_REPORT_STAGES = {"endpoints": -1, "waiting_tasks": 1}
_SNAPSHOT_REPORTS = ("endpoints", "endpoint_status", "groups", "group_members", "apps")

DEFAULT_REFRESH_REPORTS = (*_SNAPSHOT_REPORTS, "patches", "waiting_tasks")


def sync(context: JobContext, lookback_months: int = 6) -> Failures:
    """Run an incremental sync if the warehouse is initialized, otherwise the initial sync."""
    if context.warehouse.setup.load():
        return incremental_sync(context)
    return initial_sync(context, lookback_months)


def initial_sync(context: JobContext, lookback_months: int = 6) -> Failures:
    """Populate an empty warehouse, loading event logs with a lookback of six months or one month.

    Setup is marked complete only if every report succeeds.
    """
    if lookback_months not in LOOKBACK_MONTHS:
        raise ValueError(f"the look-back is 6 months or 1, got {lookback_months}")
    now = context.settings.as_of
    start = subtract_months(now, lookback_months)
    initial_loads = {
        "vulnerabilities": partial(answers.reload_all, kind=VULNERABILITIES),
        "patches": partial(answers.reload_all, kind=PATCHES),
        "tasks": partial(logs.start_log, kind=TASKS, start=start),
        "incidents": partial(logs.start_log, kind=INCIDENTS, start=start),
    }
    failures = _run_reports(
        context, {name: REPORTS[name] for name in _SNAPSHOT_REPORTS} | initial_loads
    )
    if not failures:
        context.warehouse.setup.save(ReadPosition(now))
    return failures


def incremental_sync(context: JobContext) -> Failures:
    """Incrementally load the task and incident logs."""
    return scheduled_refresh(context, ["tasks", "incidents"])


def vulnerability_sync(context: JobContext) -> Failures:
    """Reload the endpoints, then the open vulnerabilities of endpoints whose count changed."""
    return scheduled_refresh(context, ["endpoints", "vulnerabilities"])


def scheduled_refresh(
    context: JobContext, reports: Sequence[str] = DEFAULT_REFRESH_REPORTS
) -> Failures:
    """Run the named ``REPORTS``. By default, refresh the snapshots and waiting tasks."""
    unknown = [name for name in reports if name not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports {unknown}; choose from {list(REPORTS)}")
    return _run_reports(context, {name: REPORTS[name] for name in reports})


def raise_on_failures(failures: Failures) -> None:
    """Raise an ``ExceptionGroup`` if any report failed."""
    if failures:
        raise ExceptionGroup(
            f"failed reports: {', '.join(failures)}", list(failures.values())
        )


def _run_reports(context: JobContext, reports: Mapping[str, Report]) -> Failures:
    failures: Failures = {}

    def run_report(name: str) -> None:
        try:
            reports[name](context)
        except Exception as error:
            logger.exception("The report %s failed", name)
            failures[name] = error

    def get_stage(name: str) -> int:
        return _REPORT_STAGES.get(name, 0)

    for _, stage_reports in groupby(sorted(reports, key=get_stage), get_stage):
        run_concurrently(
            context.spark, *(partial(run_report, name) for name in stage_reports)
        )
    if failures:
        _record_failures(context, failures)
    views.publish_temp_views(context, views.REPORT_VIEWS)
    return failures


def _record_failures(context: JobContext, failures: Failures) -> None:
    table = context.warehouse.failures
    now = context.settings.as_of
    rows = [
        (now, name, f"{type(error).__name__}: {error}")
        for name, error in failures.items()
    ]
    table.append_new(
        create_literal_df(context.spark, table.schema, rows).withColumn("seq", F.lit(0))
    )
