"""Maintenance jobs for remediation tasks: state updates, log deletes and reboot audits."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsift.context import JobContext
from fleetsift.normalize.events import TASKS
from fleetsift.normalize.tasks import WAITING
from fleetsift.operators.joins import lookup
from fleetsift.operators.merges import (
    delete_where,
    merge_latest_versions,
    update_matching,
)
from fleetsift.plans import intake, views
from fleetsift.reports import tasks
from fleetsift.sources.feeds import filter_time_range, get_polls_after
from fleetsift.storage.folders import materialize

WAITING_PERIOD = timedelta(days=7)

# Columns that identify a task and its origin. Updates never change them.
IMMUTABLE_COLUMNS = (
    "endpoint_id",
    "task_id",
    "automation_id",
    "created_ms",
    "created_at",
)


def update_task_states(context: JobContext) -> None:
    """Upsert the task versions logged since the last call into the task state table."""
    states_table = context.warehouse.task_states
    new_polls = get_polls_after(
        context.warehouse.event_log(TASKS).read(), states_table.position()
    )
    if new_polls:
        latest_df = tasks.get_latest_versions(new_polls.rows.select(*TASKS.schema))
        if states_table.exists():
            updates_df = materialize(latest_df, "task-versions")
            latest_df = merge_latest_versions(
                states_table.read(), updates_df, "created_nano", TASKS.key
            )
        states_table.overwrite(latest_df, new_polls.end)


def refresh_waiting_tasks(context: JobContext) -> None:
    """Update the stored task states of automations with a waiting task in the last seven days.

    Applies the latest version of each task in that period. No rows are inserted.
    """
    states_table = context.warehouse.task_states
    now = context.settings.as_of
    cutoff = now - WAITING_PERIOD
    stored_df = states_table.read()
    recent_df = filter_time_range(
        intake.read(context, TASKS.feed), TASKS.key, cutoff, now
    )
    waiting_automations = tasks.find_waiting_automations(stored_df, cutoff)
    versions_df = lookup(
        TASKS.events(recent_df, context.settings),
        waiting_automations,
        ["automation_id"],
        "semi",
    )
    updates_df = materialize(tasks.get_latest_versions(versions_df), "task-updates")
    merged_df = update_matching(
        stored_df, updates_df, "created_nano", keep=IMMUTABLE_COLUMNS
    )
    states_table.overwrite(merged_df, states_table.position())


def delete_waiting_tasks(context: JobContext, cutoff: datetime) -> int:
    """Delete logged waiting versions of tasks created after the cutoff and return the count."""
    return _delete_from_log(
        context, tasks.created_after(cutoff) & tasks.has_status(WAITING)
    )


def delete_automation_tasks(
    context: JobContext, cutoff: datetime, automation_id: int
) -> int:
    """Delete all versions of an automation's tasks created after the cutoff and return the count."""
    matches_automation = F.col("automation_id") == automation_id
    return _delete_from_log(context, tasks.created_after(cutoff) & matches_automation)


def _delete_from_log(context: JobContext, condition: Column) -> int:
    """Delete matching rows from the task log, rewriting only the affected month partitions.

    The cursor is first rewound to the earliest poll in those months, so the next sync reloads the
    deleted rows and also repairs any partition left incomplete by an interrupted rewrite.
    """
    log = context.warehouse.event_log(TASKS)
    delete_counts_by_month = dict(
        log.read().filter(condition).groupBy(log.month).count().collect()
    )
    if delete_counts_by_month:
        affected_df = log.read(delete_counts_by_month)
        context.warehouse.cursor(TASKS.name).rewind(
            affected_df.agg(F.min("run_at")).first()[0]
        )
        log.replace_dates(delete_where(affected_df, condition), delete_counts_by_month)
    return sum(delete_counts_by_month.values())


def audit_reboots(context: JobContext) -> None:
    """Store the endpoints with a pending reboot and publish the dashboard views."""
    warehouse = context.warehouse
    today = context.settings.as_of.date()
    pending_df = tasks.pending_reboots(
        warehouse.events(TASKS), warehouse.endpoints.read(), today
    )
    warehouse.reboot_audit.overwrite(pending_df)
    views.publish_temp_views(context, views.DASHBOARD_VIEWS)
