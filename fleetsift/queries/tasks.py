"""Queries for remediation tasks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.normalize.events import TASKS
from fleetsift.normalize.patches import PATCHES
from fleetsift.plans import tasks as jobs
from fleetsift.plans.inventory import sync_endpoints
from fleetsift.plans.logs import sync_log
from fleetsift.queries.support import AS_OF, FeedBackedTables, create_temp_context
from fleetsift.reports import tasks
from fleetsift.sources.feeds import get_latest_poll_rows

LAST_REFRESH = AS_OF - timedelta(days=3)
WAITING_CUTOFF = AS_OF - jobs.WAITING_PERIOD


def sync_tasks(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the remediation task log, with one row per task version."""
    context = create_temp_context(spark, feeds_path)
    sync_log(context, TASKS)
    return context.warehouse.events(TASKS)


def refresh_waiting_tasks(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load task states as of three days ago, then refresh the automations still waiting."""
    context = create_temp_context(spark, feeds_path)
    sync_log(context, TASKS, end=LAST_REFRESH)
    jobs.update_task_states(context)
    jobs.refresh_waiting_tasks(context)
    return context.warehouse.task_states.read()


def delete_recent_tasks(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Delete the past week's rows that are waiting or belong to the automation with most waiting."""
    context = create_temp_context(spark, feeds_path)
    sync_log(context, TASKS)
    waiting_counts = tasks.find_waiting_automations(
        context.warehouse.events(TASKS), WAITING_CUTOFF
    )
    top_automation = waiting_counts.orderBy(
        F.desc("waiting_rows"), "automation_id"
    ).first()
    jobs.delete_waiting_tasks(context, WAITING_CUTOFF)
    if top_automation is not None:
        jobs.delete_automation_tasks(
            context, WAITING_CUTOFF, top_automation.automation_id
        )
    return context.warehouse.events(TASKS)


def pending_reboots(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the audit table of hosts with a pending reboot and the number of days pending."""
    context = create_temp_context(spark, feeds_path)
    run_concurrently(
        spark, lambda: sync_endpoints(context), lambda: sync_log(context, TASKS)
    )
    jobs.audit_reboots(context)
    return context.warehouse.reboot_audit.read()


def waiting_automations(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Find automations with tasks from the past week whose latest version is still waiting."""
    task_states = tasks.get_latest_versions(FeedBackedTables(spark, feeds_path).tasks)
    return tasks.find_waiting_automations(task_states, WAITING_CUTOFF)


def automation_outcomes(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Summarize each automation's task outcomes and the duration of its successful tasks."""
    return tasks.summarize_automation_outcomes(
        FeedBackedTables(spark, feeds_path).tasks
    )


def pending_patch_attempts(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Summarize each pending patch's install attempts, outcome and success on other endpoints."""
    tables = FeedBackedTables(spark, feeds_path)
    pending_patches = PATCHES.record_keys(
        get_latest_poll_rows(tables.feeds.recent(PATCHES.feed))
    )
    return tasks.summarize_patch_attempts(
        pending_patches.withColumnRenamed("id", "patch_name"), tables.tasks
    )
