"""Queries that replay the agent's scheduled runs and report on the loaded data."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetsift.concurrency import run_concurrently
from fleetsift.normalize.events import EVENT_LOG_SPECS, INCIDENTS, TASKS
from fleetsift.normalize.patches import PATCHES
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.operators.merges import union_all
from fleetsift.plans import inventory, logs, runs, scanner, views
from fleetsift.queries.support import AS_OF, create_temp_context
from fleetsift.queries.tasks import LAST_REFRESH
from fleetsift.reports import integrity
from fleetsift.sources.feeds import Feeds

LAST_LOG_SYNC = AS_OF - timedelta(days=7)


def initial_sync(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load an empty warehouse with a six-month lookback and return its eight tables' sizes."""
    context = create_temp_context(spark, feeds_path)
    runs.raise_on_failures(runs.initial_sync(context))
    warehouse = context.warehouse
    return integrity.compute_table_sizes(
        {
            "endpoints": warehouse.endpoints.read(),
            "groups": warehouse.groups.read(),
            "group_members": warehouse.group_members.read(),
            "apps": warehouse.apps.read(),
            "incidents": warehouse.events(INCIDENTS),
            "tasks": warehouse.events(TASKS),
            "active_vulnerabilities": warehouse.answered(VULNERABILITIES).read(),
            "endpoint_patches": warehouse.answered(PATCHES).read(),
        }
    )


def incremental_sync(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Incrementally load event logs last synced a week ago and return the new events."""
    context = create_temp_context(spark, feeds_path)
    for run_context in (context.at(LAST_LOG_SYNC), context):
        runs.raise_on_failures(runs.incremental_sync(run_context))
    return union_all(
        integrity.get_new_events(
            spec, context.warehouse.event_log(spec).read(), LAST_LOG_SYNC
        )
        for spec in (INCIDENTS, TASKS)
    )


def scheduled_refresh(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Refresh a warehouse that was last refreshed three days ago and return its table sizes."""
    context = create_temp_context(spark, feeds_path)
    previous_context = context.at(LAST_REFRESH)
    cumulative_reports = ["endpoint_status", "patches"]
    run_concurrently(
        spark,
        lambda: runs.raise_on_failures(
            runs.scheduled_refresh(previous_context, cumulative_reports)
        ),
        lambda: logs.sync_log(context, TASKS, end=LAST_REFRESH),
    )
    runs.raise_on_failures(runs.scheduled_refresh(context))
    warehouse = context.warehouse
    return integrity.compute_table_sizes(
        {
            "endpoints": warehouse.endpoints.read(),
            "endpoint_status": warehouse.endpoint_status.read(),
            "groups": warehouse.groups.read(),
            "group_members": warehouse.group_members.read(),
            "endpoint_patches": warehouse.answered(PATCHES).read(),
            "apps": warehouse.apps.read(),
            "tasks": warehouse.task_states.read(),
        }
    )


def quarantine_summary(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the polled feeds and count the quarantined records by source and reason."""
    context = create_temp_context(spark, feeds_path)
    reports = ["incidents", "impersonation", "tasks", "vulnerabilities", "patches"]
    run_concurrently(
        spark,
        lambda: runs.raise_on_failures(runs.scheduled_refresh(context, reports)),
        lambda: scanner.scanner_sync(context),
    )
    return views.quarantine_summary(context)


def feed_counts(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the source row counts for each event log, for validating a load."""
    feeds = Feeds(spark, feeds_path)
    counts = (
        integrity.summarize_feed(spec, feeds.read(spec.feed))
        for spec in EVENT_LOG_SPECS
    )
    return union_all(counts)


def rebuild_cursors(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Recover each feed's size and resume position from tables that have no saved cursors."""
    context = create_temp_context(spark, feeds_path)
    load_jobs = [
        partial(logs.store_events, context, spec, context.feeds.read(spec.feed))
        for spec in EVENT_LOG_SPECS
    ]
    run_concurrently(spark, partial(inventory.sync_endpoints, context), *load_jobs)
    logs.rebuild_cursors(context)
    return context.warehouse.feed_positions.read()
