"""Queries on the agent's event logs and on how long vulnerabilities stay open."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetsift.functions.times import subtract_months
from fleetsift.normalize.events import (
    ASSET_EVENTS,
    IMPERSONATION,
    INCIDENTS,
    EventLogSpec,
)
from fleetsift.plans import deadlines, logs, runs
from fleetsift.queries.support import AS_OF, FeedBackedTables, create_temp_context
from fleetsift.reports import exposure, incidents
from fleetsift.reports.inventory import groups_with_all_assets

BACKLOG_START = date(2023, 6, 1)


def _sync_event_log(
    spark: SparkSession, feeds_path: str, kind: EventLogSpec
) -> DataFrame:
    context = create_temp_context(spark, feeds_path)
    logs.sync_log(context, kind)
    return context.warehouse.events(kind)


def sync_incidents(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the log of detections and mitigations, one row per event key."""
    return _sync_event_log(spark, feeds_path, INCIDENTS)


def sync_asset_events(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the log of endpoints and software added to or removed from the inventory."""
    return _sync_event_log(spark, feeds_path, ASSET_EVENTS)


def sync_impersonation_events(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the log of attempts by a process to impersonate a protected application."""
    return _sync_event_log(spark, feeds_path, IMPERSONATION)


def backfill_incidents(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Backfill the last six months of incidents and return totals per 30-day slice."""
    start = subtract_months(AS_OF, 6).date()
    end = AS_OF.date()
    return logs.backfill_incidents(
        create_temp_context(spark, feeds_path), str(start), str(end)
    )


def incidents_enriched(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return incidents enriched with the severity band of their score."""
    return incidents.enrich_incidents(FeedBackedTables(spark, feeds_path).incidents)


def mitigation_hours(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the time to mitigate, in hours, for each mitigation."""
    return incidents.mitigation_hours(FeedBackedTables(spark, feeds_path).incidents)


def incidents_by_group(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return one row per incident and group that its endpoint belongs to."""
    tables = FeedBackedTables(spark, feeds_path)
    return incidents.join_group_memberships(tables.incidents, tables.group_members)


def mitigated_and_active(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the union of mitigations and active vulnerabilities."""
    tables = FeedBackedTables(spark, feeds_path)
    mitigations = incidents.mitigations(tables.incidents)
    return incidents.union_active_vulnerabilities(
        mitigations, tables.active_vulnerabilities
    )


def detected_mitigated_active(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the union of detections, mitigations and active vulnerabilities."""
    tables = FeedBackedTables(spark, feeds_path)
    return incidents.union_active_vulnerabilities(
        tables.incidents, tables.active_vulnerabilities
    )


def detection_spikes(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the days on which a publisher's detection count spikes above its recent baseline."""
    return incidents.find_detection_spikes(
        FeedBackedTables(spark, feeds_path).incidents
    )


def approx_affected_endpoints(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return approximate counts of affected endpoints and exposures per publisher."""
    return incidents.estimate_publisher_reach(
        FeedBackedTables(spark, feeds_path).incidents
    )


def exposure_episodes(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the intervals during which an endpoint was exposed to a CVE, including reopenings."""
    return exposure.build_numbered_episodes(
        FeedBackedTables(spark, feeds_path).incidents
    )


def open_backlog_daily(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return daily burn-down counts of opened, closed and still-open exposures by severity."""
    episodes = exposure.build_episodes(FeedBackedTables(spark, feeds_path).incidents)
    return exposure.compute_open_backlog(episodes, BACKLOG_START, AS_OF.date())


def mitigation_survival(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the survival curve per severity: the fraction of exposures still open after N days."""
    return exposure.compute_survival_curve(
        exposure.build_episodes(FeedBackedTables(spark, feeds_path).incidents), AS_OF
    )


def mitigation_time_quantiles(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the approximate median and tail quantiles of time to mitigate per severity and month."""
    return exposure.compute_mitigation_quantiles(mitigation_hours(spark, feeds_path))


def group_mitigation_kpis(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the mean and exact median time to mitigate per group, month and severity."""
    tables = FeedBackedTables(spark, feeds_path)
    memberships = groups_with_all_assets(tables.group_members, tables.endpoints)
    return exposure.compute_group_kpis(
        incidents.mitigation_hours(tables.incidents), memberships
    )


def remediation_deadlines(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Report exposures that were or still are open past their deadline, by group and month."""
    context = create_temp_context(spark, feeds_path)
    required_reports = ["endpoints", "group_members", "incidents"]
    runs.raise_on_failures(runs.scheduled_refresh(context, required_reports))
    return deadlines.audit_deadlines(context)
