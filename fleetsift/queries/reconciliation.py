"""Queries that reconcile agent findings with scanner findings."""

from pyspark.sql import DataFrame, SparkSession

from fleetsift.normalize.staging import Staging
from fleetsift.plans import reconcile, views
from fleetsift.queries.support import SETTINGS, FeedBackedTables, create_temp_context
from fleetsift.reports import reconciliation
from fleetsift.sources.feeds import Feeds


def _build_finding_counts(feeds: Feeds) -> DataFrame:
    return reconciliation.build_finding_counts(Staging.from_feeds(feeds), SETTINGS)


def reconcile_feeds(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Run the full reconciliation and return the fact table of findings and their source feeds."""
    context = create_temp_context(spark, feeds_path)
    reconcile.reconcile_feeds(context)
    return context.warehouse.findings.read().select(*reconciliation.FINDINGS_SCHEMA)


def stage_scanner_feed(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Stage the scanner's latest poll and return each finding with its asset."""
    context = create_temp_context(spark, feeds_path)
    reconcile.stage_scanner_feed(context)
    return reconcile.staged(context).scanner_rows()


def stage_agent_feed(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Stage the agent's host list and incidents and return each incident with its endpoint."""
    context = create_temp_context(spark, feeds_path)
    reconcile.stage_agent_feed(context)
    return reconcile.staged(context).agent_rows()


def mitigation_history(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Backfill each business group's share of resolved findings for every scan date."""
    context = create_temp_context(spark, feeds_path)
    reconcile.backfill_history(context)
    return context.warehouse.mitigation_history.read()


def mitigation_evolution(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return each group's resolved percentage in date order, for the dashboard's trend line."""
    return reconciliation.mitigation_evolution(mitigation_history(spark, feeds_path))


def security_gap(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the reconciled findings and return the dashboard view of which feeds detected each."""
    context = create_temp_context(spark, feeds_path)
    reconcile.load_findings(context, _build_finding_counts(context.feeds))
    return views.publish_temp_views(context, views.DASHBOARD_VIEWS)["security_gap"]


def asset_dimension(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the dimension table of hosts that have findings, each with its business group."""
    context = create_temp_context(spark, feeds_path)
    reconcile.load_asset_dimension(context, _build_finding_counts(context.feeds))
    return context.warehouse.asset_dimension.read()


def no_cve_by_severity(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Count the reconciled findings that have no CVE, by severity."""
    return reconciliation.no_cve_by_severity(
        _build_finding_counts(Feeds(spark, feeds_path))
    )


def feed_status_conflicts(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Find the host and CVE pairs that one feed reports as fixed and the other as open."""
    return reconciliation.find_status_conflicts(
        Staging.from_feeds(Feeds(spark, feeds_path)), SETTINGS
    )


def cve_fleet_exposure(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return each CVE's total and still-affected hosts in both feeds, with exploit probability."""
    tables = FeedBackedTables(spark, feeds_path)
    staging = Staging.from_feeds(tables.feeds)
    return reconciliation.compute_fleet_exposure(
        staging, tables.exploit_scores, SETTINGS
    )
