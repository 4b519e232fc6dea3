"""Queries for endpoint inventory, group membership and cross-feed identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.normalize.endpoints import endpoint_status
from fleetsift.normalize.events import IMPERSONATION
from fleetsift.normalize.patches import PATCHES
from fleetsift.plans import inventory as jobs
from fleetsift.queries.support import FeedBackedTables, create_temp_context
from fleetsift.reports import identity, inventory, posture
from fleetsift.sources.feeds import Feeds, get_latest_poll_rows


def sync_endpoints(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the endpoint inventory from the agent's latest host list."""
    context = create_temp_context(spark, feeds_path)
    jobs.sync_endpoints(context)
    return context.warehouse.endpoints.read()


def endpoint_status_history(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Append each endpoint's online status from every poll to the history table."""
    context = create_temp_context(spark, feeds_path)
    jobs.append_endpoint_status(context)
    return context.warehouse.endpoint_status.read()


def sync_groups(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the endpoint groups with their teams and member counts."""
    context = create_temp_context(spark, feeds_path)
    jobs.sync_endpoints(context)
    jobs.sync_groups(context)
    return context.warehouse.groups.read()


def sync_group_members(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the group memberships of current endpoints."""
    context = create_temp_context(spark, feeds_path)
    jobs.sync_endpoints(context)
    jobs.sync_group_members(context)
    return context.warehouse.group_members.read()


def sync_attributes(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load endpoint attributes from JSON pages, quarantining malformed pages."""
    context = create_temp_context(spark, feeds_path)
    jobs.sync_attributes(context)
    return context.warehouse.attributes.read()


def sync_risk_factors(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the exploitability and impact factors and return the union of both tables."""
    context = create_temp_context(spark, feeds_path)
    jobs.sync_risk_factors(context)
    exploitability = context.warehouse.exploitability_factors.read()
    impact = context.warehouse.impact_factors.read()
    return (
        exploitability.withColumn("kind", F.lit("exploitability"))
        .unionByName(
            impact.withColumn("kind", F.lit("impact")), allowMissingColumns=True
        )
        .select("endpoint_id", "kind", "term", "endpoint_name", "description", "score")
    )


def groups_with_all_assets(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return all memberships plus a group of every endpoint, for the dashboard's group filter."""
    tables = FeedBackedTables(spark, feeds_path)
    return inventory.groups_with_all_assets(tables.group_members, tables.endpoints)


def groups_per_asset(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return each endpoint labelled with the names of all its groups."""
    tables = FeedBackedTables(spark, feeds_path)
    return inventory.label_assets_with_groups(tables.group_members, tables.endpoints)


def offline_spells(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Find the periods in which an endpoint was offline for consecutive polls."""
    endpoint_feed = Feeds(spark, feeds_path).read("agent_endpoints")
    return inventory.find_offline_periods(endpoint_status(endpoint_feed))


def endpoint_posture(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Build a security posture scorecard for each endpoint from all feeds."""
    tables = FeedBackedTables(spark, feeds_path)
    pending_patches = PATCHES.record_keys(
        get_latest_poll_rows(tables.feeds.recent(PATCHES.feed))
    )
    return posture.build_endpoint_posture(
        tables.endpoints,
        members=tables.group_members,
        installed=tables.feeds.read("installed_software"),
        vulnerability_report=tables.vulnerability_report,
        patches=pending_patches.withColumnRenamed("id", "patch_name"),
        task_versions=tables.tasks,
        impersonation=tables.events(IMPERSONATION),
        scanner_assets=tables.scanner_assets,
    )


def near_miss_hostnames(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Find hosts that are unmatched across feeds because their names differ by one character."""
    tables = FeedBackedTables(spark, feeds_path)
    return identity.find_near_miss_hostnames(tables.endpoints, tables.scanner_assets)


def asset_identity_clusters(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Cluster both feeds' latest host records into machines by shared names and addresses."""
    tables = FeedBackedTables(spark, feeds_path)
    scanner_poll = get_latest_poll_rows(tables.feeds.recent("scanner_assets"))
    return identity.build_identity_clusters(tables.endpoints, scanner_poll)
