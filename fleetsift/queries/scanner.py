"""Queries for scanner assets and findings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.plans import scanner as jobs
from fleetsift.plans import views
from fleetsift.plans.inventory import sync_endpoints
from fleetsift.queries.support import SETTINGS, FeedBackedTables, create_temp_context
from fleetsift.reports import inventory, scanner


def _create_context_with_inventories(
    spark: SparkSession, feeds_path: str
) -> JobContext:
    context = create_temp_context(spark, feeds_path)
    run_concurrently(
        spark, partial(sync_endpoints, context), partial(jobs.upsert_assets, context)
    )
    return context


def _create_context_with_findings(spark: SparkSession, feeds_path: str) -> JobContext:
    context = create_temp_context(spark, feeds_path)
    jobs.upsert_assets(context)
    jobs.upsert_findings(context)
    return context


def _build_unified_assets(spark: SparkSession, feeds_path: str) -> DataFrame:
    tables = FeedBackedTables(spark, feeds_path)
    return inventory.unified_assets(tables.endpoints, tables.scanner_assets, SETTINGS)


def upsert_scanner_assets(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Upsert all scanner polls into a table with one row per asset."""
    context = create_temp_context(spark, feeds_path)
    jobs.upsert_assets(context)
    return context.warehouse.scanner_assets.read()


def upsert_scanner_findings(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Upsert the findings from all scanner polls, preserving each finding's first-seen time."""
    return _create_context_with_findings(
        spark, feeds_path
    ).warehouse.scanner_findings.read()


def scanner_sync(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the endpoints, run the scanner sync and return the stored row counts."""
    context = create_temp_context(spark, feeds_path)
    sync_endpoints(context)
    return jobs.scanner_sync(context)


def delete_assets_cascade(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Cascade-delete the assets missing from the latest poll and return the remaining findings."""
    context = _create_context_with_findings(spark, feeds_path)
    jobs.delete_unreported_assets(context)
    return context.warehouse.scanner_findings.read()


def orphan_findings(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Quarantine findings from either feed that reference unknown hosts and return those hosts."""
    context = _create_context_with_inventories(spark, feeds_path)
    jobs.quarantine_orphans(context)
    return context.warehouse.unknown_hosts.read()


def unified_assets(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load both inventories and return the view that combines them under a unified asset ID."""
    context = _create_context_with_inventories(spark, feeds_path)
    return views.publish_temp_views(context, views.INVENTORY_VIEWS)["unified_assets"]


def assets_per_source(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Count the hosts that each feed contributes to the unified inventory."""
    return inventory.count_assets_per_source(_build_unified_assets(spark, feeds_path))


def assets_in_both_feeds(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the hosts present in both the agent and scanner feeds."""
    return inventory.assets_in_both_feeds(_build_unified_assets(spark, feeds_path))


def severity_summary(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the count and average CVSS score of scanner findings per severity."""
    return scanner.severity_summary(
        FeedBackedTables(spark, feeds_path).scanner_findings
    )


def open_critical_cves(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the critical CVEs that the scanner reports as open, per hostname."""
    tables = FeedBackedTables(spark, feeds_path)
    return scanner.open_critical_cves(tables.scanner_findings, tables.scanner_assets)


def top_vulnerable_assets(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the ten scanner assets with the most findings."""
    tables = FeedBackedTables(spark, feeds_path)
    return scanner.top_vulnerable_assets(tables.scanner_findings, tables.scanner_assets)
