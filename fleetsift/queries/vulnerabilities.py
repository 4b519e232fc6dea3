"""Queries for open vulnerabilities, pending patches and exploit scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.normalize.answers import PagedFeedSpec, get_responses
from fleetsift.normalize.patches import PATCHES
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.operators.merges import union_all
from fleetsift.plans import runs, scores
from fleetsift.plans.answers import sync_changed
from fleetsift.plans.logs import quarantine_new_polls
from fleetsift.queries.support import (
    AS_OF,
    SETTINGS,
    FeedBackedTables,
    create_temp_context,
)
from fleetsift.reports import audits, drift, vulnerabilities
from fleetsift.sources.feeds import Feeds

_PAGED_FEEDS = {"vulnerabilities": VULNERABILITIES, "patches": PATCHES}


def _flatten_pages(
    spark: SparkSession, feeds_path: str, kind: PagedFeedSpec
) -> DataFrame:
    context = create_temp_context(spark, feeds_path)
    quarantine_new_polls(context, kind.feed, kind.rejects)
    return kind.rows(context.feeds.read(kind.feed), SETTINGS)


def normalize_active_vulns(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Flatten every poll's responses into open vulnerabilities, quarantining invalid records."""
    return _flatten_pages(spark, feeds_path, VULNERABILITIES)


def normalize_patch_buckets(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Flatten every poll's nested buckets into pending patches, quarantining invalid records."""
    return _flatten_pages(spark, feeds_path, PATCHES)


def sync_active_vulnerabilities(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Sync open vulnerabilities from all polls, reloading endpoints whose row count changed."""
    context = create_temp_context(spark, feeds_path)
    runs.raise_on_failures(runs.vulnerability_sync(context))
    return context.warehouse.answered(VULNERABILITIES).read()


def sync_endpoint_patches(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Sync pending patches from all polls, reloading endpoints whose row count changed."""
    context = create_temp_context(spark, feeds_path)
    sync_changed(context, PATCHES)
    return context.warehouse.answered(PATCHES).read()


def counts_per_endpoint(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the stored vulnerability and patch row counts for each endpoint."""
    tables = FeedBackedTables(spark, feeds_path)
    counts = union_all(
        tables.reloads(kind, tables.feeds.read(kind.feed)).withColumn(
            "feed", F.lit(name)
        )
        for name, kind in _PAGED_FEEDS.items()
    )
    return counts.filter(F.col("stored_count") > 0).select(
        "feed", "endpoint_hash", "stored_count"
    )


def count_drift(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Find endpoints whose count in the latest poll differs from that stored by earlier polls."""
    tables = FeedBackedTables(spark, feeds_path)

    def detect_feed_drift(name: str, kind: PagedFeedSpec) -> DataFrame:
        pages = tables.feeds.read(kind.feed)
        latest_run_at = pages.agg(F.max("run_at")).scalar()
        stored_counts = tables.reloads(
            kind, pages.filter(F.col("run_at") < latest_run_at)
        )
        latest_responses = get_responses(pages.filter(F.col("run_at") == latest_run_at))
        listed_responses = drift.filter_listed_endpoints(
            latest_responses, tables.feeds.read("agent_endpoints")
        )
        return drift.detect_count_drift(listed_responses, stored_counts).select(
            F.lit(name).alias("feed"), "*"
        )

    return union_all(
        detect_feed_drift(name, kind) for name, kind in _PAGED_FEEDS.items()
    )


def vulnerability_changes(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the CVEs added or removed between each endpoint's consecutive responses."""
    return vulnerabilities.detect_cve_changes(
        Feeds(spark, feeds_path).read(VULNERABILITIES.feed)
    )


def vulnerability_age(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Compute the age in days of each open vulnerability on its endpoint."""
    open_vulnerabilities = FeedBackedTables(spark, feeds_path).newest_vulnerabilities
    return vulnerabilities.compute_vulnerability_ages(
        open_vulnerabilities, AS_OF.date()
    )


def patch_rollup(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Group each endpoint's open vulnerabilities by patch, most severe first."""
    open_vulnerabilities = FeedBackedTables(spark, feeds_path).newest_vulnerabilities
    return vulnerabilities.build_patch_rollup(open_vulnerabilities)


def patch_impact(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Rank all patches by the open exposures that each would remediate across the fleet."""
    tables = FeedBackedTables(spark, feeds_path)
    return vulnerabilities.rank_patches_by_impact(
        tables.newest_vulnerabilities, tables.exploit_scores
    )


def load_exploit_scores(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the daily exploit probabilities; a new download overwrites all rows for its date."""
    context = create_temp_context(spark, feeds_path)
    scores.load_exploit_scores(context)
    return context.warehouse.exploit_scores.read()


def exploit_priorities(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the top five open CVEs per endpoint by exploit probability."""
    tables = FeedBackedTables(spark, feeds_path)
    return vulnerabilities.rank_exploit_priorities(
        tables.vulnerability_report, tables.exploit_scores
    )


def score_at_detection(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Join each detection to its point-in-time and latest exploit probabilities."""
    tables = FeedBackedTables(spark, feeds_path)
    return vulnerabilities.join_scores_at_detection(
        tables.incidents, tables.exploit_scores
    )


def refetch_plan(spark: SparkSession, feeds_path: str) -> DataFrame:
    """List the missing responses and pagination gaps to refetch for each poll."""
    feeds = Feeds(spark, feeds_path)
    endpoint_feed = feeds.read("agent_endpoints")
    plans = {
        name: audits.build_refetch_plan(kind, feeds.read(kind.feed), endpoint_feed)
        for name, kind in _PAGED_FEEDS.items()
    }
    return union_all(
        plan.select(F.lit(name).alias("feed"), "*") for name, plan in plans.items()
    )


def audit_incident_log(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Find mismatches between each poll's responses and the incident log as of that poll."""
    tables = FeedBackedTables(spark, feeds_path)
    return audits.find_log_mismatches(tables.vulnerability_pages, tables.incidents)
