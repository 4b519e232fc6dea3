"""Queries for applications and installed software."""

from pyspark.sql import DataFrame, SparkSession

from fleetsift.normalize.software import catalogue, filter_rated_applications
from fleetsift.normalize.tags import read_tag_records
from fleetsift.plans import inventory
from fleetsift.queries.support import create_temp_context
from fleetsift.reports import software
from fleetsift.sources.feeds import Feeds


def sync_applications(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load the applications with their risk level, score and four risk flags."""
    context = create_temp_context(spark, feeds_path)
    inventory.sync_applications(context)
    return context.warehouse.apps.read()


def sync_patch_tags(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Load each endpoint's product tags, joined to the applications on product hash."""
    context = create_temp_context(spark, feeds_path)
    inventory.sync_patch_tags(context)
    return context.warehouse.patch_tags.read()


def app_risk_counts(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Count the applications at each risk level, in total and with a patch available."""
    feeds = Feeds(spark, feeds_path)
    applications = catalogue(feeds.read("applications"))
    return software.count_by_risk_level(applications, read_tag_records(feeds))


def apps_with_patch(
    spark: SparkSession, feeds_path: str, level: str | None = None
) -> DataFrame:
    """Return the rated applications that have a patch available on at least one endpoint."""
    feeds = Feeds(spark, feeds_path)
    rated_apps = filter_rated_applications(feeds.read("applications"))
    return software.apps_with_patch(rated_apps, read_tag_records(feeds), level)


def apps_by_risk_score(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Rank applications by score within each risk level and paginate the results."""
    return software.rank_by_risk(
        filter_rated_applications(Feeds(spark, feeds_path).read("applications"))
    )


def software_version_lag(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Find endpoints running an older version of a product than the latest in the fleet."""
    return software.find_outdated_installations(
        Feeds(spark, feeds_path).read("installed_software")
    )
