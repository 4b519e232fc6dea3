"""Queries that run predictive, clustering and selection models on the feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetsift.models import remediation, software
from fleetsift.queries.support import FeedBackedTables
from fleetsift.sources.feeds import Feeds

TRAINING_CUTOFF = datetime(2023, 12, 1)


def predict_task_failure(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return each recent remediation task's predicted failure probability and actual outcome."""
    return remediation.predict_task_failure(
        FeedBackedTables(spark, feeds_path).tasks, TRAINING_CUTOFF
    )


def predict_mitigation_hours(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the predicted and actual duration of each recent mitigation, in hours."""
    incidents = FeedBackedTables(spark, feeds_path).incidents
    return remediation.predict_mitigation_hours(incidents, TRAINING_CUTOFF)


def pilot_ring(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Select twenty endpoints that together cover as much of the fleet's software as possible."""
    tables = FeedBackedTables(spark, feeds_path)
    return software.select_pilot_ring(
        tables.feeds.read("installed_software"), tables.endpoints
    )


def software_profile_clusters(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Cluster endpoints by installed software to suggest patch groups."""
    return software.cluster_software_profiles(
        Feeds(spark, feeds_path).read("installed_software")
    )
