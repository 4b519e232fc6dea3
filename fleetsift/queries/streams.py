"""Queries that run a streaming job over all landed files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fleetsift.plans.inventory import sync_endpoints
from fleetsift.queries.support import create_temp_context
from fleetsift.streaming.incidents import (
    ImpersonationBursts,
    IncidentWindows,
    OpenFindings,
)
from fleetsift.streaming.ingest import ingest_events
from fleetsift.streaming.tasks import PatchConfirmations, TaskProgress


def stream_event_ingest(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Stream both event feeds into the four logs, exactly once per key, and index the logs."""
    return ingest_events(create_temp_context(spark, feeds_path))


def stream_task_updates(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the current state of every remediation task."""
    return TaskProgress(create_temp_context(spark, feeds_path)).catch_up()


def stream_open_findings(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return the CVEs currently open on each endpoint."""
    return OpenFindings(create_temp_context(spark, feeds_path)).catch_up()


def stream_incident_windows(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Count detections and mitigations per business group in four-hour windows."""
    context = create_temp_context(spark, feeds_path)
    sync_endpoints(context)
    return IncidentWindows(context).catch_up()


def stream_impersonation_bursts(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Return one alert per burst of impersonation attempts on an endpoint."""
    return ImpersonationBursts(create_temp_context(spark, feeds_path)).catch_up()


def stream_patch_confirmation(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Join each successful patch task to the mitigation event that confirms it, if any."""
    return PatchConfirmations(create_temp_context(spark, feeds_path)).catch_up()
