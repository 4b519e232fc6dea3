"""Build the four narrow staging tables used to reconcile the scanner and agent feeds.

Unlike the full tables, these leave missing hostnames and missing agent CVEs as null, so that
placeholder values can't produce false matches.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.functions.arrays import first_element
from fleetsift.functions.text import fill_null
from fleetsift.functions.times import time_literal
from fleetsift.normalize.events import INCIDENTS
from fleetsift.normalize.scanner import NO_CVE, filter_recent_assets
from fleetsift.operators.dedupe import deduplicate_by_arrival
from fleetsift.operators.joins import lookup
from fleetsift.sources.feeds import (
    Feeds,
    get_latest_poll_rows,
    get_latest_poll,
    get_polls_after,
)
from fleetsift.storage.positions import ReadPosition

ALL_ASSETS = "All Assets"


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


STAGING_SCHEMAS = {
    "scanner_assets": {
        **_string_fields("asset_uuid", "hostname", "fqdn", "operating_system"),
        "last_seen": "timestamp_ntz",
    },
    "scanner_findings": _string_fields(
        "asset_uuid", "plugin_id", "cve", "risk", "status"
    ),
    "agent_endpoints": _string_fields(
        "asset_id", "hostname", "group_name", "os_name", "agent_version"
    ),
    "agent_incidents": _string_fields(
        "incident_id", "asset_id", "cve", "severity", "status"
    ),
}


class Staging(NamedTuple):
    """The four staging tables, either read from storage or derived lazily from the feeds."""

    scanner_assets: DataFrame
    scanner_findings: DataFrame
    agent_endpoints: DataFrame
    agent_incidents: DataFrame

    @classmethod
    def from_feeds(cls, feeds: Feeds, incidents: DataFrame | None = None) -> "Staging":
        """Derive the staging tables lazily from the feeds, reusing ``incidents`` if provided."""
        return cls(
            *stage_scanner(
                feeds.recent("scanner_assets"), feeds.read("scanner_findings")
            ),
            stage_agent_endpoints(feeds.recent("agent_endpoints")),
            (
                stage_agent_incidents(feeds.read(INCIDENTS.feed))
                if incidents is None
                else incidents
            ),
        )

    def scanner_rows(self) -> DataFrame:
        """Join scanner findings to their assets, dropping findings with no matching asset."""
        joined = lookup(self.scanner_findings, self.scanner_assets, ["asset_uuid"])
        return joined.select(
            *self.scanner_assets.columns, "plugin_id", "cve", "risk", "status"
        )

    def agent_rows(self) -> DataFrame:
        """Join agent incidents to their endpoints, dropping incidents of removed endpoints."""
        joined = lookup(self.agent_incidents, self.agent_endpoints, ["asset_id"])
        endpoint_columns = self.agent_endpoints.columns
        return joined.select(
            "incident_id", *endpoint_columns, "cve", "severity", "status"
        )


def stage_scanner(
    asset_feed: DataFrame, finding_feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stage the latest non-empty asset poll and its findings, keeping duplicate findings."""
    assets = asset_feed.limit(0)
    findings = finding_feed.limit(0)
    if asset_poll := get_latest_poll(asset_feed):
        assets = asset_poll.rows
        if finding_polls := get_polls_after(
            finding_feed, ReadPosition(asset_poll.since)
        ):
            findings = finding_polls.rows.filter(
                F.col("run_at") == time_literal(asset_poll.since)
            )
    return _stage_scanner_assets(assets), _stage_scanner_findings(findings)


def _stage_scanner_assets(assets: DataFrame) -> DataFrame:
    return deduplicate_by_arrival(filter_recent_assets(assets), "asset_uuid").select(
        "asset_uuid",
        *(
            first_element(name).alias(name)
            for name in ("hostname", "fqdn", "operating_system")
        ),
        "last_seen",
    )


def _stage_scanner_findings(findings: DataFrame) -> DataFrame:
    return findings.select(
        "asset_uuid",
        F.col("plugin_id").cast("string"),
        fill_null("cve", NO_CVE).alias("cve"),
        F.col("severity_default_id").cast("string").alias("risk"),
        F.col("vulnerability_state").alias("status"),
    )


def stage_agent_endpoints(feed: DataFrame) -> DataFrame:
    """Stage the endpoints from the latest host list."""
    return deduplicate_by_arrival(get_latest_poll_rows(feed), "endpoint_id").select(
        F.col("endpoint_id").cast("string").alias("asset_id"),
        F.col("endpoint_name").alias("hostname"),
        F.lit(ALL_ASSETS).alias("group_name"),
        "os_name",
        "agent_version",
    )


def stage_agent_incidents(feed: DataFrame) -> DataFrame:
    """Stage the first delivery of each detection and mitigation event across all polls."""
    incident_id = F.col("created_nano").cast("string").alias("incident_id")
    return deduplicate_by_arrival(INCIDENTS.valid(feed), INCIDENTS.key).select(
        incident_id, *_incident_detail_columns()
    )


def count_incidents_by_cutoff(
    feed: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Count the incidents ``stage_agent_incidents`` would return as of each cutoff, in one pass.

    Incidents with identical details are aggregated into a ``copies`` count. Each row is valid for
    cutoff indexes in the half-open range ``[since, until)``. The range ends early only if a later
    poll contains an earlier delivery (lower ``seq``) of the same key.
    """
    run_at, seq = F.col("run_at"), F.col("seq")
    cutoff_array = F.array(*map(time_literal, cutoffs))
    start_index = F.size(F.filter(cutoff_array, lambda cutoff: cutoff < run_at)).alias(
        "since"
    )
    deliveries = INCIDENTS.valid(feed).select(
        INCIDENTS.key, "seq", start_index, *_incident_detail_columns()
    )
    incident_window = Window.partitionBy(INCIDENTS.key).orderBy("since")
    return (
        deduplicate_by_arrival(deliveries, INCIDENTS.key, "since")
        .withColumn("wins", seq == F.min(seq).over(incident_window))
        .filter("wins")
        .withColumn(
            "until", F.lead("since", default=len(cutoffs)).over(incident_window)
        )
        .groupBy("asset_id", "cve", "severity", "status", "since", "until")
        .agg(F.count("*").alias("copies"))
    )


def _incident_detail_columns() -> list[Column | str]:
    asset_id = F.col("endpoint_id").cast("string").alias("asset_id")
    status = F.col("event_type").alias("status")
    return [asset_id, "vulnerability.cve", "vulnerability.severity", status]
