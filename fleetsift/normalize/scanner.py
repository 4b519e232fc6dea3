"""Normalize the network scanner's assets and findings and upsert them into the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.arrays import first_element
from fleetsift.functions.text import fill_null
from fleetsift.functions.times import parse_instant
from fleetsift.normalize.rejects import to_rejects, missing_field_reason
from fleetsift.operators.joins import lookup
from fleetsift.operators.merges import upsert

# Placeholders that dashboards expect for an asset without a name and a finding without a CVE.
UNKNOWN_HOST = "Unknown Host"
NO_CVE = "N/A"

STALE_AFTER_DAYS = 30

_AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}
SCANNER_ASSETS_SCHEMA = {
    "asset_uuid": "string",
    "hostname": "string",
    "ip_address": "string",
    "operating_system": "string",
    "last_seen": "timestamp_ntz",
    **_AUDIT_COLUMNS,
}
SCANNER_FINDINGS_SCHEMA = {
    "asset_uuid": "string",
    "plugin_id": "string",
    "cve": "string",
    "cvss": "double",
    "severity": "string",
    "vulnerability_name": "string",
    "first_found": "timestamp_ntz",
    "last_found": "timestamp_ntz",
    "state": "string",
    **_AUDIT_COLUMNS,
}


def filter_recent_assets(feed: DataFrame) -> DataFrame:
    """Parse ``last_seen`` and keep assets that have an ID and were seen within 30 days of the poll."""
    cutoff = F.timestamp_add("DAY", F.lit(-STALE_AFTER_DAYS), "run_at")
    parsed_assets = feed.withColumn("last_seen", parse_instant(F.col("last_seen")))
    return parsed_assets.filter(
        F.isnotnull("asset_uuid") & (F.col("last_seen") >= cutoff)
    )


def rejected_assets(feed: DataFrame) -> DataFrame:
    """Return rejects for rows without an ID or a parseable ``last_seen``.

    Stale assets are filtered out rather than rejected.
    """
    parse_error = F.when(
        parse_instant(F.col("last_seen")).isNull(), "unreadable last_seen"
    )
    reason = F.coalesce(missing_field_reason(["asset_uuid"]), parse_error)
    return to_rejects(feed.filter(reason.isNotNull()), reason)


def merge_assets(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the polls in ``feed`` into the stored assets and return the result."""
    hostname = F.coalesce(
        first_element("hostname"), first_element("fqdn"), F.lit(UNKNOWN_HOST)
    )
    batch = filter_recent_assets(feed).select(
        "run_at",
        "seq",
        "asset_uuid",
        hostname.alias("hostname"),
        first_element("ipv4").alias("ip_address"),
        first_element("operating_system").alias("operating_system"),
        "last_seen",
    )
    return upsert(stored, batch, ["asset_uuid"])


def _with_asset_known_since(feed: DataFrame, assets: DataFrame) -> DataFrame:
    known_assets = assets.select(
        "asset_uuid", F.col("created_at").alias("asset_known_since")
    )
    return lookup(feed, known_assets, ["asset_uuid"], "left")


def _has_asset() -> Column:
    return F.isnotnull("asset_known_since") & (
        F.col("asset_known_since") <= F.col("run_at")
    )


def find_orphan_findings(findings: DataFrame, assets: DataFrame) -> DataFrame:
    """Return findings whose asset had not been stored as of their ``run_at``."""
    return (
        _with_asset_known_since(findings, assets)
        .filter(~_has_asset())
        .select(*findings.columns)
    )


def rejected_findings(feed: DataFrame, assets: DataFrame) -> DataFrame:
    """Return rejects for rows with no ``plugin_id`` or no stored asset as of their poll."""
    reason = F.coalesce(
        missing_field_reason(["plugin_id"]), F.when(~_has_asset(), "unknown asset")
    )
    invalid_findings = _with_asset_known_since(feed, assets).filter(reason.isNotNull())
    return to_rejects(invalid_findings, reason, F.to_json(F.struct(*feed.columns)))


def merge_findings(stored: DataFrame, feed: DataFrame, assets: DataFrame) -> DataFrame:
    """Upsert the polls in ``feed`` into the stored findings and return the result.

    ``first_found`` keeps its value from the initial insert. A CVSS v3 score of 0 is treated as
    missing.
    """
    valid_findings = _with_asset_known_since(feed, assets).filter(
        F.isnotnull("plugin_id") & _has_asset()
    )
    batch = valid_findings.select(
        "run_at",
        "seq",
        "asset_uuid",
        F.col("plugin_id").cast("string"),
        fill_null("cve", NO_CVE).alias("cve"),
        F.coalesce(F.nullifzero("v3_base_score"), "v2_base_score").alias("cvss"),
        F.col("severity_default_id").cast("string").alias("severity"),
        F.col("plugin_name").alias("vulnerability_name"),
        parse_instant(F.col("first_found")).alias("first_found"),
        parse_instant(F.col("last_found")).alias("last_found"),
        F.col("vulnerability_state").alias("state"),
    )
    return upsert(
        stored, batch, ["asset_uuid", "plugin_id", "cve"], keep_first=["first_found"]
    )
