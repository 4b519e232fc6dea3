"""Reconcile scanner and agent findings by host and CVE, and build reports from the result."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.hosts import UNKNOWN_HOST_KEY, business_group, host_key
from fleetsift.functions.severity import is_resolved
from fleetsift.functions.text import fill_null, split_cves
from fleetsift.functions.times import time_literal
from fleetsift.normalize.events import MITIGATED
from fleetsift.normalize.scanner import NO_CVE
from fleetsift.normalize.staging import Staging
from fleetsift.operators.joins import lookup, repeat_rows
from fleetsift.operators.merges import union_all
from fleetsift.reports.inventory import AGENT, SCANNER
from fleetsift.reports.vulnerabilities import get_latest_scores
from fleetsift.settings import Settings

# The values of `source_detection` that dashboards filter on.
BOTH_FEEDS = "AMBAS"
SCANNER_ONLY = "SCANNER_ONLY"
AGENT_ONLY = "AGENT_ONLY"

FINDINGS_SCHEMA = {
    "hostname": "string",
    "cve_id": "string",
    "severity": "string",
    "source_detection": "string",
    "status": "string",
    "group_name": "string",
}
ASSET_DIMENSION_SCHEMA = {
    "hostname_normalized": "string",
    "group_assignment": "string",
    "last_updated": "timestamp_ntz",
}
MITIGATION_HISTORY_SCHEMA = {
    "snapshot_date": "date",
    "group_name": "string",
    "total_detected": "bigint",
    "total_resolved": "bigint",
    "mitigation_percentage": "decimal(5,2)",
}

_JOIN_KEYS = ["hostname", "cve_id"]


def _prepare_scanner_findings(staging: Staging) -> DataFrame:
    normalized = staging.scanner_rows().withColumn(
        "hostname", host_key(F.col("hostname"))
    )
    return normalized.withColumn("cve_id", F.explode_outer(split_cves(F.col("cve"))))


def _prepare_agent_findings(staging: Staging) -> DataFrame:
    joined = lookup(staging.agent_incidents, staging.agent_endpoints, ["asset_id"])
    normalized = joined.withColumn("hostname", host_key(F.col("hostname")))
    return normalized.withColumnRenamed("cve", "cve_id")


def build_finding_counts(staging: Staging, settings: Settings) -> DataFrame:
    """Return the reconciled findings, with duplicates collapsed into a ``copies`` count.

    This is a full outer join on host and CVE, where Spark can't split skewed partitions (hosts
    without a name share one key). Each side is therefore pre-aggregated by the few columns it
    contributes, so even a hot key has only a few rows to join.
    """
    scanner = (
        _prepare_scanner_findings(staging)
        .groupBy(*_JOIN_KEYS, "risk", "status")
        .count()
        .alias("scanner")
    )
    agent = (
        _prepare_agent_findings(staging)
        .groupBy(*_JOIN_KEYS, "severity", "status")
        .count()
        .alias("agent")
    )
    return scanner.join(agent, _JOIN_KEYS, "full_outer").select(
        *_reconciled_columns(settings)
    )


def build_finding_counts_by_cutoff(
    stagings: dict[int, Staging], settings: Settings
) -> DataFrame:
    """Compute ``build_finding_counts`` for a few cutoffs, tagging rows with their ``cutoff`` index.

    All stagings must share the same incidents, from ``count_incidents_by_cutoff``. Most rows are
    unchanged between cutoffs, so each is shuffled with an array of per-cutoff counts rather than
    once per cutoff.
    """
    cutoff, feed = F.col("cutoff"), F.col("feed")
    cutoff_counts = F.array(
        *(F.sum(F.when(cutoff == index, F.col("copies"))) for index in stagings)
    )
    # Group null keys separately per feed to preserve join semantics, where nulls never match.
    null_key_feed = F.when(F.isnull("hostname") | F.isnull("cve_id"), feed)
    grouped = (
        _union_feeds_by_cutoff(stagings)
        .groupBy(*_JOIN_KEYS, feed, "severity", "status")
        .agg(cutoff_counts.alias("counts"))
        .groupBy(*_JOIN_KEYS, null_key_feed)
        .agg(
            F.collect_list(F.struct(feed, "severity", "status", "counts")).alias("rows")
        )
        .select(
            *_JOIN_KEYS,
            "rows",
            F.posexplode(F.lit(list(stagings))).alias("place", "cutoff"),
        )
    )

    def explode_feed_rows(feed_name: str, severity_field: str) -> Column:
        def count_at_cutoff(row: Column) -> Column:
            return row["counts"][F.col("place")]

        def to_struct(row: Column) -> Column:
            fields = {
                severity_field: row["severity"],
                "status": row["status"],
                "count": count_at_cutoff(row),
            }
            return F.struct(*(value.alias(field) for field, value in fields.items()))

        feed_rows = F.filter(
            "rows",
            lambda row: (row["feed"] == feed_name) & count_at_cutoff(row).isNotNull(),
        )
        return F.explode_outer(F.transform(feed_rows, to_struct))

    return (
        grouped.withColumn("scanner", explode_feed_rows(SCANNER, "risk"))
        .withColumn("agent", explode_feed_rows(AGENT, "severity"))
        .filter(F.isnotnull("scanner") | F.isnotnull("agent"))
        .select(cutoff, *_reconciled_columns(settings))
    )


def _union_feeds_by_cutoff(stagings: dict[int, Staging]) -> DataFrame:
    def union_stagings(get_df: Callable[[Staging], DataFrame]) -> DataFrame:
        return union_all(
            get_df(staging).withColumn("cutoff", F.lit(index))
            for index, staging in stagings.items()
        )

    cutoff = F.col("cutoff")
    endpoints = union_stagings(lambda staging: staging.agent_endpoints)
    agent = _prepare_agent_findings(
        stagings[min(stagings)]._replace(agent_endpoints=endpoints)
    )
    agent = agent.filter((F.col("since") <= cutoff) & (F.col("until") > cutoff))
    scanner = union_stagings(_prepare_scanner_findings).withColumns(
        {"severity": F.col("risk"), "copies": F.lit(1)}
    )
    return union_all(
        df.select(
            cutoff,
            *_JOIN_KEYS,
            F.lit(feed).alias("feed"),
            "severity",
            "status",
            "copies",
        )
        for feed, df in ((AGENT, agent), (SCANNER, scanner))
    )


def _reconciled_columns(settings: Settings) -> list[Column | str]:
    """Build the output columns from the ``scanner`` and ``agent`` sides; either may be null."""
    source = (
        F.when(F.isnull("agent.count"), SCANNER_ONLY)
        .when(F.isnull("scanner.count"), AGENT_ONLY)
        .otherwise(BOTH_FEEDS)
    )
    return [
        *_JOIN_KEYS,
        F.coalesce("scanner.risk", "agent.severity").alias("severity"),
        source.alias("source_detection"),
        F.coalesce("scanner.status", "agent.status").alias("status"),
        business_group(F.col("hostname"), settings).alias("group_name"),
        (fill_null("scanner.count", 1) * fill_null("agent.count", 1)).alias("copies"),
    ]


def findings(finding_counts: DataFrame) -> DataFrame:
    """Expand the counts to one row per matched scanner/agent pair and one per unmatched row."""
    return repeat_rows(finding_counts, "copies")


def asset_dimension(findings: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per host that has findings, with its business group."""
    hosts = findings.select("hostname", "group_name").distinct()
    return hosts.select("*", time_literal(settings.as_of)).toDF(*ASSET_DIMENSION_SCHEMA)


def build_mitigation_snapshot(
    finding_counts: DataFrame, snapshot_date: date | Column, settings: Settings
) -> DataFrame:
    """Compute the percentage of resolved findings for each business group."""
    resolved_count = F.when(
        is_resolved(F.col("status"), settings), F.col("copies")
    ).otherwise(0)
    totals = finding_counts.groupBy(
        F.lit(snapshot_date).alias("snapshot_date"), "group_name"
    ).agg(
        F.sum("copies").alias("total_detected"),
        F.sum(resolved_count).alias("total_resolved"),
    )
    percentage = (
        F.col("total_resolved").cast("decimal(19,0)") * 100 / F.col("total_detected")
    )
    return totals.withColumn("mitigation_percentage", percentage.cast("decimal(5,2)"))


def mitigation_evolution(history: DataFrame) -> DataFrame:
    """Return each group's mitigation percentage, ordered by snapshot date."""
    columns = ("snapshot_date", "group_name")
    return history.select(*columns, "mitigation_percentage").orderBy(*columns)


def no_cve_by_severity(finding_counts: DataFrame) -> DataFrame:
    """Count the findings without a CVE (mostly configuration issues) per severity."""
    without_cve = finding_counts.filter(
        F.isnull("cve_id") | (F.col("cve_id") == NO_CVE)
    )
    return without_cve.groupBy("severity").agg(F.sum("copies").alias("finding_count"))


def _get_agent_fix_status(staging: Staging) -> DataFrame:
    """Return the agent's status per host and CVE: fixed if the latest event is a mitigation."""
    event_key = F.col("incident_id").cast("bigint")
    return (
        _prepare_agent_findings(staging)
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.max_by(F.col("status") == MITIGATED, event_key).alias("agent_fixed"),
            F.max(event_key).alias("last_agent_nano"),
            F.count("*").alias("agent_rows"),
        )
    )


def _get_scanner_fix_status(staging: Staging, settings: Settings) -> DataFrame:
    """Return the scanner's status per host and CVE: fixed if all rows are resolved."""
    return (
        _prepare_scanner_findings(staging)
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.every(is_resolved(F.col("status"), settings)).alias("scanner_fixed"),
            F.count("*").alias("scanner_rows"),
        )
    )


def find_status_conflicts(staging: Staging, settings: Settings) -> DataFrame:
    """Find host/CVE pairs that are fixed in one feed but open in the other, skipping unnamed hosts."""
    return (
        _get_agent_fix_status(staging)
        .join(_get_scanner_fix_status(staging, settings), _JOIN_KEYS)
        .filter(F.col("hostname") != UNKNOWN_HOST_KEY)
        .filter(F.col("agent_fixed") != F.col("scanner_fixed"))
        .withColumn("fixed_by", F.when(F.col("agent_fixed"), AGENT).otherwise(SCANNER))
        .select(
            *_JOIN_KEYS, "fixed_by", "last_agent_nano", "agent_rows", "scanner_rows"
        )
    )


def compute_fleet_exposure(
    staging: Staging, scores: DataFrame, settings: Settings
) -> DataFrame:
    """Count the hosts ever affected and still affected by each CVE, and add its latest EPSS score."""
    is_agent_open, is_scanner_open = (
        ~fill_null(f"{feed}_fixed", True) for feed in ("agent", "scanner")
    )
    open_group = F.when(
        is_agent_open | is_scanner_open, business_group(F.col("hostname"), settings)
    )
    host_counts = (
        _get_agent_fix_status(staging)
        .join(_get_scanner_fix_status(staging, settings), _JOIN_KEYS, "full_outer")
        .filter(~F.col("cve_id").isin("", NO_CVE))
        .groupBy(F.col("cve_id").alias("cve"))
        .agg(
            F.count("*").alias("hosts"),
            F.count_if(is_agent_open).alias("agent_open"),
            F.count_if(is_scanner_open).alias("scanner_open"),
            F.count_if(is_agent_open | is_scanner_open).alias("open_hosts"),
            F.size(F.collect_set(open_group)).cast("bigint").alias("open_groups"),
        )
    )
    scored = host_counts.join(
        get_latest_scores(scores).select("cve", "epss"), "cve", "left"
    )
    return scored.withColumnRenamed("cve", "cve_id")
