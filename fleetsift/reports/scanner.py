"""Reports on the scanner's stored assets and findings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.functions.severity import (
    CRITICAL,
    SEVERITIES,
    severity_name,
    severity_rank,
)
from fleetsift.normalize.scanner import NO_CVE
from fleetsift.operators.joins import lookup

OPEN = "OPEN"


def severity_summary(findings: DataFrame) -> DataFrame:
    """Return the finding count and mean CVSS score per severity, most severe first.

    The mean is computed on decimals so that it doesn't depend on summation order.
    """
    avg_cvss = F.avg(F.col("cvss").try_cast("decimal(28,18)"))
    return (
        findings.groupBy(severity_name(F.col("severity")).alias("severity"))
        .agg(
            F.count("*").alias("finding_count"),
            F.round(avg_cvss, 2).cast("double").alias("avg_cvss"),
        )
        .withColumn("sort_order", len(SEVERITIES) - severity_rank(F.col("severity")))
        .orderBy("sort_order", "severity")
    )


def open_critical_cves(findings: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the open critical CVEs per hostname, ordered by CVSS score descending."""
    critical_findings = findings.filter(
        (F.col("severity") == str(SEVERITIES.index(CRITICAL)))
        & (F.col("state") == OPEN)
        & (F.col("cve") != NO_CVE)
    )
    return (
        lookup(
            critical_findings, assets.select("asset_uuid", "hostname"), ["asset_uuid"]
        )
        .groupBy("cve", "vulnerability_name", "cvss", "hostname")
        .agg(F.count_distinct("asset_uuid").alias("affected_assets"))
        .orderBy(
            F.desc_nulls_first("cvss"), F.desc("affected_assets"), "cve", "hostname"
        )
    )


def top_vulnerable_assets(
    findings: DataFrame, assets: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank assets by finding count. Only the top N rows reach the single-partition window."""
    totals = findings.groupBy("asset_uuid").agg(
        F.count("*").alias("finding_count"), F.avg("cvss").alias("avg_cvss")
    )
    sort_cols = [F.desc("finding_count"), "asset_uuid"]
    return (
        assets.select("asset_uuid", "hostname", "ip_address", "operating_system")
        .join(totals, "asset_uuid", "left")
        .fillna({"finding_count": 0})
        .orderBy(*sort_cols)
        .limit(top_n)
        .select(
            F.row_number()
            .over(Window.orderBy(*sort_cols))
            .cast("bigint")
            .alias("position"),
            "*",
        )
    )
