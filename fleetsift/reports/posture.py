"""Per-endpoint security posture scorecard, built from all feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.hosts import unified_asset_id
from fleetsift.functions.severity import CRITICAL
from fleetsift.normalize.tasks import FAILED
from fleetsift.operators.joins import lookup
from fleetsift.reports.tasks import has_status, get_latest_versions

COUNT_COLUMNS = (
    "group_count",
    "products",
    "open_cves",
    "critical_cves",
    "pending_patches",
    "failed_tasks",
    "impersonation_attempts",
)


def build_endpoint_posture(
    endpoints: DataFrame,
    *,
    members: DataFrame,
    installed: DataFrame,
    vulnerability_report: DataFrame,
    patches: DataFrame,
    task_versions: DataFrame,
    impersonation: DataFrame,
    scanner_assets: DataFrame,
) -> DataFrame:
    """Return each endpoint's posture counts and whether it appears in the scanner's inventory.

    Every source is aggregated to one row per endpoint before it is joined.
    """
    count_sources = {
        "group_count": members,
        "products": installed.select("endpoint_id", "product_id").dropna().distinct(),
        "failed_tasks": get_latest_versions(task_versions).filter(has_status(FAILED)),
        "impersonation_attempts": impersonation,
    }
    cve_counts = vulnerability_report.groupBy("endpoint_hash").agg(
        F.count("*").alias("open_cves"),
        F.count_if(F.col("severity") == CRITICAL).alias("critical_cves"),
    )
    patch_counts = patches.groupBy("endpoint_hash").agg(
        F.count_distinct("patch_name").alias("pending_patches")
    )
    scanned_assets = scanner_assets.select(
        unified_asset_id(F.col("hostname"), F.col("ip_address")).alias("asset_id"),
        F.lit(True).alias("scanned"),
    ).distinct()

    asset_id = unified_asset_id(F.col("endpoint_name"), F.col("endpoint_hash"))
    scorecards = endpoints.withColumn("asset_id", asset_id)
    for name, df in count_sources.items():
        counts = df.groupBy("endpoint_id").agg(F.count("*").alias(name))
        scorecards = scorecards.join(counts, "endpoint_id", "left")
    scorecards = lookup(
        scorecards,
        cve_counts.join(patch_counts, "endpoint_hash", "full"),
        ["endpoint_hash"],
        "left",
    )
    scorecards = lookup(scorecards, scanned_assets, ["asset_id"], "left")
    return scorecards.select(
        "endpoint_id", "endpoint_name", *COUNT_COLUMNS, "scanned"
    ).fillna({**dict.fromkeys(COUNT_COLUMNS, 0), "scanned": False})
