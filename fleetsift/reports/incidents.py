"""Views and CSV reports derived from the incident log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.functions.severity import severity_band
from fleetsift.functions.times import (
    MS_PER_DAY,
    MS_PER_HOUR,
    elapsed_time,
    trunc_to_month,
)
from fleetsift.normalize.events import (
    DETECTED,
    INCIDENTS,
    MISSING_PLACEHOLDER,
    MITIGATED,
)
from fleetsift.operators.dedupe import deduplicate_by_arrival
from fleetsift.operators.joins import grid_join, lookup
from fleetsift.schema import select_fields
from fleetsift.storage.folders import materialize

STILL_ACTIVE = "DetectedActive"

_SUBJECT_COLUMNS = (
    "endpoint_id",
    "endpoint_name",
    "cve",
    "severity",
    "event_type",
    "publisher",
    "product",
)
_RATING_COLUMNS = (
    "threat_level_id",
    "exploitability",
    "base_score",
    "patch_id",
    "summary",
)

INCIDENT_REPORT_SCHEMA = select_fields(
    INCIDENTS.schema, *_SUBJECT_COLUMNS, *_RATING_COLUMNS, "created_ms", "updated_ms"
)
RAW_INCIDENT_REPORT_SCHEMA = {**INCIDENT_REPORT_SCHEMA, "seq": "bigint"}
MITIGATION_TIME_REPORT_SCHEMA = {
    **select_fields(INCIDENTS.schema, *_SUBJECT_COLUMNS, *_RATING_COLUMNS),
    "mitigation_ms": "bigint",
    "updated_ms": "bigint",
    "detection_ms": "bigint",
    "mitigation_days": "double",
}

# 2^14 HyperLogLog registers keep the standard error of the distinct count below 1%.
_HLL_LG_CONFIG_K = 14

# Up to this many memberships per hash, join fan-out doesn't significantly skew task output sizes.
_MEMBERSHIP_SKEW_THRESHOLD = 32


def detections(incidents: DataFrame) -> DataFrame:
    return incidents.filter(F.col("event_type") == DETECTED)


def mitigations(incidents: DataFrame) -> DataFrame:
    return incidents.filter(F.col("event_type") == MITIGATED)


def enrich_incidents(incidents: DataFrame) -> DataFrame:
    """Add ``severity_band``, derived from the base score. It may differ from the feed's severity."""
    return incidents.withColumn("severity_band", severity_band(F.col("base_score")))


def compute_mitigation_hours(incidents: DataFrame) -> DataFrame:
    """Return the mitigations that have a detection time, with the hours elapsed since detection."""
    hours = elapsed_time(F.col("detected_ms"), F.col("created_ms"), MS_PER_HOUR)
    with_detection_time = mitigations(incidents).filter(F.col("detected_ms") > 0)
    return with_detection_time.withColumn("mitigation_hours", hours)


def mitigation_hours(incidents: DataFrame) -> DataFrame:
    """Build the time-to-mitigate view. Zero and negative durations are retained."""
    return compute_mitigation_hours(incidents).select(
        *(
            "created_nano",
            "endpoint_id",
            "endpoint_hash",
            "cve",
            "severity",
            "event_type",
        ),
        *_RATING_COLUMNS,
        F.col("created_ms").alias("mitigated_ms"),
        "detected_ms",
        "mitigation_hours",
    )


def join_group_memberships(incidents: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join incidents to their endpoint's groups, returning one row per incident and membership.

    Cloned hosts can share a hash, in which case its incidents join to every clone's memberships.
    """
    join_keys = ["endpoint_hash"]
    groups = memberships.select(*join_keys, "group_id", "group_name").dropna(
        subset=join_keys
    )
    skewed_keys = (
        groups.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > _MEMBERSHIP_SKEW_THRESHOLD)
    )
    joined = (lookup if skewed_keys.isEmpty() else grid_join)(
        incidents, groups, join_keys
    )
    return joined.select("group_id", "group_name", *incidents.columns).drop(
        "detected_ms"
    )


def union_active_vulnerabilities(
    incidents: DataFrame, active_vulnerabilities: DataFrame
) -> DataFrame:
    """Union the given incidents with the vulnerabilities that are still open."""
    incident_rows = incidents.withColumns(
        {
            "product_name": F.col("product"),
            "severity": F.nullif("severity", F.lit(MISSING_PLACEHOLDER)),
        }
    )
    active_rows = active_vulnerabilities.withColumn("event_type", F.lit(STILL_ACTIVE))
    columns = [
        *(
            "endpoint_id",
            "endpoint_hash",
            "endpoint_name",
            "cve",
            "severity",
            "product_name",
        ),
        *("event_type", "patch_id", "created_at", "updated_at"),
    ]
    return incident_rows.select(*columns).union(active_rows.select(*columns))


def clean_report(raw_report: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Drop rows for removed endpoints and deduplicate events, keeping the first row of each."""
    current_rows = lookup(
        raw_report, endpoints.select("endpoint_id"), ["endpoint_id"], "left_semi"
    )
    dedupe_keys = [name for name in _SUBJECT_COLUMNS if name != "severity"] + [
        "created_ms",
        "updated_ms",
    ]
    return deduplicate_by_arrival(current_rows, *dedupe_keys).select(
        *INCIDENT_REPORT_SCHEMA
    )


def mitigation_pairs(report: DataFrame) -> DataFrame:
    """Compute the days from every detection to every mitigation of the same endpoint and CVE.

    This is intentionally a many-to-many join, yielding detections x mitigations rows per key. For
    one row per exposure interval, see ``exposure.build_episodes``.
    """
    join_keys = ["endpoint_id", "cve"]
    mitigated = mitigations(report).withColumnRenamed("created_ms", "mitigation_ms")
    detected = detections(report).select(
        *join_keys, F.col("created_ms").alias("detection_ms")
    )
    events = report.filter(F.col("event_type").isin(MITIGATED, DETECTED))
    tagged_keys = events.select(
        *join_keys, (F.col("event_type") == MITIGATED).alias("is_left")
    )
    days = elapsed_time(F.col("detection_ms"), F.col("mitigation_ms"), MS_PER_DAY)
    pairs = grid_join(mitigated, detected, join_keys, both=tagged_keys).withColumn(
        "mitigation_days", days
    )
    return pairs.select(*MITIGATION_TIME_REPORT_SCHEMA)


def find_detection_spikes(
    incidents: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_detections: int = 5,
) -> DataFrame:
    """Find days when a publisher's detections exceed ``factor`` times its trailing daily average.

    The first ``baseline_days`` of the log have no full baseline and are never flagged.
    """
    dated_detections = detections(incidents).withColumn(
        "report_date", F.col("created_at").cast("date")
    )
    daily_counts = (
        dated_detections.groupBy("publisher", "report_date", "cve")
        .count()
        .groupBy("publisher", "report_date")
        .agg(
            F.sum("count").alias("detections"),
            F.min(F.struct(-F.col("count"), "cve"))["cve"].alias("top_cve"),
        )
    )
    daily_counts = materialize(daily_counts, "daily-detections")
    baseline_window = (
        Window.partitionBy("publisher")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-baseline_days, -1)
    )
    first_date = daily_counts.agg(F.min("report_date")).scalar()
    return (
        daily_counts.withColumn(
            "earlier", F.coalesce(F.sum("detections").over(baseline_window), F.lit(0))
        )
        .filter(F.col("detections") >= min_detections)
        .filter(F.col("detections") * baseline_days > F.col("earlier") * factor)
        .filter(F.datediff("report_date", first_date) >= baseline_days)
        .withColumn("baseline", F.col("earlier") / baseline_days)
        .select("publisher", "report_date", "detections", "baseline", "top_cve")
    )


def aggregate_by_month_and_overall(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by key and ``month``, plus an overall row per key with a null ``month``.

    Input rows with a null month contribute only to the overall row.
    """
    grouped = df.groupingSets([(key, "month"), (key,)], key, "month")
    totals = grouped.agg(F.grouping("month").alias("_overall"), *aggregates)
    return totals.filter(F.isnotnull("month") | (F.col("_overall") == 1)).drop(
        "_overall"
    )


def estimate_publisher_reach(incidents: DataFrame) -> DataFrame:
    """Estimate the distinct affected endpoints and exposures for each publisher.

    Returns one row per month, plus an overall row with a null ``month``. The log is scanned only
    once because the overall row merges the monthly HyperLogLog sketches.
    """
    monthly_sketches = (
        detections(incidents)
        .filter(F.col("cve") != MISSING_PLACEHOLDER)
        .groupBy("publisher", trunc_to_month(F.col("created_at")).alias("month"))
        .agg(
            F.count("*").alias("detections"),
            F.hll_sketch_agg("endpoint_id", _HLL_LG_CONFIG_K).alias("endpoints"),
            F.hll_sketch_agg(F.xxhash64("endpoint_id", "cve"), _HLL_LG_CONFIG_K).alias(
                "exposures"
            ),
        )
    )
    return aggregate_by_month_and_overall(
        monthly_sketches,
        "publisher",
        F.sum("detections").alias("detections"),
        F.hll_sketch_estimate(F.hll_union_agg("endpoints")).alias("approx_endpoints"),
        F.hll_sketch_estimate(F.hll_union_agg("exposures")).alias("approx_exposures"),
    )
