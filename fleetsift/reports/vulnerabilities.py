"""Reports on open vulnerabilities, the patches that fix them and their EPSS exploit scores."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.functions.severity import CRITICAL, severity_rank
from fleetsift.functions.times import days_until
from fleetsift.normalize.answers import get_response_pages, get_responses
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.operators.dedupe import first_per_key, top_n_per_key
from fleetsift.operators.joins import lookup
from fleetsift.operators.ordered import numbered
from fleetsift.reports.incidents import detections
from fleetsift.schema import drop_fields
from fleetsift.settings import Settings
from fleetsift.sources.feeds import get_latest_poll_rows
from fleetsift.storage.folders import materialize

VULNERABILITY_REPORT_SCHEMA = drop_fields(VULNERABILITIES.schema, "run_at")
RAW_VULNERABILITY_REPORT_SCHEMA = {
    **VULNERABILITY_REPORT_SCHEMA,
    "page_offset": "bigint",
    "position": "int",
}
PATCH_COUNTS_SCHEMA = {
    "endpoint_id": "bigint",
    "endpoint_name": "string",
    "patch_count": "bigint",
}


def build_raw_report(pages: DataFrame, settings: Settings) -> DataFrame:
    """Flatten the latest poll, keeping each record's position in its endpoint's response."""
    records = VULNERABILITIES.flatten(
        get_response_pages(get_latest_poll_rows(pages)), settings
    )
    return records.select(*RAW_VULNERABILITY_REPORT_SCHEMA)


def clean_report(raw: DataFrame) -> DataFrame:
    """Deduplicate by endpoint and CVE, keeping the first record in response order."""
    deduplicated = first_per_key(
        raw, ["endpoint_hash", "cve"], "page_offset", "position"
    )
    return deduplicated.select(*VULNERABILITY_REPORT_SCHEMA)


def compute_vulnerability_ages(vulnerabilities: DataFrame, today: date) -> DataFrame:
    """Compute the age of each open vulnerability and of its patch, in calendar days."""
    patch_age = F.when(
        F.col("patch_id") > 0, days_until(today, F.col("patch_released_at"))
    )
    return vulnerabilities.select(
        *("endpoint_hash", "cve", "product_name", "severity", "created_at"),
        days_until(today, F.col("created_at")).alias("age_days"),
        patch_age.alias("patch_age_days"),
    )


def detect_cve_changes(pages: DataFrame) -> DataFrame:
    """Return the CVEs added or removed since each endpoint's previous response.

    Each record is emitted twice, for comparison with the previous and the next response, so the
    pages are read only once. A CVE present on only one side of a comparison has changed.
    """
    poll_window = Window.partitionBy("endpoint_hash").orderBy("run_at")
    current_response = F.struct("run_at", "total_count")
    adjacent_responses = get_responses(pages).select(
        "endpoint_hash",
        "run_at",
        current_response.alias("this"),
        F.lag(current_response).over(poll_window).alias("previous"),
        F.lead(current_response).over(poll_window).alias("next"),
    )
    comparison_rows = VULNERABILITIES.record_keys(pages, adjacent_responses).selectExpr(
        "endpoint_hash",
        "cve",
        "stack(2, previous, this, true, this, next, false) AS (earlier, later, in_later)",
    )
    same_total = F.col("earlier.total_count") == F.col("later.total_count")
    return (
        comparison_rows.filter(F.isnotnull("earlier") & F.isnotnull("later"))
        .groupBy(
            "endpoint_hash",
            "later.run_at",
            "cve",
            F.col("earlier.run_at").alias("previous_run_at"),
            same_total.alias("same_total"),
        )
        .agg(
            F.every("in_later").alias("is_new"),
            F.every(~F.col("in_later")).alias("is_gone"),
        )
        .filter(F.col("is_new") | F.col("is_gone"))
        .withColumn("change", F.when(F.col("is_new"), "new").otherwise("gone"))
        .select(
            "endpoint_hash", "run_at", "cve", "change", "previous_run_at", "same_total"
        )
    )


def build_patch_rollup(vulnerabilities: DataFrame) -> DataFrame:
    """Aggregate CVEs by endpoint and patch name, ranking the most severe patches first."""
    patchable = vulnerabilities.filter(
        (F.col("patch_id") > 0) & F.isnotnull("patch_name")
    )
    patches = patchable.groupBy("endpoint_hash", "patch_name").agg(
        F.max(severity_rank(F.col("severity"))).alias("severity_rank"),
        F.max("patch_id").alias("patch_id"),
        F.max("patch_released_at").alias("released_at"),
        F.count("*").alias("record_count"),
        F.array_join(F.sort_array(F.collect_set("cve")), ",").alias("cves"),
    )
    sort_keys = [-F.col("severity_rank"), F.col("patch_name")]
    ranked = numbered(
        materialize(patches, "patches"), ["endpoint_hash"], sort_keys, "install_order"
    )
    return ranked.select(*patches.columns, "install_order")


def patch_counts(endpoints: DataFrame, patches: DataFrame) -> DataFrame:
    """Count pending patches per endpoint, including endpoints that have none."""
    counts = patches.groupBy("endpoint_hash").agg(F.count("*").alias("patch_count"))
    endpoints_with_counts = lookup(endpoints, counts, ["endpoint_hash"], "left")
    return endpoints_with_counts.select(*PATCH_COUNTS_SCHEMA).fillna({"patch_count": 0})


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest EPSS score and score date for each CVE."""
    return scores.groupBy("cve").agg(
        F.max_by("epss", "score_date").alias("epss"),
        F.max("score_date").alias("score_date"),
    )


def rank_exploit_priorities(
    report: DataFrame, scores: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` CVEs by exploit probability for each endpoint in the cleaned report."""
    scored = lookup(report, get_latest_scores(scores), ["cve"], "left")
    sort_keys = [F.desc_nulls_last("epss"), F.desc_nulls_last("base_score"), "cve"]
    return top_n_per_key(
        scored, ["endpoint_hash"], sort_keys, top_n, "priority"
    ).select(
        *("endpoint_hash", "priority", "cve", "epss", "score_date"),
        *("severity", "base_score", "product_name", "patch_id"),
    )


def rank_patches_by_impact(vulnerabilities: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank all patches by the number of critical exposures they fix, then by total exposures."""
    exposures = (
        vulnerabilities.filter(F.col("patch_id") > 0)
        .groupBy("patch_id", "endpoint_hash", "cve")
        .agg(
            F.min("patch_name").alias("patch_name"),
            F.bool_or(F.col("severity") == CRITICAL).alias("is_critical"),
        )
    )
    patches = (
        lookup(exposures, get_latest_scores(scores), ["cve"], "left")
        .groupBy("patch_id")
        .agg(
            F.min("patch_name").alias("patch_name"),
            F.count_distinct("endpoint_hash").alias("endpoints"),
            F.count_distinct("cve").alias("cves"),
            F.count("*").alias("exposures"),
            F.count_if("is_critical").alias("critical_exposures"),
            F.max("epss").alias("max_epss"),
        )
    )
    sort_keys = [-F.col("critical_exposures"), -F.col("exposures"), F.col("patch_id")]
    return numbered(materialize(patches, "patches"), [], sort_keys, "position")


def join_scores_at_detection(incidents: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each detection to its EPSS score as of the detection date and to the latest score.

    The as-of lookup runs on one row per CVE and calendar day, however many detections share it.
    """
    detection_events = detections(incidents).select(
        "created_nano",
        "endpoint_id",
        "cve",
        F.col("created_at").cast("date").alias("day"),
    )
    detection_events = detection_events.withColumn("moment", F.struct("cve", "day"))
    score_history = scores.select(
        F.struct("cve", F.col("score_date").alias("day")).alias("moment"),
        "score_date",
        "epss",
    )
    as_of_window = Window.partitionBy("moment.cve").orderBy("moment.day")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_scores = (
        detection_events.select("moment")
        .distinct()
        .unionByName(score_history, allowMissingColumns=True)
        .select(
            "moment",
            F.isnull("score_date").alias("is_asked"),
            F.max_by("epss", "score_date").over(as_of_window).alias("epss_then"),
            F.max_by("epss", "score_date").over(full_window).alias("epss_latest"),
            F.max("score_date").over(as_of_window).alias("score_date"),
        )
        .filter("is_asked")
    )
    return lookup(detection_events, as_of_scores, ["moment"]).select(
        "created_nano", "endpoint_id", "cve", "score_date", "epss_then", "epss_latest"
    )
