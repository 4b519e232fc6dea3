"""Remediation task reports. Tasks are keyed by ``created_nano``; the log has a row per version."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.times import (
    MS_PER_MINUTE,
    days_until,
    elapsed_time,
    time_literal,
)
from fleetsift.normalize.tasks import FAILED, PENDING_REBOOT, SUCCEEDED, WAITING
from fleetsift.operators.dedupe import first_per_key
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize

REBOOT_AUDIT_SCHEMA = {
    "endpoint_id": "bigint",
    "hostname": "string",
    "pending_reboot_since": "timestamp_ntz",
    "days_pending": "bigint",
}


def has_status(status: str) -> Column:
    return F.col("action_status") == status


def created_after(cutoff: datetime) -> Column:
    return F.col("created_at") > time_literal(cutoff)


def get_latest_versions(task_versions: DataFrame) -> DataFrame:
    """Return the latest version of each task, which is its current state."""
    return first_per_key(task_versions, ["created_nano"], F.desc("updated_nano"))


def find_waiting_automations(tasks: DataFrame, cutoff: datetime) -> DataFrame:
    """Return automations that have waiting rows created after the cutoff, with row counts."""
    waiting_tasks = tasks.filter(has_status(WAITING) & created_after(cutoff))
    waiting_counts = waiting_tasks.groupBy("automation_id").agg(
        F.count("*").alias("waiting_rows")
    )
    return waiting_counts.filter(F.isnotnull("automation_id"))


def pending_reboots(
    task_versions: DataFrame, endpoints: DataFrame, today: date
) -> DataFrame:
    """Return current endpoints with a task pending a reboot, and how long it has been pending."""
    pending_tasks = get_latest_versions(task_versions).filter(
        has_status(PENDING_REBOOT)
    )
    pending_since = pending_tasks.groupBy("endpoint_id").agg(
        F.min("updated_at").alias("pending_reboot_since")
    )
    return endpoints.join(pending_since, "endpoint_id").select(
        "endpoint_id",
        F.col("endpoint_name").alias("hostname"),
        "pending_reboot_since",
        days_until(today, F.col("pending_reboot_since")).alias("days_pending"),
    )


def summarize_automation_outcomes(task_versions: DataFrame) -> DataFrame:
    """Aggregate task outcomes per automation. Manual tasks are grouped under a null ID."""
    duration_minutes = elapsed_time(
        F.col("created_ms"), F.col("updated_ms"), MS_PER_MINUTE
    )
    failure_message = F.when(
        has_status(FAILED) & (F.col("message") != ""), F.col("message")
    )
    outcomes = get_latest_versions(task_versions).select(
        "automation_id",
        "endpoint_id",
        "action_status",
        F.when(has_status(SUCCEEDED), duration_minutes).alias("minutes"),
        failure_message.alias("message"),
    )
    tasks = materialize(outcomes, "outcomes")
    totals = tasks.groupBy("automation_id").agg(
        F.count("*").alias("tasks"),
        F.count_distinct("endpoint_id").alias("endpoints"),
        F.count_if(has_status(SUCCEEDED)).alias("succeeded"),
        F.count_if(has_status(FAILED)).alias("failed"),
        F.count_if(has_status(WAITING)).alias("waiting"),
        F.count_if(~F.col("action_status").isin(SUCCEEDED, FAILED, WAITING)).alias(
            "other"
        ),
        F.avg(F.when(has_status(SUCCEEDED), 1).when(has_status(FAILED), 0)).alias(
            "success_rate"
        ),
        F.avg("minutes").alias("mean_minutes"),
    )
    top_failures = (
        tasks.filter(F.isnotnull("message"))
        .groupBy(F.col("automation_id").alias("failing_id"), "message")
        .count()
        .groupBy("failing_id")
        .agg(
            F.min(F.struct(-F.col("count"), "message"))["message"].alias("top_failure")
        )
    )
    join_condition = F.col("automation_id").eqNullSafe(F.col("failing_id"))
    return totals.join(top_failures, join_condition, "left").drop("failing_id")


def summarize_patch_attempts(
    pending_patches: DataFrame, task_versions: DataFrame
) -> DataFrame:
    """Summarize attempts per pending ``endpoint_hash, patch_name`` and other endpoints' successes."""
    key_cols = ["endpoint_hash", "patch_name"]
    created_nano = F.col("created_nano")
    outcome_cols = [
        "created_nano",
        "created_at",
        "action_status",
        "message",
        "updated_at",
    ]
    has_keys = (F.col("endpoint_hash") != "") & (F.col("patch_name") != "")
    tasks = materialize(
        get_latest_versions(task_versions)
        .filter(has_keys)
        .select(*key_cols, *outcome_cols),
        "attempts",
    )
    last_successes = (
        tasks.filter(has_status(SUCCEEDED))
        .groupBy(*key_cols)
        .agg(F.max(created_nano).alias("last"))
    )
    success_counts = last_successes.groupBy("patch_name").agg(
        F.count("*").alias("succeeded_on")
    )
    is_after_last_success = F.isnull("last") | (created_nano > F.col("last"))
    attempt_stats = (
        lookup(tasks, last_successes, key_cols, "left")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(has_status(FAILED)).alias("failures"),
            F.count_if(has_status(FAILED) & is_after_last_success).alias(
                "failures_since_success"
            ),
            F.min_by("created_at", created_nano).alias("first_tried_at"),
            F.max_by("action_status", created_nano).alias("last_status"),
            F.max_by("message", created_nano).alias("last_message"),
            F.max_by("updated_at", created_nano).alias("last_updated_at"),
            F.max(F.isnotnull("last").cast("bigint")).alias("succeeded_here"),
        )
    )
    pending_with_stats = (
        pending_patches.select(*key_cols)
        .distinct()
        .join(attempt_stats, key_cols, "left")
    )
    return (
        lookup(pending_with_stats, success_counts, ["patch_name"], "left")
        .fillna(0)
        .withColumn(
            "succeeded_elsewhere", F.col("succeeded_on") - F.col("succeeded_here")
        )
        .select(
            *pending_with_stats.drop("succeeded_here").columns, "succeeded_elsewhere"
        )
    )
