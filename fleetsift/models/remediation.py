"""Predict remediation task failures and mitigation durations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.times import NANOS_PER_MS, to_epoch_nanos
from fleetsift.models.linear import hostname_features, fit_predict
from fleetsift.normalize.tasks import FAILED, SUCCEEDED
from fleetsift.reports.incidents import compute_mitigation_hours
from fleetsift.reports.tasks import has_status
from fleetsift.storage.folders import materialize

DEFAULT_MITIGATION_HOURS = 24.0

_TASK_FEATURE_COLUMNS = (
    "endpoint_status",
    "task_type",
    "publisher_name",
    "product",
    "endpoint_name",
)


def predict_task_failure(task_versions: DataFrame, split_time: datetime) -> DataFrame:
    """Score tasks created at or after ``split_time``, training on those that finished before it.

    Features come from a task's first version, the only one available when it is scheduled.
    ``failed`` is the actual outcome, or null if the task has not finished.
    """
    failed = F.when(has_status(FAILED), True).when(has_status(SUCCEEDED), False)
    tasks = task_versions.groupBy("created_nano").agg(
        F.min_by(F.struct(*_TASK_FEATURE_COLUMNS), "updated_nano").alias("first"),
        F.max_by(failed, "updated_nano").alias("failed"),
        F.max("updated_nano").alias("ended_nano"),
    )
    tasks = materialize(tasks, "tasks")
    features = {name: F.col("first")[name] for name in _TASK_FEATURE_COLUMNS}
    features |= hostname_features(features.pop("endpoint_name"))
    finished_tasks = tasks.filter(
        F.isnotnull("failed") & (F.col("ended_nano") < to_epoch_nanos(split_time))
    )
    scored = fit_predict(
        finished_tasks.withColumn("label", F.col("failed").cast("double")),
        tasks.filter(F.col("created_nano") >= to_epoch_nanos(split_time)),
        features,
        binary=True,
        penalty=4.0,
        default=0.5,
    )
    return scored.select(
        "created_nano", "failed", F.col("prediction").alias("failure_probability")
    )


def predict_mitigation_hours(incidents: DataFrame, split_time: datetime) -> DataFrame:
    """Predict hours for mitigations at or after ``split_time``, training on the earlier ones.

    Durations span orders of magnitude, so the model is fitted to log-transformed durations.
    """
    hours = F.col("mitigation_hours")
    examples = compute_mitigation_hours(incidents).filter(hours > 0)
    is_train = F.col("created_ms") < to_epoch_nanos(split_time) // NANOS_PER_MS
    features = {
        **{
            name: F.col(name)
            for name in ("severity", "threat_level_id", "publisher", "product")
        },
        "score": F.floor("base_score"),
        "has_patch": F.col("patch_id") > 0,
        **hostname_features(F.col("endpoint_name")),
    }
    scored = fit_predict(
        examples.filter(is_train).withColumn(
            "label", F.log(hours / DEFAULT_MITIGATION_HOURS)
        ),
        examples.filter(~is_train),
        features,
        binary=False,
        penalty=10.0,
        default=0.0,
    )
    predicted_hours = (F.exp("prediction") * DEFAULT_MITIGATION_HOURS).alias(
        "predicted_hours"
    )
    return scored.select("created_nano", hours.alias("actual_hours"), predicted_hours)
