"""Vulnerability exposure reports: episodes, daily backlog, survival curves and time to mitigate."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.functions.times import (
    MS_PER_DAY,
    MS_PER_HOUR,
    floor_div,
    from_epoch_ms,
    trunc_to_month,
    ms_between,
    time_literal,
)
from fleetsift.normalize.events import DETECTED, MISSING_PLACEHOLDER
from fleetsift.operators.joins import lookup
from fleetsift.operators.median import exact_median
from fleetsift.operators.ordered import MIN, KeyOrder
from fleetsift.reports.incidents import aggregate_by_month_and_overall
from fleetsift.settings import Settings
from fleetsift.storage.folders import materialize

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
LATE_EXPOSURES_SCHEMA = {
    "endpoint_id": "bigint",
    "cve": "string",
    "severity": "string",
    **dict.fromkeys(["opened_at", "due_at", "closed_at"], "timestamp_ntz"),
    "days_late": "double",
}

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_EXPOSURE_KEYS = ("endpoint_id", "cve")


def _build_event_timeline(incidents: DataFrame) -> tuple[DataFrame, KeyOrder]:
    events = incidents.filter(F.col("cve") != MISSING_PLACEHOLDER).select(
        *_EXPOSURE_KEYS, "created_nano", "created_at", "severity", "event_type"
    )
    events = materialize(events, "timeline")
    return events, KeyOrder.of(events, _EXPOSURE_KEYS, ["created_nano"])


def _build_exposure_intervals(events: DataFrame, key_order: KeyOrder) -> DataFrame:
    is_detection = F.col("event_type") == DETECTED
    mitigation = F.when(~is_detection, F.struct("created_nano", "created_at"))
    return (
        key_order.running(events, "closing", MIN, mitigation, backwards=True)
        .filter(is_detection)
        .groupBy(*_EXPOSURE_KEYS, "closing")
        .agg(
            F.min(F.struct("created_nano", "created_at", "severity")).alias("opening"),
            F.count("*").alias("detections"),
        )
        .select(
            *_EXPOSURE_KEYS,
            "opening.*",
            F.col("closing.created_at").alias("closed_at"),
            "detections",
        )
        .withColumnRenamed("created_at", "opened_at")
    )


def build_episodes(incidents: DataFrame) -> DataFrame:
    """Return the intervals during which each endpoint was exposed to a CVE.

    An episode groups the detections closed by the same mitigation, or those not yet mitigated.
    """
    return _build_exposure_intervals(*_build_event_timeline(incidents))


def build_numbered_episodes(incidents: DataFrame) -> DataFrame:
    """Return episodes with their duration in hours. An ``episode_no`` above 1 marks a reopening."""
    events, key_order = _build_event_timeline(incidents)
    exposure_hours = ms_between(F.col("opened_at"), F.col("closed_at")) / MS_PER_HOUR
    return key_order.numbered(
        _build_exposure_intervals(events, key_order), "episode_no"
    ).select(
        *_EXPOSURE_KEYS,
        *("episode_no", "severity", "opened_at", "closed_at", "detections"),
        exposure_hours.alias("exposure_hours"),
    )


def compute_open_backlog(
    episodes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the episodes opened, closed and still open per severity for each day in the range."""
    changes = episodes.selectExpr(
        "severity",
        "stack(2, opened_at, 1L, 0L, closed_at, 0L, 1L) AS (at, opened, closed)",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("opened", "closed")]
    by_day = changes.groupBy(
        F.col("at").cast("date").alias("report_date"), "severity"
    ).agg(*sum_exprs)
    daily_counts = materialize(by_day, "backlog")
    calendar = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    date_spine = (
        daily_counts.select("severity")
        .distinct()
        .select(calendar, "*", F.lit(0), F.lit(0))
    )
    cumulative_window = Window.partitionBy("severity").orderBy(
        F.asc_nulls_last("report_date")
    )
    return (
        daily_counts.union(date_spine)
        .groupBy("report_date", "severity")
        .agg(*sum_exprs)
        .withColumn(
            "open_at_end",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
        .filter(F.col("report_date").between(start_date, end_date))
    )


def compute_survival_curve(episodes: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of episodes open after N days, per severity.

    Open episodes are right-censored: they count as at risk until ``as_of``.
    """
    end_time = F.coalesce("closed_at", time_literal(as_of))
    days = F.greatest(
        floor_div(ms_between(F.col("opened_at"), end_time), MS_PER_DAY), F.lit(0)
    )
    durations = episodes.groupBy("severity", days.alias("days")).agg(
        F.count("*").alias("ended"), F.count("closed_at").alias("closed")
    )
    severity_window = Window.partitionBy("severity")
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        severity_window.orderBy("days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(severity_window.orderBy(F.desc("days")))
        )
        .filter(F.col("closed") > 0)
        .select(
            "severity", "days", "at_risk", "closed", survival.alias("still_open_share")
        )
    )


def _with_mitigation_month(mitigation_hours: DataFrame) -> DataFrame:
    return mitigation_hours.filter(F.col("mitigation_hours") >= 0).select(
        "endpoint_id",
        trunc_to_month(from_epoch_ms(F.col("mitigated_ms"))).alias("month"),
        "severity",
        F.col("mitigation_hours").alias("hours"),
    )


def compute_mitigation_quantiles(mitigation_hours: DataFrame) -> DataFrame:
    """Compute approximate time-to-mitigate quantiles per severity, by month and overall."""
    percentiles = F.percentile_approx(
        "hours", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return aggregate_by_month_and_overall(
        _with_mitigation_month(mitigation_hours),
        "severity",
        F.count("*").alias("mitigations"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("hours").alias("max_hours"),
    )


def compute_group_kpis(
    mitigation_hours: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compute time to mitigate per group, month and severity, with month and group subtotals."""
    groups = memberships.select("endpoint_id", "group_name").dropna().distinct()
    joined = materialize(
        lookup(_with_mitigation_month(mitigation_hours), groups, ["endpoint_id"]),
        "mitigations",
    )
    rollup_expr = (
        "stack(3, false, month, severity, false, month, NULL, true, NULL, NULL)"
    )
    group_cols = ["group_name", "month", "severity"]
    expanded = joined.selectExpr(
        "group_name",
        f"{rollup_expr} AS (is_total, month, severity)",
        "endpoint_id",
        "hours",
    ).filter(F.col("is_total") | F.isnotnull("month"))
    totals = expanded.groupBy(*group_cols).agg(
        F.count("*").alias("mitigations"),
        F.count_distinct("endpoint_id").alias("endpoints"),
        F.avg("hours").alias("mean_hours"),
    )
    # Join on a struct for null-safe equality: unlike plain columns, null struct fields match.
    join_key = F.struct(*group_cols).alias("cell")
    medians = exact_median(expanded, group_cols, "hours", "median_hours").select(
        join_key, "median_hours"
    )
    return totals.select(join_key, "*").join(medians, "cell").drop("cell")


def with_deadlines(episodes: DataFrame, settings: Settings) -> DataFrame:
    """Add ``deadline_days``, ``due_at`` and ``days_late`` (null unless overdue) to the episodes.

    Episodes without ``opened_at`` are dropped. A reopening resets the deadline, and open episodes
    are evaluated at ``settings.as_of``.
    """
    severity = F.col("severity")
    severity_cases = (
        F.when(severity == name, days) for name, days in settings.deadline_days.items()
    )
    deadline_days = F.coalesce(
        *severity_cases, F.lit(settings.default_deadline_days)
    ).cast("bigint")
    due_at = F.col("due_at")
    end_time = F.coalesce("closed_at", time_literal(settings.as_of))
    return (
        episodes.filter(F.isnotnull("opened_at"))
        .withColumn("deadline_days", deadline_days)
        .withColumn(
            "due_at", F.col("opened_at") + F.make_dt_interval(deadline_days.cast("int"))
        )
        .withColumn(
            "days_late",
            F.when(end_time > due_at, ms_between(due_at, end_time) / MS_PER_DAY),
        )
    )


def summarize_missed_deadlines(
    episodes_with_deadlines: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Summarize late episodes, closed or open, and their days late per group, month and severity."""
    groups = memberships.select("endpoint_id", "group_name").dropna().distinct()
    is_late = F.isnotnull("days_late")
    month = trunc_to_month(F.col("opened_at")).alias("month")
    return (
        lookup(episodes_with_deadlines, groups, ["endpoint_id"])
        .groupBy("group_name", month, "severity", "deadline_days")
        .agg(
            F.count("*").alias("exposures"),
            F.count_if(is_late & F.isnotnull("closed_at")).alias("closed_late"),
            F.count_if(is_late & F.isnull("closed_at")).alias("open_late"),
            F.count_distinct(F.when(is_late, F.col("endpoint_id"))).alias(
                "late_endpoints"
            ),
            F.avg(is_late.cast("int")).alias("late_share"),
            F.avg("days_late").alias("mean_days_late"),
            F.max("days_late").alias("max_days_late"),
        )
    )
