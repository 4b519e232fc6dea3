"""Data quality checks on the loads: row counts, late-arriving events and orphaned records."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.text import fill_null
from fleetsift.functions.times import (
    EPOCH,
    to_epoch_nanos,
    floor_div,
    from_epoch_nanos,
    time_literal,
    time_text,
)
from fleetsift.normalize.events import DETECTED, MITIGATED, EventLogSpec
from fleetsift.normalize.rejects import all_not_null
from fleetsift.normalize.scanner import find_orphan_findings
from fleetsift.operators.merges import union_all

# Default high-water mark for an empty log.
HISTORY_START = datetime(2022, 1, 1)

SLICE_DAYS = 30

UNKNOWN_HOSTS_SCHEMA = {
    "feed": "string",
    "asset_key": "string",
    "orphan_rows": "bigint",
    "first_run_at": "timestamp_ntz",
    "last_run_at": "timestamp_ntz",
}
FEED_POSITIONS_SCHEMA = {
    "feed": "string",
    "row_count": "bigint",
    "lowest_key": "bigint",
    "resume_after": "bigint",
}


def unknown_hosts(
    findings: DataFrame, assets: DataFrame, incidents: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Find hosts referenced by findings or incidents but missing from their feed's inventory.

    Rows are pre-aggregated per host so that a host with many rows doesn't skew the anti join.
    """
    aggregates = (F.sum("count"), F.min("run_at"), F.max("run_at"))
    unknown_assets = (
        find_orphan_findings(findings.groupBy("asset_uuid", "run_at").count(), assets)
        .groupBy(F.lit("scanner"), "asset_uuid")
        .agg(*aggregates)
    )
    unknown_endpoints = (
        incidents.withColumn("count", F.lit(1))
        .groupBy("endpoint_id")
        .agg(*aggregates)
        .join(endpoints, "endpoint_id", "left_anti")
        .select(F.lit("agent"), "*")
        .withColumn("endpoint_id", F.col("endpoint_id").cast("string"))
    )
    combined = unknown_assets.union(unknown_endpoints).toDF(*UNKNOWN_HOSTS_SCHEMA)
    return combined.filter(F.isnotnull("asset_key"))


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows and, if it has an ``endpoint_hash`` column, its distinct endpoints."""

    def compute_size(name: str, df: DataFrame) -> DataFrame:
        has_hash = "endpoint_hash" in df.columns
        endpoint_count = (
            F.count_distinct("endpoint_hash")
            if has_hash
            else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            endpoint_count.alias("endpoint_count"),
        )

    return union_all(compute_size(name, df) for name, df in tables.items())


def quarantine_summary(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Count quarantined records per source and reason, with the first and last poll times."""
    rejects = union_all(
        df.withColumn("source", F.lit(name)) for name, df in quarantines.items()
    )
    return rejects.groupBy("source", "reason").agg(
        F.count("*").alias("records"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )


def summarize_feed(kind: EventLogSpec, feed: DataFrame) -> DataFrame:
    """Summarize a feed's rows for one log: total count, invalid count and formatted time range."""
    first_event, last_event = (
        time_text(from_epoch_nanos(agg_fn(kind.key))) for agg_fn in (F.min, F.max)
    )
    return kind.of_type(feed).agg(
        F.lit(kind.name).alias("log_name"),
        F.count("*").alias("row_count"),
        F.count_if(~all_not_null(kind.required)).alias("invalid_rows"),
        first_event.alias("first_event"),
        last_event.alias("last_event"),
    )


def get_log_position(kind: EventLogSpec, log: DataFrame, as_of: datetime) -> DataFrame:
    """Return a log's row count, lowest key and high-water mark, which ignores future-dated events."""
    key = F.col(kind.key)
    high_water_mark = fill_null(
        F.max(F.when(key <= to_epoch_nanos(as_of), key)), to_epoch_nanos(HISTORY_START)
    )
    return log.agg(F.lit(kind.name), F.count("*"), F.min(key), high_water_mark).toDF(
        *FEED_POSITIONS_SCHEMA
    )


def get_endpoint_position(endpoints: DataFrame) -> DataFrame:
    """Return the inventory's row count and id range. An interrupted fetch resumes after the max id."""
    min_id = F.min("endpoint_id")
    max_id = fill_null(F.max("endpoint_id"), 0)
    return endpoints.agg(F.lit("endpoints"), F.count("*"), min_id, max_id).toDF(
        *FEED_POSITIONS_SCHEMA
    )


def get_new_events(kind: EventLogSpec, log: DataFrame, after: datetime) -> DataFrame:
    """Return the events added to a stored log by polls later than ``after``.

    An event is flagged as late if the log already contained a higher key; an incremental load
    resuming from the high-water mark would have missed it.
    """
    is_new = F.col("run_at") > time_literal(after)
    high_water_mark = (
        log.filter(~is_new)
        .agg(fill_null(F.max(kind.key), to_epoch_nanos(HISTORY_START)))
        .scalar()
    )
    new_events = log.filter(is_new).select(
        F.lit(kind.name).alias("log_name"),
        F.col(kind.key).alias("event_key"),
        "endpoint_id",
        high_water_mark.alias("cursor_nano"),
    )
    return new_events.withColumn("is_late", F.col("event_key") < F.col("cursor_nano"))


def compute_slice_totals(
    incidents: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count the incidents in a time range by consecutive 30-day slice, including empty slices."""
    slice_width = timedelta(days=SLICE_DAYS)
    slice_no = floor_div(
        F.col("created_nano") - to_epoch_nanos(start),
        to_epoch_nanos(EPOCH + slice_width),
    )
    totals = incidents.groupBy(slice_no.alias("slice_no")).agg(
        F.count_if(F.col("event_type") == DETECTED).alias("detections"),
        F.count_if(F.col("event_type") == MITIGATED).alias("mitigations"),
        F.min("created_nano").alias("first_nano"),
        F.max("created_nano").alias("last_nano"),
    )
    slice_start, slice_end = (
        F.timestamp_add("DAY", (F.col("id") + offset) * SLICE_DAYS, time_literal(start))
        for offset in (0, 1)
    )
    slices = incidents.sparkSession.range(-((start - end) // slice_width)).select(
        F.col("id").alias("slice_no"),
        slice_start.alias("slice_start"),
        F.least(slice_end, time_literal(end)).alias("slice_end"),
    )
    return slices.join(totals, "slice_no", "left").fillna(
        {"detections": 0, "mitigations": 0}
    )
