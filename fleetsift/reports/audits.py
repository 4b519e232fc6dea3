"""Audits of per-endpoint responses for completeness and consistency with the incident log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.functions.times import from_epoch_nanos
from fleetsift.normalize.answers import (
    RESPONSE_KEY,
    PagedFeedSpec,
    get_response_pages,
    get_responses,
)
from fleetsift.normalize.events import DETECTED, MISSING_PLACEHOLDER
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize


def build_refetch_plan(
    kind: PagedFeedSpec, pages: DataFrame, endpoint_feed: DataFrame
) -> DataFrame:
    """List the missing responses and pagination gaps to refetch for each poll of a feed."""
    record_count = F.coalesce(
        F.array_size(f"{kind.records}.{kind.required[0]}"), F.lit(0)
    )
    headers = pages.select(
        *RESPONSE_KEY, "page_offset", "seq", "total_count", record_count.alias("length")
    )
    headers = materialize(headers, "page-headers")
    plan = _find_missing_responses(headers, endpoint_feed).unionByName(
        _find_pagination_gaps(headers), allowMissingColumns=True
    )
    return plan.select(
        "run_at", "endpoint_hash", "from_offset", "missing_records", "reason"
    )


def _find_missing_responses(headers: DataFrame, endpoint_feed: DataFrame) -> DataFrame:
    polls = headers.select("run_at").distinct()
    listed_endpoints = lookup(
        endpoint_feed.select(*RESPONSE_KEY).dropna(), polls, ["run_at"], "semi"
    )
    reason = F.when(F.bool_or("asked"), "no_answer").otherwise("not_asked")
    return (
        headers.select(*RESPONSE_KEY, F.lit(True).alias("asked"))
        .union(listed_endpoints.select(*RESPONSE_KEY, F.lit(False)))
        .groupBy(*RESPONSE_KEY)
        .agg(F.lit(0).alias("from_offset"), reason.alias("reason"))
        .join(get_responses(headers), RESPONSE_KEY, "anti")
    )


def _find_pagination_gaps(headers: DataFrame) -> DataFrame:
    """Find offset ranges that no page covers, up to the total count on a response's first page."""
    expected_count = F.col("promised")
    offset = F.col("page_offset")

    def clamp_range(start: Column, end: Column) -> Column:
        start, end = (
            F.greatest(F.least(bound, expected_count), F.lit(0))
            for bound in (start, end)
        )
        return F.struct(start.alias("start"), end.alias("end"))

    # Add an empty sentinel range at the expected count to detect a gap after the last page.
    page_range = F.when(
        F.col("length") > 0, clamp_range(offset, F.try_add(offset, "length"))
    )
    ranges = F.array_compact(
        F.array(
            page_range, F.when(offset == 0, clamp_range(expected_count, expected_count))
        )
    )
    response_window = Window.partitionBy(*RESPONSE_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        response_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_response_pages(
            headers, get_responses(headers).withColumnRenamed("total_count", "promised")
        )
        .select(*RESPONSE_KEY, F.inline(ranges))
        .withColumn("from_offset", F.coalesce(previous_max_end, F.lit(0)))
        .withColumn("missing_records", F.col("start") - F.col("from_offset"))
        .filter(F.col("missing_records") > 0)
        .withColumn("reason", F.lit("gap"))
    )


def find_log_mismatches(pages: DataFrame, incidents: DataFrame) -> DataFrame:
    """Find mismatches between a response's open CVEs and the incident log as of its poll."""
    listed_cves = (
        VULNERABILITIES.record_keys(pages).select(*RESPONSE_KEY, "cve").distinct()
    )
    is_listed = F.isnotnull("listed")
    is_open = F.col("is_open")
    mismatch = (
        F.when(is_listed & is_open.isNull(), "never_logged")
        .when(is_listed & ~is_open, "still_listed")
        .when(~is_listed & is_open, "not_listed")
    )
    return (
        listed_cves.withColumn("listed", F.lit(True))
        .join(
            _get_latest_events_as_of_poll(get_responses(pages), incidents),
            [*RESPONSE_KEY, "cve"],
            "full_outer",
        )
        .select(
            "run_at",
            "endpoint_hash",
            "cve",
            mismatch.alias("mismatch"),
            "last_event_nano",
        )
        .filter(F.isnotnull("mismatch"))
    )


def _get_latest_events_as_of_poll(
    responses: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return the latest event per endpoint and CVE as of each response's poll.

    To avoid joining every event to every poll, each event is assigned to the first poll at or
    after it. Only the latest event per poll is kept, then forward-filled until the next poll that
    has an event.
    """
    endpoint_key = ["endpoint_hash"]
    created_nano = F.col("created_nano")
    polls = materialize(
        responses.groupBy(*endpoint_key).agg(F.collect_set("run_at").alias("polls")),
        "polls",
    )
    # Poll times are whole microseconds, so this tests poll >= event time at nanosecond precision.
    subsequent_polls = F.filter(
        "polls", lambda poll: poll > from_epoch_nanos(created_nano - 1)
    )
    cve_window = Window.partitionBy(*endpoint_key, "cve").orderBy("since")
    state_intervals = (
        lookup(
            incidents.filter(F.col("cve") != MISSING_PLACEHOLDER), polls, endpoint_key
        )
        .withColumn("since", F.array_min(subsequent_polls))
        .groupBy(*endpoint_key, "cve", "since")
        .agg(
            F.max(created_nano).alias("last_event_nano"),
            F.max_by(F.col("event_type") == DETECTED, created_nano).alias("is_open"),
        )
        .filter(F.isnotnull("since"))
        .withColumn("until", F.lead("since").over(cve_window))
    )

    def is_valid_at(poll: Column) -> Column:
        return (poll >= F.col("since")) & (F.isnull("until") | (poll < F.col("until")))

    poll_states = lookup(state_intervals, polls, endpoint_key).withColumn(
        "run_at", F.explode(F.filter("polls", is_valid_at))
    )
    return poll_states.select(*RESPONSE_KEY, "cve", "last_event_nano", "is_open")
