"""Load the append-only event logs."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.functions.times import to_epoch_nanos, from_epoch_nanos, parse_day
from fleetsift.normalize.events import EVENT_LOG_SPECS, INCIDENTS, EventLogSpec
from fleetsift.normalize.rejects import WHOLE_ROW_POSITION, all_not_null
from fleetsift.operators.merges import union_all
from fleetsift.plans import intake
from fleetsift.reports import integrity
from fleetsift.sources.feeds import filter_time_range, get_polls_after
from fleetsift.storage.positions import ReadPosition
from fleetsift.storage.tables import MonthStats, compute_month_stats


def count_events(
    context: JobContext, kinds: Sequence[EventLogSpec], feed_rows: DataFrame
) -> dict[str, list[MonthStats]]:
    """Run ``compute_month_stats`` on one feed for each event kind's log and quarantine tables."""
    warehouse, table_filters = context.warehouse, []
    for kind in kinds:
        matches_type = (
            F.col("event_type").isin(*kind.event_types)
            if kind.event_types
            else F.lit(True)
        )
        is_valid = all_not_null(kind.required)
        table_filters.append((warehouse.event_log(kind), matches_type & is_valid))
        table_filters.append(
            (warehouse.quarantine(kind.name), matches_type & ~is_valid)
        )
    return compute_month_stats(
        feed_rows.withColumn("position", F.lit(WHOLE_ROW_POSITION)), table_filters
    )


def store_events(
    context: JobContext,
    kind: EventLogSpec,
    feed_rows: DataFrame,
    months: dict[str, list[MonthStats]] | None = None,
) -> None:
    """Append the new events in ``feed_rows`` to the log and quarantine the invalid ones.

    Event kinds loaded from the same rows can reuse one ``count_events`` result as ``months``.
    """
    log = context.warehouse.event_log(kind)
    quarantine = context.warehouse.quarantine(kind.name)
    months = months or count_events(context, [kind], feed_rows)
    run_concurrently(
        context.spark,
        lambda: log.append_new(
            kind.deliveries(feed_rows, context.settings), months[log.path]
        ),
        lambda: quarantine.append_new(kind.rejects(feed_rows), months[quarantine.path]),
    )


def load_new_polls(
    context: JobContext,
    cursor_name: str,
    feed: str,
    load_fn: Callable[[DataFrame], None],
) -> None:
    """Call ``load_fn`` on the polls after the named cursor, if any, then advance the cursor."""
    cursor = context.warehouse.cursor(cursor_name)
    new_polls = get_polls_after(intake.read(context, feed), cursor.load())
    if new_polls:
        load_fn(new_polls.rows)
        cursor.save(new_polls.end)


def quarantine_new_polls(
    context: JobContext, feed: str, reject: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``reject`` to unprocessed polls and append the result to the feed's quarantine table."""
    table = context.warehouse.quarantine(feed)
    load_new_polls(
        context, f"rejected_{feed}", feed, lambda df: table.append_new(reject(df))
    )


def sync_log(
    context: JobContext,
    kind: EventLogSpec,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Incrementally load an event log from the polls made since its last sync.

    If ``start`` or ``end`` is given, instead load the events within those exclusive bounds from
    all polls, leaving the cursor unchanged.
    """
    if start is None and end is None:
        load_new_polls(
            context, kind.name, kind.feed, partial(store_events, context, kind)
        )
    else:
        feed_df = intake.read(context, kind.feed)
        store_events(context, kind, filter_time_range(feed_df, kind.key, start, end))


def start_log(context: JobContext, kind: EventLogSpec, start: datetime) -> None:
    """Load a log from ``start`` to the run time and initialize its cursor for incremental syncs."""
    now = context.settings.as_of
    feed_df = intake.read(context, kind.feed)
    store_events(context, kind, filter_time_range(feed_df, kind.key, start, now))
    deferred_run_at = F.when(F.col(kind.key) >= to_epoch_nanos(now), F.col("run_at"))
    resume_at = feed_df.agg(
        F.coalesce(F.min(deferred_run_at), F.max("run_at"))
    ).first()[0]
    if resume_at is not None:
        context.warehouse.cursor(kind.name).save(ReadPosition(resume_at))


def backfill_incidents(context: JobContext, start_day: str, end_day: str) -> DataFrame:
    """Backfill incidents between two ``YYYY-MM-DD`` dates and return totals per 30-day slice.

    All slices are loaded in one job. The totals are computed from the stored log.
    """
    start = parse_day(start_day)
    end = parse_day(end_day)
    if start >= end:
        raise ValueError(
            f"the range must end after it starts, got {start_day} to {end_day}"
        )
    sync_log(context, INCIDENTS, start, end)
    stored_df = context.warehouse.event_log(INCIDENTS).read_from(to_epoch_nanos(start))
    return integrity.compute_slice_totals(
        filter_time_range(stored_df, INCIDENTS.key, start, end), start, end
    )


def rebuild_cursors(context: JobContext) -> None:
    """Rebuild every feed's read position from the stored tables to recover from lost state."""
    warehouse = context.warehouse
    as_of = context.settings.as_of
    log_positions = [
        integrity.get_log_position(kind, warehouse.events(kind), as_of)
        for kind in EVENT_LOG_SPECS
    ]
    endpoint_position = integrity.get_endpoint_position(warehouse.endpoints.read())
    warehouse.feed_positions.overwrite(union_all([*log_positions, endpoint_position]))
    run_concurrently(
        context.spark,
        *(partial(_restore_cursor, context, kind) for kind in EVENT_LOG_SPECS),
    )


def _restore_cursor(context: JobContext, kind: EventLogSpec) -> None:
    """Set the cursor to the latest stored event time or poll time, whichever is earlier."""
    position_df = context.warehouse.feed_positions.read().filter(
        F.col("feed") == kind.name
    )
    latest_event_at = position_df.select(
        from_epoch_nanos(F.col("resume_after"))
    ).first()[0]
    latest_poll_at = (
        context.warehouse.event_log(kind).read().agg(F.max("run_at")).first()[0]
    )
    resume_at = min(latest_event_at, latest_poll_at or latest_event_at)
    context.warehouse.cursor(kind.name).save(ReadPosition(resume_at))
