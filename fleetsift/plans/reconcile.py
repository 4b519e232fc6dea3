"""Startup job that stages both feeds, reconciles them and loads the data mart."""

from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.functions.times import time_literal
from fleetsift.normalize import staging
from fleetsift.normalize.events import INCIDENTS
from fleetsift.normalize.staging import Staging
from fleetsift.plans import intake, views
from fleetsift.plans.replay import (
    LatestPollFeeds,
    PollRanges,
    is_partitioned_by_poll,
    get_poll_ranges,
)
from fleetsift.reports import reconciliation
from fleetsift.storage.folders import materialize

# Number of missing history dates to backfill per Spark job.
DATES_PER_JOB = 8


def _overwrite_staging_table(
    context: JobContext, name: str, rows: DataFrame, only_with: DataFrame
) -> None:
    """Overwrite a staging table, unless it exists and ``only_with`` is empty (e.g. a failed fetch)."""
    table = context.warehouse.staged(name)
    if not (table.exists() and only_with.isEmpty()):
        table.overwrite(rows)


def stage_scanner_feed(context: JobContext) -> None:
    """Stage the latest scanner poll. Existing staging tables are unchanged if it has no assets."""
    raw_assets = intake.read_complete_snapshot(context, "scanner_assets")
    assets, findings = staging.stage_scanner(
        raw_assets, intake.read(context, "scanner_findings")
    )
    run_concurrently(
        context.spark,
        partial(
            _overwrite_staging_table,
            context,
            "scanner_assets",
            assets,
            only_with=assets,
        ),
        partial(
            _overwrite_staging_table,
            context,
            "scanner_findings",
            findings,
            only_with=assets,
        ),
    )


def stage_agent_feed(context: JobContext) -> None:
    """Stage the latest endpoint snapshot and all incidents. An empty feed leaves its table unchanged."""
    raw_endpoints = intake.read_complete_snapshot(context, "agent_endpoints")
    raw_events = intake.read(context, INCIDENTS.feed)
    endpoints = staging.stage_agent_endpoints(raw_endpoints)
    incidents = staging.stage_agent_incidents(raw_events)
    run_concurrently(
        context.spark,
        partial(
            _overwrite_staging_table,
            context,
            "agent_endpoints",
            endpoints,
            only_with=raw_endpoints,
        ),
        partial(
            _overwrite_staging_table,
            context,
            "agent_incidents",
            incidents,
            only_with=INCIDENTS.valid(raw_events),
        ),
    )


def staged(context: JobContext) -> Staging:
    return Staging(*(context.warehouse.staged(name).read() for name in Staging._fields))


def load_findings(context: JobContext, counted: DataFrame) -> None:
    """Overwrite the fact table with one row per finding, using the run time as the detection date."""
    findings = reconciliation.findings(counted)
    now = time_literal(context.settings.as_of)
    context.warehouse.findings.overwrite(findings.withColumn("detection_date", now))


def load_asset_dimension(context: JobContext, counted: DataFrame) -> None:
    """Overwrite the asset dimension table."""
    dimension = reconciliation.asset_dimension(counted, context.settings)
    context.warehouse.asset_dimension.overwrite(dimension)


def load_history_date(context: JobContext, counted: DataFrame) -> None:
    """Overwrite the mitigation history partition for the run date."""
    today = context.settings.as_of.date()
    snapshot = reconciliation.build_mitigation_snapshot(
        counted, today, context.settings
    )
    context.warehouse.mitigation_history.replace_dates(snapshot, [today])


def reconcile_findings(
    context: JobContext, *also: Callable[[JobContext, DataFrame], None]
) -> None:
    """Stage and reconcile both feeds, then load the fact table and run any loaders in ``also``."""
    spark = context.spark
    counts_table = context.warehouse.finding_counts
    run_concurrently(
        spark, partial(stage_scanner_feed, context), partial(stage_agent_feed, context)
    )
    counts_table.overwrite(
        reconciliation.build_finding_counts(staged(context), context.settings)
    )
    run_concurrently(
        spark,
        *(
            partial(loader, context, counts_table.read())
            for loader in (load_findings, *also)
        )
    )


def reconcile_feeds(context: JobContext) -> None:
    """Stage and reconcile, load the fact, dimension and history tables, and publish dashboard views."""
    reconcile_findings(context, load_asset_dimension, load_history_date)
    views.publish_temp_views(context, views.DASHBOARD_VIEWS)


def backfill_history(context: JobContext) -> None:
    """Backfill a mitigation snapshot for each scanner date, as of that date's last poll.

    Stored dates are skipped, except the latest, which may have been polled again since it was
    written. The incident feed is by far the largest, so it is read once for all dates. For the
    other feeds, each date reads only its own poll.
    """
    history = context.warehouse.mitigation_history
    finalized_dates = history.dates()[:-1]
    scanner_ranges = get_poll_ranges(context.feeds.read("scanner_assets"))
    pending_polls = sorted(
        poll
        for day, poll in _get_last_poll_per_day(scanner_ranges).items()
        if day not in finalized_dates
    )
    if pending_polls:
        ranges_by_feed = {"scanner_assets": scanner_ranges}
        for feed in ("scanner_findings", "agent_endpoints"):
            if len(pending_polls) > 1 and not is_partitioned_by_poll(
                context.feeds, feed
            ):
                ranges_by_feed[feed] = get_poll_ranges(context.feeds.read(feed))
        incident_counts = staging.count_incidents_by_cutoff(
            intake.read(context, INCIDENTS.feed), pending_polls
        )
        incident_counts = materialize(incident_counts, "incident-counts")
        for batch in batched(enumerate(pending_polls), DATES_PER_JOB):
            snapshots = _build_mitigation_snapshots(
                context, incident_counts, dict(batch), ranges_by_feed
            )
            history.replace_dates(snapshots, [poll.date() for _, poll in batch])
    views.publish_temp_views(context, views.DASHBOARD_VIEWS)


def _get_last_poll_per_day(polls: Iterable[datetime]) -> dict[date, datetime]:
    return {poll.date(): poll for poll in sorted(polls)}


def _build_mitigation_snapshots(
    context: JobContext,
    incident_counts: DataFrame,
    polls: dict[int, datetime],
    ranges_by_feed: dict[str, PollRanges],
) -> DataFrame:
    incidents = incident_counts.filter(
        (F.col("since") <= max(polls)) & (F.col("until") > min(polls))
    )
    historical_feeds = (
        LatestPollFeeds(context.at(run_at).feeds, ranges_by_feed)
        for run_at in polls.values()
    )
    staging_tasks = (
        partial(Staging.from_feeds, feeds, incidents) for feeds in historical_feeds
    )
    staging_by_cutoff = dict(
        zip(polls, run_concurrently(context.spark, *staging_tasks))
    )
    finding_counts = reconciliation.build_finding_counts_by_cutoff(
        staging_by_cutoff, context.settings
    )
    date_by_cutoff = F.map_from_arrays(
        F.lit(list(polls)), F.lit([poll.date() for poll in polls.values()])
    )
    return reconciliation.build_mitigation_snapshot(
        finding_counts, date_by_cutoff[F.col("cutoff")], context.settings
    )
