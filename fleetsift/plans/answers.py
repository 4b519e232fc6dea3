"""Jobs that sync the per-endpoint tables of open vulnerabilities and pending patches."""

from functools import partial

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.normalize.answers import (
    RESPONSE_KEY,
    PagedFeedSpec,
    get_response_pages,
    get_responses,
)
from fleetsift.operators.joins import split_by_candidate_keys
from fleetsift.operators.merges import replace_groups
from fleetsift.plans.logs import quarantine_new_polls
from fleetsift.reports import drift
from fleetsift.sources.feeds import (
    get_latest_poll,
    filter_polled_since,
    get_polls_after,
)
from fleetsift.storage.folders import materialize


def sync_changed(context: JobContext, kind: PagedFeedSpec) -> None:
    """Apply the polls since the last sync, reloading the endpoints whose record count has changed.

    An endpoint that has no response or isn't on the poll's host list keeps its rows, so a failed
    fetch deletes nothing. The rows and the feed position are committed atomically.
    """
    table = context.warehouse.answered(kind)

    def apply_polls() -> None:
        polls = get_polls_after(context.feeds.read(kind.feed), table.position())
        if polls is None:
            return
        pages = polls.rows
        host_lists = filter_polled_since(
            context.feeds.read("agent_endpoints"), polls.since
        )
        existing_rows = table.read()
        listed_responses = drift.filter_listed_endpoints(
            kind.sized_answers(pages), host_lists
        )
        reloads = materialize(
            drift.reloads(
                listed_responses, drift.count_rows_per_endpoint(existing_rows)
            ),
            "reloads",
        )
        if table.exists() and reloads.isEmpty():
            table.advance(polls.end)
            return
        candidate_pages, _ = split_by_candidate_keys(pages, reloads, RESPONSE_KEY)
        new_rows = kind.flatten(
            get_response_pages(candidate_pages, reloads.select(*RESPONSE_KEY)),
            context.settings,
        )
        merged = replace_groups(
            existing_rows,
            reloads.select("endpoint_hash"),
            new_rows.select(*kind.schema),
        )
        table.overwrite(merged, polls.end)

    quarantine_rejects = partial(quarantine_new_polls, context, kind.feed, kind.rejects)
    run_concurrently(context.spark, apply_polls, quarantine_rejects)


def reload_all(context: JobContext, kind: PagedFeedSpec) -> None:
    """Overwrite the table with the latest poll's responses for the stored endpoints."""
    feed_df = context.feeds.recent(kind.feed)
    poll = get_latest_poll(feed_df)
    pages = poll.rows if poll else feed_df

    def overwrite_table() -> None:
        endpoint_hashes = (
            context.warehouse.endpoints.read().select("endpoint_hash").distinct()
        )
        response_keys = (
            get_responses(pages)
            .select(*RESPONSE_KEY)
            .join(endpoint_hashes, "endpoint_hash", "left_semi")
        )
        new_rows = kind.flatten(
            get_response_pages(pages, response_keys), context.settings
        )
        context.warehouse.answered(kind).overwrite(new_rows, poll.end if poll else None)

    quarantine_rejects = partial(quarantine_new_polls, context, kind.feed, kind.rejects)
    run_concurrently(context.spark, overwrite_table, quarantine_rejects)
