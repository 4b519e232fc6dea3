"""Feed readers that detect and quarantine broken API responses.

Parquet feeds contain rows rather than API responses, so they are read without these checks.
"""

from collections import defaultdict
from datetime import datetime
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.context import JobContext
from fleetsift.functions.times import time_literal
from fleetsift.normalize.rejects import to_rejects
from fleetsift.sources.feeds import get_polls_after
from fleetsift.sources.responses import ResponseFeeds, find_failed_requests, is_broken

# Concurrent reports may read the same feed, but only one at a time may write to its quarantine table.
_QUARANTINE_LOCKS: dict[str, RLock] = defaultdict(RLock)


class IncompletePollError(RuntimeError):
    """Raised when a poll is missing a page, so absent records cannot be treated as deleted."""


def broken_responses_table(feed: str) -> str:
    return f"{feed}_responses"


def read(context: JobContext, feed: str) -> DataFrame:
    """Quarantine the feed's broken responses, then return its rows."""
    quarantine_broken_responses(context, feed)
    return context.feeds.read(feed)


def read_complete_snapshot(context: JobContext, feed: str) -> DataFrame:
    """Return ``Feeds.recent`` for a full table refresh, raising if the latest poll is incomplete."""
    require_complete_poll(context, feed)
    return context.feeds.recent(feed)


def quarantine_broken_responses(context: JobContext, feed: str) -> None:
    """Quarantine the body of every broken response received since the last call."""
    if not isinstance(context.feeds, ResponseFeeds):
        return
    cursor = context.warehouse.cursor(broken_responses_table(feed))
    with _QUARANTINE_LOCKS[feed]:
        if polls := get_polls_after(context.feeds.responses(feed), cursor.load()):
            _quarantine_responses(context, feed, polls.rows)
            cursor.save(polls.end)


def require_complete_poll(
    context: JobContext, feed: str, run_at: datetime | None = None
) -> None:
    """Raise unless every request in a poll (the latest by default) has a valid response.

    The poll's broken responses are quarantined either way. No other poll is read.
    """
    feeds = context.feeds
    if not isinstance(feeds, ResponseFeeds):
        return
    if run_at is None:
        responses = feeds.newest_responses(feed)
    else:
        responses = feeds.responses(feed).filter(
            F.col("run_at") == time_literal(run_at)
        )
    _quarantine_responses(context, feed, responses)
    if failed_request := find_failed_requests(responses, feed).first():
        raise IncompletePollError(
            f"{feed} has no good page at offset {failed_request.offset} in the poll of {failed_request.run_at}; "
            "fetch it again, or wait for the next poll"
        )


def _quarantine_responses(context: JobContext, feed: str, responses: DataFrame) -> None:
    rejects = to_rejects(
        responses.filter(is_broken(feed)), "broken response", F.col("body")
    )
    with _QUARANTINE_LOCKS[feed]:
        context.warehouse.quarantine(broken_responses_table(feed)).append_new(rejects)
