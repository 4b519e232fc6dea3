"""Replay historical polls of a feed without a full scan for each one.

Spark can't skip Parquet row groups on ``run_at``, a timestamp without time zone, but it can on
``seq``. Each poll's ``seq`` range is therefore computed once and used to filter reads of that poll.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.sources.feeds import Feeds
from fleetsift.storage.folders import list_child_names

# Maps each poll time of a feed to the poll's minimum and maximum sequence number.
PollRanges = dict[datetime, tuple[int, int]]


def get_poll_ranges(df: DataFrame) -> PollRanges:
    ranges_df = df.groupBy("run_at").agg(F.min("seq"), F.max("seq"))
    return {
        run_at: (min_seq, max_seq) for run_at, min_seq, max_seq in ranges_df.collect()
    }


def is_partitioned_by_poll(feeds: Feeds, feed: str) -> bool:
    """Return whether a feed is partitioned by poll, so partition pruning already skips other polls."""
    names = list_child_names(feeds.spark, feeds.path(feed))
    return any(name.startswith(("run_at=", "run_ms=")) for name in names)


@dataclass(frozen=True)
class LatestPollFeeds:
    """Feeds as of an earlier run, for readers that need only the latest poll of each feed.

    Every row of that poll is returned, but rows from other polls may also be included. Feeds
    without ranges are not filtered.
    """

    feeds: Feeds
    ranges: dict[str, PollRanges]

    def read(self, feed: str) -> DataFrame:
        return self._narrowed(feed, self.feeds.read(feed))

    def recent(self, feed: str) -> DataFrame:
        return self._narrowed(feed, self.feeds.recent(feed))

    def _narrowed(self, feed: str, df: DataFrame) -> DataFrame:
        poll_ranges = self.ranges.get(feed, {})
        latest_poll_at = max(
            (run_at for run_at in poll_ranges if run_at <= self.feeds.polled_until),
            default=None,
        )
        return (
            df
            if latest_poll_at is None
            else df.filter(F.col("seq").between(*poll_ranges[latest_poll_at]))
        )
