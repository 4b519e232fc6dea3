"""Batch and streaming readers for feeds in the landing zone."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetsift.functions.times import to_epoch_nanos, time_literal
from fleetsift.schema import Schema, to_ddl
from fleetsift.sources.schemas import ALL_FEED_SCHEMAS
from fleetsift.storage.folders import list_child_names, is_file
from fleetsift.storage.positions import ReadPosition

# Streams cache each micro-batch, so limit how much of the backlog each trigger reads per core.
BATCH_BYTES_PER_CORE = 32 << 20


@dataclass(frozen=True)
class Feeds:
    """Reader for feeds stored under ``root``, each a file or directory named ``<feed>.parquet``.

    Partition large feeds by ``run_at`` so that partition pruning can skip old polls.
    ``polled_until`` filters out later polls, allowing a point-in-time replay of a run.
    """

    spark: SparkSession
    root: str
    polled_until: datetime | None = None

    def path(self, feed: str) -> str:
        return f"{self.root}/{feed}.parquet"

    def read(self, feed: str, schema: Schema | None = None) -> DataFrame:
        """Read a feed with its full schema, or only the fields in a narrower ``schema``."""
        reader = self.spark.read.schema(to_ddl(schema or ALL_FEED_SCHEMAS[feed]))
        return self._visible(reader.parquet(self.path(feed)))

    def recent(self, feed: str, schema: Schema | None = None) -> DataFrame:
        """Like ``read``, but prune older partitions for callers that need only the latest poll."""
        return self._from_newest_folder(feed, self.read(feed, schema))

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a feed's files, oldest first. Files must be immutable and land in ``seq`` order."""
        path = self.path(feed)
        if is_file(self.spark, path):
            # The streaming file source accepts a single file only as a glob pattern.
            path = self.path(f"{{{feed}}}")
        return self._visible(
            self._stream_reader(ALL_FEED_SCHEMAS[feed], files_per_batch).parquet(path)
        )

    def _stream_reader(
        self, schema: Schema, files_per_batch: int | None
    ) -> DataStreamReader:
        reader = self.spark.readStream.schema(to_ddl(schema))
        if files_per_batch:
            return reader.option("maxFilesPerTrigger", files_per_batch)
        num_cores = self.spark.sparkContext.defaultParallelism
        return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)

    def _from_newest_folder(self, feed: str, df: DataFrame) -> DataFrame:
        partition_times = filter(
            None, map(self._folder_time, list_child_names(self.spark, self.path(feed)))
        )
        for run_at in sorted(partition_times, reverse=True):
            is_within_cutoff = self.polled_until is None or run_at <= self.polled_until
            if is_within_cutoff and not filter_polled_since(df, run_at).isEmpty():
                return filter_polled_since(df, run_at)
        return df

    def _folder_time(self, dir_name: str) -> datetime | None:
        column, _, value = dir_name.partition("=")
        return datetime.fromisoformat(unquote(value)) if column == "run_at" else None

    def _visible(self, df: DataFrame) -> DataFrame:
        if self.polled_until is None or "run_at" not in df.columns:
            return df
        return df.filter(F.col("run_at") <= time_literal(self.polled_until))


class PollBatch(NamedTuple):
    """A batch of whole polls, from the poll at ``since`` through the read position ``end``."""

    rows: DataFrame
    since: datetime
    end: ReadPosition


def filter_polled_since(feed_df: DataFrame, run_at: datetime) -> DataFrame:
    return feed_df.filter(F.col("run_at") >= time_literal(run_at))


def _build_poll_index(feed_df: DataFrame) -> DataFrame:
    """Return the minimum and maximum ``seq`` of each poll, scanning only two columns."""
    return feed_df.groupBy("run_at").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")
    )


def _build_poll_batch(
    feed_df: DataFrame, since: datetime, first_seq: int, end: ReadPosition
) -> PollBatch:
    # The `seq` filter is logically redundant, but Spark can't push timestamp_ntz predicates down
    # to Parquet. Filtering on `seq` lets it skip the row groups of all earlier polls.
    return PollBatch(
        filter_polled_since(feed_df, since).filter(F.col("seq") >= first_seq),
        since,
        end,
    )


def get_latest_poll(feed_df: DataFrame) -> PollBatch | None:
    """Return the poll with the latest ``run_at``, or None if the feed is empty."""
    poll = _build_poll_index(feed_df).orderBy(F.desc("run_at")).first()
    return (
        _build_poll_batch(
            feed_df, poll.run_at, poll.first, ReadPosition(poll.run_at, poll.last)
        )
        if poll
        else None
    )


def get_latest_poll_rows(feed_df: DataFrame) -> DataFrame:
    """Return the rows of the feed's latest poll."""
    poll = get_latest_poll(feed_df)
    return poll.rows if poll else feed_df.limit(0)


def get_polls_after(
    feed_df: DataFrame, position: ReadPosition | None
) -> PollBatch | None:
    """Return the polls with rows after ``position``, or None if there is no new data.

    The poll at ``position`` is included if it was only partially written when last read.
    """
    unread_polls = _build_poll_index(
        feed_df if position is None else filter_polled_since(feed_df, position.run_at)
    )
    if position is not None and position.seq is not None:
        is_later_poll = F.col("run_at") > time_literal(position.run_at)
        unread_polls = unread_polls.filter(
            is_later_poll | (F.col("last") > position.seq)
        )
    bounds = unread_polls.agg(
        F.min("run_at"), F.min("first"), F.max("run_at"), F.max("last")
    )
    since, first_seq, *end = bounds.first()
    return (
        None
        if since is None
        else _build_poll_batch(feed_df, since, first_seq, ReadPosition(*end))
    )


def filter_time_range(
    events: DataFrame,
    time_col: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Keep events whose ``time_col`` (epoch nanoseconds) is strictly between the given bounds."""
    if start is not None:
        events = events.filter(F.col(time_col) > to_epoch_nanos(start))
    if end is not None:
        events = events.filter(F.col(time_col) < to_epoch_nanos(end))
    return events
