"""Base classes for the streaming jobs.

Duplicate and late events can arrive weeks after their event time, and each event must be counted
exactly once. A watermark would drop them, and a state store without one would grow unbounded. Each
job therefore keeps its state in the warehouse, as a narrow, month-partitioned ledger of the events
it has seen. A micro-batch appends its new events to the ledger and recomputes only the affected
keys. Both steps are idempotent, so Spark's at-least-once batches produce exactly-once results.
"""

from abc import ABC, abstractmethod
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetsift.context import JobContext
from fleetsift.normalize.events import EventLogSpec
from fleetsift.operators.joins import lookup
from fleetsift.plans.intake import quarantine_broken_responses
from fleetsift.schema import Schema, select_fields
from fleetsift.storage import folders
from fleetsift.storage.tables import DatePartitionedTable
from fleetsift.streaming.ledger import EventLedger


class StreamJob(ABC):
    """A restartable stream from landed feed files to a warehouse table.

    Each micro-batch is limited to ``files_per_batch`` files, or by default to a maximum byte size.
    """

    name: str
    feeds: tuple[str, ...]

    def __init__(self, context: JobContext, files_per_batch: int | None = None):
        self.context = context
        self.warehouse = context.warehouse
        self.files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``process``."""

    @abstractmethod
    def process(self, batch: DataFrame) -> None:
        """Apply a micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @property
    def state_folder(self) -> str:
        return f"state/streams/{self.name}"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint, with a trigger interval such as ``4 hours``.

        Without an interval, the query stops after processing all available files.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = f"{self.warehouse.root}/{self.state_folder}/checkpoint"
        writer = self.source().writeStream.option("checkpointLocation", checkpoint)
        return writer.trigger(**trigger).foreachBatch(self._process_cached).start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the job's output."""
        self.start().awaitTermination()
        return self.read()

    def _process_cached(self, batch: DataFrame, _batch_id: int) -> None:
        for feed in self.feeds:
            quarantine_broken_responses(self.context, feed)
        batch.persist()
        try:
            self.process(batch)
        finally:
            batch.unpersist()


class AffectedKeys(NamedTuple):
    """Keys to recompute, each with its ``first`` and ``last`` time, plus the overall time range."""

    keys: DataFrame
    first: int
    last: int


class ChangeSet(NamedTuple):
    """Rows to upsert into a live table, and any additional stored rows to delete."""

    rows: DataFrame
    outdated: DataFrame | None = None


class LiveTableJob(StreamJob):
    """Maintains one table incrementally, rewriting only the month partitions that changed."""

    schema: Schema
    row_key: tuple[str, ...]

    @abstractmethod
    def record(self, batch: DataFrame) -> DataFrame:
        """Append a batch to the ledgers and return the ``AffectedKeys.keys`` of its new events."""

    @abstractmethod
    def rebuild(self) -> DataFrame:
        """Recompute all rows of the table from the full ledgers."""

    @abstractmethod
    def revise(self, affected: AffectedKeys) -> ChangeSet:
        """Compute the table changes for the affected keys."""

    @cached_property
    def table(self) -> DatePartitionedTable:
        return self.warehouse.dated(
            f"live/{self.name}", {**self.schema, "month": "date"}, "month"
        )

    def ledger(self, kind: EventLogSpec, time_col: str, *columns: str) -> EventLedger:
        """Return this job's ledger for one kind of event, with only the required columns."""
        schema = {
            **select_fields(kind.schema, kind.key, *columns),
            time_col: "bigint",
            "seq": "bigint",
        }
        log = self.warehouse.log(f"{self.state_folder}/{kind.name}", schema, kind.key)
        return EventLedger(log, time_col)

    def deliveries(self, kind: EventLogSpec, ledger: EventLedger) -> DataFrame:
        """Stream the valid events of one kind, pruned to the ledger's columns at the scan."""
        feed = self.context.feeds.stream(kind.feed, self.files_per_batch)
        events = kind.deliveries(feed, self.context.settings)
        return events.select(
            *(name for name in ledger.log.schema if name in events.columns)
        )

    def process(self, batch: DataFrame) -> None:
        keys = self.record(batch)
        if not folders.read_text(self.context.spark, self._intact_file):
            self._replace(self.rebuild(), self.table.dates())
            return
        with folders.working_tables(self.context.spark, "revision") as materialize:
            keys = materialize(keys)
            affected = AffectedKeys(
                keys, *keys.agg(F.min("first"), F.max("last")).first()
            )
            if affected.first is None:
                return
            upserts, deletes = self.revise(affected)
            upserts = materialize(upserts.select(*self.table.schema))
            changed_keys = upserts.select(*self.row_key, "month")
            if deletes is not None:
                changed_keys = materialize(
                    changed_keys.union(deletes.select(*changed_keys.columns))
                )
            months = changed_keys.agg(F.collect_set("month")).first()[0]
            if months:
                unchanged_rows = lookup(
                    self.table.read(months), changed_keys, self.row_key, "anti"
                )
                self._replace(unchanged_rows.unionByName(upserts), months)

    @property
    def _intact_file(self) -> str:
        return f"{self.warehouse.root}/{self.state_folder}/intact"

    def _replace(self, df: DataFrame, months: list) -> None:
        """Overwrite the given month partitions.

        This isn't atomic, so an interrupted write leaves the marker file empty to force a rebuild.
        """
        folders.write_text(self.context.spark, self._intact_file, "")
        self.table.replace_dates(df, months)
        folders.write_text(self.context.spark, self._intact_file, "yes")
