"""Streaming ingestion of the four event logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.normalize.events import EVENT_LOG_SPECS, TASKS, EventLogSpec
from fleetsift.operators.merges import union_all
from fleetsift.plans.logs import count_events, store_events
from fleetsift.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Appends one feed's events to the warehouse logs, as an alternative to their batch syncs."""

    @property
    def kinds(self) -> list[EventLogSpec]:
        return [kind for kind in EVENT_LOG_SPECS if kind.feed in self.feeds]

    def source(self) -> DataFrame:
        return self.context.feeds.stream(*self.feeds, self.files_per_batch)

    def process(self, batch: DataFrame) -> None:
        # Counting also materializes the cached batch, so concurrent loads don't rescan the files.
        monthly_counts = count_events(self.context, self.kinds, batch)
        load_tasks = (
            partial(store_events, self.context, kind, batch, monthly_counts)
            for kind in self.kinds
        )
        run_concurrently(self.context.spark, *load_tasks)

    def read(self) -> DataFrame:
        """Return an index of the feed's logs: each event's key, endpoint, type and timestamp."""
        return union_all(map(self._index, self.kinds))

    def _index(self, kind: EventLogSpec) -> DataFrame:
        is_task = kind is TASKS
        return self.warehouse.events(kind).select(
            F.lit(kind.name).alias("log_name"),
            F.col(kind.key).alias("event_key"),
            "endpoint_id",
            F.col("action_status" if is_task else "event_type").alias("detail"),
            F.col("updated_at" if is_task else "created_at").alias("event_at"),
        )


class IncidentIngest(FeedIngest):
    """Ingests incidents, inventory changes and impersonation attempts into their logs."""

    name = "incident_ingest"
    feeds = ("incident_events",)


class TaskIngest(FeedIngest):
    """Ingests task versions into the task log."""

    name = "task_ingest"
    feeds = ("task_events",)


def ingest_events(context: JobContext, files_per_batch: int | None = None) -> DataFrame:
    """Ingest all available files from both event feeds and return the index of all four logs."""
    jobs = [
        job_class(context, files_per_batch)
        for job_class in (IncidentIngest, TaskIngest)
    ]
    return union_all(run_concurrently(context.spark, *(job.catch_up for job in jobs)))
