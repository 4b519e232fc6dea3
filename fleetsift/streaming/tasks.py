"""Live tables built from the stream of remediation task versions."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.functions.times import MS_PER_HOUR, elapsed_time, trunc_nanos_to_month
from fleetsift.normalize.events import INCIDENTS, TASKS
from fleetsift.normalize.tasks import SUCCEEDED
from fleetsift.operators.intervals import with_min_in_window
from fleetsift.operators.joins import lookup
from fleetsift.reports.incidents import mitigations
from fleetsift.reports.tasks import has_status
from fleetsift.schema import select_fields
from fleetsift.streaming.job import LiveTableJob, ChangeSet, AffectedKeys
from fleetsift.streaming.ledger import EventLedger

CONFIRMATION_WINDOW_MS = 72 * MS_PER_HOUR

_TASK_STATE_COLUMNS = (
    *("updated_nano", "task_id", "endpoint_id", "automation_id"),
    *("task_type", "action_status", "message", "updated_at"),
)
_CONFIRMATION_JOIN_KEYS = ("endpoint_id", "product")


class TaskProgress(LiveTableJob):
    """Tracks each task's latest version and version count, partitioned by creation month."""

    name = "task_progress"
    feeds = (TASKS.feed,)
    row_key = ("created_nano",)
    schema = {
        **select_fields(TASKS.schema, "created_nano", *_TASK_STATE_COLUMNS),
        "versions": "bigint",
    }

    @cached_property
    def seen(self) -> EventLedger:
        return self.ledger(TASKS, "created_nano", *_TASK_STATE_COLUMNS)

    def source(self) -> DataFrame:
        return self.deliveries(TASKS, self.seen)

    def record(self, batch: DataFrame) -> DataFrame:
        task_keys = self.seen.add(batch).select("created_nano").distinct()
        return task_keys.withColumns(
            dict.fromkeys(["first", "last"], F.col("created_nano"))
        )

    def rebuild(self) -> DataFrame:
        return _aggregate_task_progress(self.seen.read())

    def revise(self, affected: AffectedKeys) -> ChangeSet:
        versions = self.seen.between(affected.first, affected.last)
        return ChangeSet(
            _aggregate_task_progress(
                lookup(versions, affected.keys, self.row_key, "semi")
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


def _aggregate_task_progress(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("created_nano")
        .agg(
            F.max(F.struct(*_TASK_STATE_COLUMNS)).alias("newest"),
            F.count("*").alias("versions"),
        )
        .select("created_nano", "newest.*", "versions")
        .withColumn("month", trunc_nanos_to_month(F.col("created_nano")))
    )


def filter_patch_successes(versions: DataFrame) -> DataFrame:
    """Return the successful task versions that have a non-empty patch name and product."""
    is_patch = (F.col("patch_name") != "") & (F.col("product") != "")
    return versions.filter(has_status(SUCCEEDED) & is_patch)


def match_patch_confirmations(successes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Match each success to its endpoint and product's first mitigation in the next 72 hours."""
    mitigation_events = mitigations(incidents).select(
        *_CONFIRMATION_JOIN_KEYS,
        F.col("created_ms").alias("updated_ms"),
        F.struct("created_nano", "created_ms", "cve").alias("fix"),
    )
    return with_min_in_window(
        successes,
        mitigation_events,
        _CONFIRMATION_JOIN_KEYS,
        "updated_ms",
        CONFIRMATION_WINDOW_MS,
        "fix",
    ).select(
        *("updated_nano", *_CONFIRMATION_JOIN_KEYS, "patch_name"),
        F.col("fix.created_nano").alias("confirmed_nano"),
        "fix.cve",
        elapsed_time(F.col("updated_ms"), F.col("fix.created_ms"), MS_PER_HOUR).alias(
            "delay_hours"
        ),
        trunc_nanos_to_month(F.col("updated_nano")).alias("month"),
    )


class PatchConfirmations(LiveTableJob):
    """Tracks whether a mitigation follows each successful patch task. Either may arrive first."""

    name = "patch_confirmations"
    feeds = (TASKS.feed, INCIDENTS.feed)
    row_key = ("updated_nano",)
    schema = {
        **select_fields(
            TASKS.schema, "updated_nano", *_CONFIRMATION_JOIN_KEYS, "patch_name"
        ),
        "confirmed_nano": "bigint",
        "cve": "string",
        "delay_hours": "double",
    }

    @cached_property
    def seen_tasks(self) -> EventLedger:
        return self.ledger(
            TASKS, "updated_ms", *_CONFIRMATION_JOIN_KEYS, "patch_name", "action_status"
        )

    @cached_property
    def seen_incidents(self) -> EventLedger:
        return self.ledger(
            INCIDENTS, "created_ms", *_CONFIRMATION_JOIN_KEYS, "cve", "event_type"
        )

    def source(self) -> DataFrame:
        incidents = self.deliveries(INCIDENTS, self.seen_incidents)
        tasks = self.deliveries(TASKS, self.seen_tasks)
        return tasks.unionByName(incidents, allowMissingColumns=True)

    def record(self, batch: DataFrame) -> DataFrame:
        """Append a batch to both ledgers and return the time range to recompute per join key.

        Each range covers new successes and any success that a new mitigation could confirm.
        """
        versions, incidents = run_concurrently(
            self.context.spark,
            lambda: self.seen_tasks.add(batch.filter(F.isnotnull(TASKS.key))),
            lambda: self.seen_incidents.add(batch.filter(F.isnull(TASKS.key))),
        )
        mitigated_ms = F.col("created_ms")
        return (
            mitigations(incidents)
            .select(
                *_CONFIRMATION_JOIN_KEYS,
                (mitigated_ms - CONFIRMATION_WINDOW_MS).alias("first"),
                mitigated_ms.alias("last"),
            )
            .union(
                filter_patch_successes(versions).select(
                    *_CONFIRMATION_JOIN_KEYS, "updated_ms", "updated_ms"
                )
            )
            .groupBy(*_CONFIRMATION_JOIN_KEYS)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )

    def rebuild(self) -> DataFrame:
        return match_patch_confirmations(
            filter_patch_successes(self.seen_tasks.read()), self.seen_incidents.read()
        )

    def revise(self, affected: AffectedKeys) -> ChangeSet:
        def read_affected_events(ledger: EventLedger, lookahead_ms: int) -> DataFrame:
            events = ledger.between(affected.first, affected.last + lookahead_ms)
            is_in_range = F.col(ledger.time).between(
                F.col("first"), F.col("last") + lookahead_ms
            )
            return lookup(events, affected.keys, _CONFIRMATION_JOIN_KEYS).filter(
                is_in_range
            )

        successes = filter_patch_successes(read_affected_events(self.seen_tasks, 0))
        return ChangeSet(
            match_patch_confirmations(
                successes,
                read_affected_events(self.seen_incidents, CONFIRMATION_WINDOW_MS),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("month")
