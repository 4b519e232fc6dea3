"""Live tables built from the stream of detections, mitigations and impersonation attempts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetsift.functions.hosts import business_group, short_hostname
from fleetsift.functions.severity import CRITICAL
from fleetsift.functions.text import fill_null
from fleetsift.functions.times import (
    MS_PER_HOUR,
    MS_PER_MINUTE,
    NANOS_PER_MS,
    first_of_month,
    floor_div,
    from_epoch_ms,
    trunc_nanos_to_month,
)
from fleetsift.normalize.events import (
    DETECTED,
    IMPERSONATION,
    INCIDENTS,
    MISSING_PLACEHOLDER,
)
from fleetsift.operators.intervals import with_session_start
from fleetsift.operators.joins import lookup
from fleetsift.reports.incidents import detections, mitigations
from fleetsift.schema import select_fields
from fleetsift.storage.tables import SnapshotTable
from fleetsift.streaming.job import LiveTableJob, ChangeSet, AffectedKeys
from fleetsift.streaming.ledger import EventLedger

WINDOW_MS = 4 * MS_PER_HOUR
BURST_GAP_MS = 30 * MS_PER_MINUTE

_MAX_EPOCH_NANOS = 2**63 - 1
_MAX_EPOCH_MS = _MAX_EPOCH_NANOS // NANOS_PER_MS


def _month_from_epoch_ms(epoch_ms: Column) -> Column:
    """Truncate epoch milliseconds to a month, clamping values to the years 1970 to 2262."""
    clamped_ms = F.greatest(F.least(epoch_ms, F.lit(_MAX_EPOCH_MS)), F.lit(0))
    return trunc_nanos_to_month(clamped_ms * NANOS_PER_MS)


def _time_range_aggs(time_col: str) -> list[Column]:
    return [F.min(time_col).alias("first"), F.max(time_col).alias("last")]


class OpenFindings(LiveTableJob):
    """Tracks open CVEs per endpoint: those whose latest event, by event time, is a detection."""

    name = "open_findings"
    feeds = (INCIDENTS.feed,)
    row_key = ("endpoint_id", "cve")
    schema = {
        **select_fields(INCIDENTS.schema, *row_key, "severity"),
        "open_since": "timestamp_ntz",
        "last_detected_at": "timestamp_ntz",
        "detections": "bigint",
        "first_nano": "bigint",
        "last_nano": "bigint",
    }

    @cached_property
    def seen(self) -> EventLedger:
        columns = (*self.row_key, "event_type", "severity", "created_at")
        return self.ledger(INCIDENTS, "created_nano", *columns)

    def source(self) -> DataFrame:
        return self.deliveries(INCIDENTS, self.seen)

    def record(self, batch: DataFrame) -> DataFrame:
        events = self.seen.add(batch).filter(F.col("cve") != MISSING_PLACEHOLDER)
        return events.groupBy(*self.row_key).agg(*_time_range_aggs("created_nano"))

    def rebuild(self) -> DataFrame:
        return self._findings(
            self.seen.read().filter(F.col("cve") != MISSING_PLACEHOLDER),
            self.table.read([]),
        )

    def revise(self, affected: AffectedKeys) -> ChangeSet:
        """Update the affected findings incrementally.

        A stored finding is reused as a partial aggregate if it precedes all new events for its
        key. Otherwise it is recomputed from the ledger.
        """
        key_cols = list(self.row_key)
        stored = self.table.read().join(affected.keys, key_cols)
        precedes_new_events = F.col("last_nano") < F.col("first")
        lower_bounds = (
            affected.keys.select(*key_cols, "first")
            .union(stored.filter(~precedes_new_events).select(*key_cols, "first_nano"))
            .groupBy(*key_cols)
            .agg(F.min("first").alias("since"))
        )
        events = lookup(
            self.seen.between(lower_bounds.agg(F.min("since")).first()[0]),
            lower_bounds,
            key_cols,
        )
        events = events.filter(F.col("created_nano") >= F.col("since"))
        return ChangeSet(
            self._findings(events, stored.filter(precedes_new_events)), stored
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("first_nano", "last_nano", "month")

    def _findings(self, events: DataFrame, prior_findings: DataFrame) -> DataFrame:
        key_cols = self.row_key
        created_nano = F.col("created_nano")
        detection_rows = detections(events).select(
            *key_cols,
            "severity",
            "created_at",
            "created_at",
            F.lit(1),
            created_nano,
            created_nano,
        )
        latest_mitigations = (
            mitigations(events)
            .groupBy(*key_cols)
            .agg(F.max(created_nano).alias("fixed_nano"))
        )
        return (
            lookup(
                prior_findings.select(*self.schema).union(detection_rows),
                latest_mitigations,
                key_cols,
                "left",
            )
            .filter(F.isnull("fixed_nano") | (F.col("last_nano") > F.col("fixed_nano")))
            .groupBy(*key_cols)
            .agg(
                F.max_by("severity", "last_nano").alias("severity"),
                F.min_by("open_since", "first_nano").alias("open_since"),
                F.max_by("last_detected_at", "last_nano").alias("last_detected_at"),
                F.sum("detections").alias("detections"),
                F.min("first_nano").alias("first_nano"),
                F.max("last_nano").alias("last_nano"),
            )
            .withColumn("month", trunc_nanos_to_month(F.col("first_nano")))
        )


class IncidentWindows(LiveTableJob):
    """Counts detections and mitigations per business group and four-hour tumbling window.

    An event's group is derived from its endpoint's name in the stored inventory. When the group
    changes, the endpoint's windows are recomputed in the next batch or on the next stream start.
    """

    name = "incident_windows"
    feeds = (INCIDENTS.feed,)
    row_key = ("window_ms",)
    schema = {
        "window_ms": "bigint",
        "window_start": "timestamp_ntz",
        "group_name": "string",
        "detections": "bigint",
        "mitigations": "bigint",
        "critical_detections": "bigint",
    }

    # Per-batch state: the current endpoint-to-group mapping, and any endpoints whose group changed.
    _groups: DataFrame
    _moved: DataFrame | None

    @cached_property
    def seen(self) -> EventLedger:
        columns = ("created_ms", "endpoint_id", "event_type", "severity")
        return self.ledger(INCIDENTS, "window_ms", *columns)

    @cached_property
    def counted_groups(self) -> SnapshotTable:
        """The endpoint-to-group mapping used for the stored counts, excluding the default group."""
        schema = {"endpoint_id": "bigint", "group_name": "string"}
        return self.warehouse.snapshot(f"{self.state_folder}/groups", schema)

    def source(self) -> DataFrame:
        # Epoch values that aren't valid timestamps share one sentinel window that sorts last.
        created_ms = F.col("created_ms")
        start_ms = floor_div(created_ms, WINDOW_MS) * WINDOW_MS
        window_ms = F.when(
            from_epoch_ms(created_ms).isNull(), _MAX_EPOCH_NANOS
        ).otherwise(start_ms)
        return self.deliveries(INCIDENTS, self.seen).withColumn("window_ms", window_ms)

    def start(self, every: str | None = None) -> StreamingQuery:
        if self.table.exists():
            self.process(self.seen.log.read([]))
        return super().start(every)

    def process(self, batch: DataFrame) -> None:
        settings = self.context.settings
        previous_groups = self.counted_groups.read()
        group = business_group(short_hostname(F.col("endpoint_name")), settings)
        non_default_endpoints = self.warehouse.endpoints.read().filter(
            group != settings.default_group
        )
        self._groups = non_default_endpoints.select(
            "endpoint_id", group.alias("group_name")
        )
        changes = (
            self._groups.union(previous_groups)
            .groupBy(*previous_groups.columns)
            .count()
            .filter("count = 1")
        )
        self._moved = None if changes.isEmpty() else changes
        super().process(batch)
        if self._moved is not None:
            self.counted_groups.overwrite(self._groups)

    def record(self, batch: DataFrame) -> DataFrame:
        events = self.seen.add(batch)
        if self._moved is not None:
            reassigned_events = lookup(
                self.seen.read(), self._moved, ["endpoint_id"], "semi"
            )
            events = events.unionByName(reassigned_events)
        return events.groupBy("window_ms").agg(*_time_range_aggs("window_ms"))

    def rebuild(self) -> DataFrame:
        return self._counts(self.seen.read())

    def revise(self, affected: AffectedKeys) -> ChangeSet:
        events = self.seen.between(affected.first, affected.last)
        return ChangeSet(
            self._counts(lookup(events, affected.keys, ["window_ms"], "semi"))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("window_ms", "month")

    def _counts(self, events: DataFrame) -> DataFrame:
        window_ms = F.col("window_ms")
        is_detection = F.col("event_type") == DETECTED
        is_critical = F.col("severity") == CRITICAL
        group = fill_null("group_name", self.context.settings.default_group)
        return (
            lookup(events, self._groups, ["endpoint_id"], "left")
            .groupBy(window_ms, group.alias("group_name"))
            .agg(
                F.count_if(is_detection).alias("detections"),
                F.count_if(~is_detection).alias("mitigations"),
                F.count_if(is_detection & is_critical).alias("critical_detections"),
            )
            .withColumn("window_start", from_epoch_ms(window_ms))
            .withColumn("month", _month_from_epoch_ms(window_ms))
        )


def sessionize_attempts(attempts: DataFrame) -> DataFrame:
    """Aggregate each endpoint's attempts into sessions, splitting on gaps over 30 minutes."""
    sessions = with_session_start(
        attempts, "endpoint_id", "created_ms", BURST_GAP_MS, "started_ms"
    )
    totals = sessions.groupBy("endpoint_id", "started_ms").agg(
        F.max("created_ms").alias("ended_ms"),
        F.count("*").alias("attempts"),
        F.count_distinct(F.lower("source_process")).alias("processes"),
    )
    timestamp_cols = {
        f"{prefix}_at": from_epoch_ms(F.col(f"{prefix}_ms"))
        for prefix in ("started", "ended")
    }
    return totals.withColumns(
        timestamp_cols | {"month": _month_from_epoch_ms(F.col("ended_ms"))}
    )


class ImpersonationBursts(LiveTableJob):
    """Maintains one alert per burst of impersonation attempts.

    A late-arriving attempt can extend or merge bursts.
    """

    name = "impersonation_bursts"
    feeds = (IMPERSONATION.feed,)
    row_key = ("endpoint_id", "started_ms")
    schema = {
        **dict.fromkeys(["endpoint_id", "started_ms", "ended_ms"], "bigint"),
        **dict.fromkeys(["started_at", "ended_at"], "timestamp_ntz"),
        **dict.fromkeys(["attempts", "processes"], "bigint"),
    }

    @cached_property
    def seen(self) -> EventLedger:
        return self.ledger(IMPERSONATION, "created_ms", "endpoint_id", "source_process")

    def source(self) -> DataFrame:
        return self.deliveries(IMPERSONATION, self.seen)

    def record(self, batch: DataFrame) -> DataFrame:
        return (
            self.seen.add(batch)
            .groupBy("endpoint_id")
            .agg(*_time_range_aggs("created_ms"))
        )

    def rebuild(self) -> DataFrame:
        return sessionize_attempts(self.seen.read())

    def revise(self, affected: AffectedKeys) -> ChangeSet:
        """Re-sessionize each endpoint from the earliest burst that a new attempt could affect."""
        lookback_nanos = (
            min(max(affected.first - BURST_GAP_MS, 0), _MAX_EPOCH_MS) * NANOS_PER_MS
        )
        months = [
            month
            for month in self.table.dates()
            if month >= first_of_month(lookback_nanos)
        ]
        stored = lookup(self.table.read(months), affected.keys, ["endpoint_id"])
        stale_bursts = stored.filter(F.col("ended_ms") >= F.col("first") - BURST_GAP_MS)
        lower_bounds = (
            affected.keys.select("endpoint_id", "first")
            .union(stale_bursts.select("endpoint_id", "started_ms"))
            .groupBy("endpoint_id")
            .agg(F.min("first").alias("since"))
        )
        attempts = self.seen.between(lower_bounds.agg(F.min("since")).first()[0])
        attempts = lookup(attempts, lower_bounds, ["endpoint_id"])
        return ChangeSet(
            sessionize_attempts(attempts.filter(F.col("created_ms") >= F.col("since"))),
            stale_bursts,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("started_ms", "ended_ms", "month")
