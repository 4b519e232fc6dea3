"""Define the four event logs and flatten the agent's nested events into three of them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions import text
from fleetsift.functions.times import from_epoch_ms
from fleetsift.normalize.rejects import all_not_null, reject_incomplete_rows
from fleetsift.normalize.tasks import TASK_COLUMNS, task_columns
from fleetsift.operators.dedupe import deduplicate_by_arrival
from fleetsift.schema import Schema
from fleetsift.settings import Settings

# The agent's event types.
DETECTED = "DetectedVulnerability"
MITIGATED = "MitigatedVulnerability"
ENDPOINT_CHANGE_TYPES = ("NewEndpoint", "EndpointRemoved")
SOFTWARE_CHANGE_TYPES = ("NewPublisherProduct", "NewPublisherOperatingSystem")
IMPERSONATION_ATTEMPT = "ImpersonationAttempt"

# Placeholder that dashboards expect for a missing CVE, severity or publisher.
MISSING_PLACEHOLDER = "Error"


@dataclass(frozen=True)
class EventLogSpec:
    """Specification of an event log: its source feed, row filters and output schema.

    Attributes:
        key: Name of the nanosecond timestamp column that identifies an event.
        event_types: Event types to include; if empty, all rows are included.
        required: Fields that must be non-null; otherwise the event is quarantined.
        derive: Returns expressions for the ``schema`` columns not copied directly from the feed.
    """

    name: str
    feed: str
    key: str
    event_types: tuple[str, ...]
    required: tuple[str, ...]
    schema: Schema
    derive: Callable[[Settings], dict[str, Column]]

    def deliveries(self, feed: DataFrame, settings: Settings) -> DataFrame:
        """Flatten all valid deliveries, including duplicates, keeping ``seq`` and ``run_at``."""
        derived_columns = {
            "created_at": from_epoch_ms(F.col("created_ms")),
            "updated_at": from_epoch_ms(F.col("updated_ms")),
            **self.derive(settings),
        }
        return (
            self.valid(feed)
            .withColumns(derived_columns)
            .select(*self.schema, "seq", "run_at")
        )

    def events(self, feed: DataFrame, settings: Settings) -> DataFrame:
        """Return the first valid delivery per key, i.e. the log's contents after loading the feed."""
        return deduplicate_by_arrival(self.deliveries(feed, settings), self.key).drop(
            "seq", "run_at"
        )

    def valid(self, feed: DataFrame) -> DataFrame:
        return self.of_type(feed).filter(all_not_null(self.required))

    def rejects(self, feed: DataFrame) -> DataFrame:
        return reject_incomplete_rows(self.of_type(feed), self.required)

    def of_type(self, feed: DataFrame) -> DataFrame:
        return (
            feed.filter(F.col("event_type").isin(*self.event_types))
            if self.event_types
            else feed
        )


def _affected_software_columns() -> dict[str, Column]:
    affected_software = F.coalesce("os", "product")
    publisher_id = affected_software["publisher_id"].cast("string")
    return {
        "publisher": F.coalesce(
            affected_software["publisher_name"],
            publisher_id,
            F.lit(MISSING_PLACEHOLDER),
        ),
        "product": text.null_to_empty(affected_software["name"]),
    }


def _incident_columns(_: Settings) -> dict[str, Column]:
    detected_ms = F.when(F.col("event_type") == MITIGATED, F.col("detected_ms"))
    return {
        "cve": text.fill_null("vulnerability.cve", MISSING_PLACEHOLDER),
        "severity": text.fill_null("vulnerability.severity", MISSING_PLACEHOLDER),
        "threat_level_id": text.fill_null("vulnerability.threat_level_id", 0),
        "exploitability": F.col("vulnerability.exploitability"),
        "base_score": F.col("vulnerability.base_score"),
        "summary": text.scrub(
            F.col("vulnerability.summary"), text.INCIDENT_SUMMARY_REPLACEMENTS
        ),
        "patch_id": text.fill_null("patch_id", 0),
        "detected_ms": text.fill_null(detected_ms, 0),
        **_affected_software_columns(),
    }


def _asset_event_columns(_: Settings) -> dict[str, Column]:
    is_endpoint_event = F.col("event_type").isin(*ENDPOINT_CHANGE_TYPES)
    endpoint_fields = {"publisher": "endpoint_external_id", "product": "endpoint_os"}
    asset_columns = {
        name: F.when(
            is_endpoint_event,
            text.fill_null(endpoint_fields[name], MISSING_PLACEHOLDER),
        ).otherwise(column)
        for name, column in _affected_software_columns().items()
    }
    return {"endpoint_name": text.fill_null("endpoint_name", "n/a"), **asset_columns}


_PROCESS_FIELD_PATHS = {
    "victim_product": "process.victim_product",
    "parent_process": "process.parent_name",
    "source_process": "process.name",
    "source_user": "process.user_name",
}


def _impersonation_columns(_: Settings) -> dict[str, Column]:
    return {
        "status": F.lit("N/A"),
        **{name: F.col(path) for name, path in _PROCESS_FIELD_PATHS.items()},
    }


_TIMESTAMP_SCHEMA = {
    "created_ms": "bigint",
    "updated_ms": "bigint",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}
_EVENT_BASE_SCHEMA = {
    "created_nano": "bigint",
    "endpoint_id": "bigint",
    "endpoint_name": "string",
    "event_type": "string",
}

INCIDENTS = EventLogSpec(
    name="incidents",
    feed="incident_events",
    key="created_nano",
    event_types=(DETECTED, MITIGATED),
    required=("created_nano", "endpoint_id"),
    schema={
        "created_nano": "bigint",
        "endpoint_id": "bigint",
        "endpoint_hash": "string",
        "endpoint_name": "string",
        "event_type": "string",
        "cve": "string",
        "severity": "string",
        "publisher": "string",
        "product": "string",
        "threat_level_id": "bigint",
        "exploitability": "double",
        "base_score": "double",
        "patch_id": "bigint",
        "summary": "string",
        **_TIMESTAMP_SCHEMA,
        "detected_ms": "bigint",
    },
    derive=_incident_columns,
)
ASSET_EVENTS = EventLogSpec(
    name="asset_events",
    feed="incident_events",
    key="created_nano",
    event_types=ENDPOINT_CHANGE_TYPES + SOFTWARE_CHANGE_TYPES,
    required=("created_nano",),
    schema={
        **_EVENT_BASE_SCHEMA,
        "publisher": "string",
        "product": "string",
        **_TIMESTAMP_SCHEMA,
    },
    derive=_asset_event_columns,
)
IMPERSONATION = EventLogSpec(
    name="impersonation",
    feed="incident_events",
    key="created_nano",
    event_types=(IMPERSONATION_ATTEMPT,),
    required=("created_nano", "endpoint_id", *_PROCESS_FIELD_PATHS.values()),
    schema={
        **_EVENT_BASE_SCHEMA,
        **dict.fromkeys(_PROCESS_FIELD_PATHS, "string"),
        "status": "string",
        **_TIMESTAMP_SCHEMA,
    },
    derive=_impersonation_columns,
)
TASKS = EventLogSpec(
    name="tasks",
    feed="task_events",
    key="updated_nano",
    event_types=(),
    required=("updated_nano", "created_nano", "task_id", "endpoint_id"),
    schema={**TASK_COLUMNS, **_TIMESTAMP_SCHEMA},
    derive=task_columns,
)

EVENT_LOG_SPECS = (INCIDENTS, ASSET_EVENTS, IMPERSONATION, TASKS)
