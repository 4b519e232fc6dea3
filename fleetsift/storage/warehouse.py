"""The path, schema and write mode of each warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from fleetsift.normalize import endpoints, groups, scanner, scores, software, tags
from fleetsift.normalize.answers import PagedFeedSpec
from fleetsift.normalize.attributes import ATTRIBUTES_SCHEMA
from fleetsift.normalize.events import EVENT_LOG_SPECS, TASKS, EventLogSpec
from fleetsift.normalize.patches import PATCHES
from fleetsift.normalize.rejects import POLLED_REJECTS_SCHEMA, REJECTS_SCHEMA
from fleetsift.normalize.staging import STAGING_SCHEMAS
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.reports import (
    exposure,
    incidents,
    integrity,
    reconciliation,
    tasks,
    vulnerabilities,
)
from fleetsift.schema import Schema
from fleetsift.sources.schemas import DELIVERY_FIELDS
from fleetsift.storage import catalog
from fleetsift.storage.folders import list_child_names, read_text, write_text
from fleetsift.storage.positions import PositionCheckpoint
from fleetsift.storage.tables import (
    CsvReport,
    DatePartitionedTable,
    LogTable,
    SnapshotTable,
    Table,
)

FAILURES_SCHEMA = {"run_at": "timestamp_ntz", "report": "string", "error": "string"}


class Warehouse:
    """The tables under one root directory, organised by layer.

    ``clean`` holds the flattened feeds, ``staging`` and ``mart`` the reconciliation tables,
    ``live`` the streaming outputs, ``exports`` the CSV reports, ``quarantine`` the rejected records
    and ``state`` the checkpoints and other job state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        self.endpoints = self.snapshot("clean/endpoints", endpoints.ENDPOINTS_SCHEMA)
        self.endpoint_status = self.log(
            "clean/endpoint_status",
            endpoints.ENDPOINT_STATUS_SCHEMA,
            "run_at",
            "endpoint_id",
        )
        self.exploitability_factors = self.snapshot(
            "clean/exploitability_factors", endpoints.EXPLOITABILITY_FACTORS_SCHEMA
        )
        self.impact_factors = self.snapshot(
            "clean/impact_factors", endpoints.IMPACT_FACTORS_SCHEMA
        )
        self.attributes = self.snapshot("clean/attributes", ATTRIBUTES_SCHEMA)
        self.groups = self.snapshot("clean/groups", groups.GROUPS_SCHEMA)
        self.group_members = self.snapshot(
            "clean/group_members", groups.GROUP_MEMBERS_SCHEMA
        )
        self.apps = self.snapshot("clean/apps", software.APPLICATIONS_SCHEMA)
        self.catalogue = self.snapshot("clean/catalogue", software.APPLICATIONS_SCHEMA)
        self.patch_tags = self.snapshot("clean/patch_tags", tags.PATCH_TAGS_SCHEMA)
        self.task_states = self.snapshot("clean/task_states", TASKS.schema)
        self.scanner_assets = self.snapshot(
            "clean/scanner_assets", scanner.SCANNER_ASSETS_SCHEMA
        )
        self.scanner_findings = self.snapshot(
            "clean/scanner_findings", scanner.SCANNER_FINDINGS_SCHEMA
        )
        self.exploit_scores = self.dated(
            "clean/exploit_scores", scores.EXPLOIT_SCORES_SCHEMA, "score_date"
        )

        self.finding_counts = self.snapshot(
            "mart/finding_counts",
            {**reconciliation.FINDINGS_SCHEMA, "copies": "bigint"},
        )
        self.findings = self.snapshot(
            "mart/findings",
            {**reconciliation.FINDINGS_SCHEMA, "detection_date": "timestamp_ntz"},
        )
        self.asset_dimension = self.snapshot(
            "mart/assets", reconciliation.ASSET_DIMENSION_SCHEMA
        )
        self.mitigation_history = self.dated(
            "mart/mitigation_history",
            reconciliation.MITIGATION_HISTORY_SCHEMA,
            "snapshot_date",
        )
        self.reboot_audit = self.snapshot(
            "mart/reboot_audit", tasks.REBOOT_AUDIT_SCHEMA
        )
        self.late_exposures = self.snapshot(
            "mart/late_exposures", exposure.LATE_EXPOSURES_SCHEMA
        )
        self.unknown_hosts = self.snapshot(
            "mart/unknown_hosts", integrity.UNKNOWN_HOSTS_SCHEMA
        )

        self.endpoint_report = self._csv("endpoints", endpoints.ENDPOINTS_SCHEMA)
        self.member_report = self._csv("group_members", groups.GROUP_MEMBERS_SCHEMA)
        self.task_report = self._csv("tasks", TASKS.schema)
        self.patch_report = self._csv("patches", PATCHES.schema)
        self.patch_count_report = self._csv(
            "patch_counts", vulnerabilities.PATCH_COUNTS_SCHEMA
        )
        self.software_report = self._csv("software", software.SOFTWARE_SCHEMA)
        self.raw_incident_report = self._csv(
            "incidents", incidents.RAW_INCIDENT_REPORT_SCHEMA
        )
        self.incident_report = self._csv(
            "incidents_clean", incidents.INCIDENT_REPORT_SCHEMA
        )
        self.mitigation_time_report = self._csv(
            "mitigation_time", incidents.MITIGATION_TIME_REPORT_SCHEMA
        )
        self.raw_vulnerability_report = self._csv(
            "vulnerabilities", vulnerabilities.RAW_VULNERABILITY_REPORT_SCHEMA
        )
        self.vulnerability_report = self._csv(
            "vulnerabilities_clean", vulnerabilities.VULNERABILITY_REPORT_SCHEMA
        )

        self.rejected_attributes = self.snapshot(
            "quarantine/attributes", REJECTS_SCHEMA
        )
        self.rejected_software = self.snapshot("quarantine/software", REJECTS_SCHEMA)
        self.rejected_tags = self.snapshot("quarantine/tags", REJECTS_SCHEMA)
        self.rejected_scores = self.log(
            "quarantine/scores", POLLED_REJECTS_SCHEMA, "run_at", "record"
        )
        self.orphans = self.snapshot("quarantine/orphans", POLLED_REJECTS_SCHEMA)

        self.setup = self.cursor("setup")
        self.failures = self.log("state/failures", FAILURES_SCHEMA, *FAILURES_SCHEMA)
        self.feed_positions = self.snapshot(
            "state/feed_positions", integrity.FEED_POSITIONS_SCHEMA
        )
        self.score_downloads = self.snapshot(
            "state/score_downloads", scores.SCORE_DOWNLOADS_SCHEMA
        )

    def published(self) -> dict[str, SnapshotTable | DatePartitionedTable]:
        """Return the tables exposed to downstream consumers, keyed by SQL name."""
        return {
            "endpoints": self.endpoints,
            "endpoint_status": self.endpoint_status,
            "attributes": self.attributes,
            "exploitability_factors": self.exploitability_factors,
            "impact_factors": self.impact_factors,
            "groups": self.groups,
            "group_members": self.group_members,
            "apps": self.apps,
            "catalogue": self.catalogue,
            "patch_tags": self.patch_tags,
            "task_states": self.task_states,
            "stored_scanner_assets": self.scanner_assets,
            "stored_scanner_findings": self.scanner_findings,
            "exploit_scores": self.exploit_scores,
            "findings": self.findings,
            "finding_counts": self.finding_counts,
            "late_exposures": self.late_exposures,
            "asset_dimension": self.asset_dimension,
            "mitigation_history": self.mitigation_history,
            "reboot_audit": self.reboot_audit,
            "failures": self.failures,
            **{kind.name: self.event_log(kind) for kind in EVENT_LOG_SPECS},
            **{kind.name: self.answered(kind) for kind in (VULNERABILITIES, PATCHES)},
        }

    def register(self, table: SnapshotTable | DatePartitionedTable, name: str) -> None:
        """Register a table in the metastore. Later writes by any job refresh the registration."""
        catalog.register(table, name)
        write_text(self.spark, self._registration(table), name)

    def superseded(self) -> list[str]:
        """Return the paths of all old table versions, which can be deleted once no longer read."""
        layers = ["clean", "staging", "mart", "live", "exports", "quarantine", "state"]
        layers += self._contents("state/streams")
        tables = (
            self.snapshot(name, {})
            for layer in layers
            for name in self._contents(layer)
        )
        return [version_path for table in tables for version_path in table.superseded()]

    def event_log(self, kind: EventLogSpec) -> LogTable:
        """Return an event log table, including the ``run_at`` and ``seq`` ingestion metadata."""
        return self.log(
            f"clean/{kind.name}", {**kind.schema, **DELIVERY_FIELDS}, kind.key
        )

    def events(self, kind: EventLogSpec) -> DataFrame:
        return self.event_log(kind).read().drop(*DELIVERY_FIELDS)

    def answered(self, kind: PagedFeedSpec) -> SnapshotTable:
        """Return the snapshot table for a paged feed: open vulnerabilities or pending patches."""
        return self.snapshot(f"clean/{kind.name}", kind.schema)

    def staged(self, name: str) -> SnapshotTable:
        return self.snapshot(f"staging/{name}", STAGING_SCHEMAS[name])

    def quarantine(self, name: str) -> LogTable:
        return self.log(
            f"quarantine/{name}", POLLED_REJECTS_SCHEMA, "run_at", "seq", "position"
        )

    def cursor(self, name: str) -> PositionCheckpoint:
        return PositionCheckpoint(self.spark, f"{self.root}/state/cursors/{name}.json")

    def snapshot(self, name: str, schema: Schema) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.root}/{name}", schema, after_write=self._reregister
        )

    def dated(
        self, name: str, schema: Schema, date_column: str
    ) -> DatePartitionedTable:
        path = f"{self.root}/{name}"
        return DatePartitionedTable(
            self.spark, path, schema, date_column, after_write=self._reregister
        )

    def log(self, name: str, schema: Schema, *keys: str) -> LogTable:
        path = f"{self.root}/{name}"
        return LogTable(
            self.spark, path, schema, keys=keys, after_write=self._reregister
        )

    def _registration(self, table: Table) -> str:
        return f"{self.root}/state/registered{table.path.removeprefix(self.root)}"

    def _reregister(self, table: Table) -> None:
        name = read_text(self.spark, self._registration(table))
        if name and self.spark.catalog.tableExists(name):
            catalog.register(table, name)

    def _contents(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in list_child_names(self.spark, f"{self.root}/{folder}")
        ]

    def _csv(self, name: str, schema: Schema) -> CsvReport:
        return CsvReport(self.spark, f"{self.root}/exports/{name}", schema)
