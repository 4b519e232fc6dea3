"""Export CSV reports for external tools. Rerunning an export overwrites the report."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.normalize import software
from fleetsift.normalize.endpoints import normalize_endpoints
from fleetsift.normalize.events import INCIDENTS, TASKS
from fleetsift.normalize.patches import PATCHES
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.plans import intake
from fleetsift.reports import incidents, vulnerabilities
from fleetsift.sources.feeds import get_latest_poll_rows
from fleetsift.storage.folders import shuffle_cleanup
from fleetsift.storage.tables import CsvReport


class ExportSpec(NamedTuple):
    """A report's output files, the function that builds its rows, and its upstream report, if any."""

    files: CsvReport
    rows: Callable[..., DataFrame]
    source: str | None = None


def build_bi_exports(context: JobContext) -> dict[str, ExportSpec]:
    """Return the export specs for the ten reports consumed by an external BI tool.

    The endpoint, member, task and patch reports read the warehouse tables. The raw incident and
    vulnerability reports include every delivered record, so they read the feeds instead.
    """
    warehouse = context.warehouse
    settings = context.settings
    patches = warehouse.answered(PATCHES)

    def build_patch_counts() -> DataFrame:
        return vulnerabilities.patch_counts(warehouse.endpoints.read(), patches.read())

    def build_raw_incidents() -> DataFrame:
        return INCIDENTS.deliveries(intake.read(context, INCIDENTS.feed), settings)

    def build_clean_incidents(raw_df: DataFrame) -> DataFrame:
        host_list = get_latest_poll_rows(
            intake.read_complete_snapshot(context, "agent_endpoints")
        )
        return incidents.clean_report(raw_df, normalize_endpoints(host_list))

    def build_raw_vulnerabilities() -> DataFrame:
        return vulnerabilities.build_raw_report(
            context.feeds.recent(VULNERABILITIES.feed), settings
        )

    return {
        "endpoints": ExportSpec(warehouse.endpoint_report, warehouse.endpoints.read),
        "group_members": ExportSpec(
            warehouse.member_report, warehouse.group_members.read
        ),
        "tasks": ExportSpec(warehouse.task_report, partial(warehouse.events, TASKS)),
        "patches": ExportSpec(warehouse.patch_report, patches.read),
        "patch_counts": ExportSpec(warehouse.patch_count_report, build_patch_counts),
        "incidents": ExportSpec(warehouse.raw_incident_report, build_raw_incidents),
        "incidents_clean": ExportSpec(
            warehouse.incident_report, build_clean_incidents, "incidents"
        ),
        "mitigation_time": ExportSpec(
            warehouse.mitigation_time_report,
            incidents.mitigation_pairs,
            "incidents_clean",
        ),
        "vulnerabilities": ExportSpec(
            warehouse.raw_vulnerability_report, build_raw_vulnerabilities
        ),
        "vulnerabilities_clean": ExportSpec(
            warehouse.vulnerability_report,
            vulnerabilities.clean_report,
            "vulnerabilities",
        ),
    }


def export_reports(
    context: JobContext, names: Iterable[str] | None = None, compression: str = "gzip"
) -> None:
    """Write the named reports from ``build_bi_exports`` (all by default) in dependency order.

    Names and summaries repeat on every row, so uncompressed reports are many times the size of
    the feeds. Set ``compression`` to ``"none"`` for tools that can't read ``.csv.gz``.
    """
    specs = build_bi_exports(context)
    requested = set(specs if names is None else names)
    if unknown := requested - specs.keys():
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(specs)}"
        )

    def write_report(name: str) -> None:
        report, build_rows, source = specs[name]
        if source and not specs[source].files.exists():
            raise FileNotFoundError(f"export {source} first: {name} is made from it")
        report = replace(report, compression=compression)
        report.overwrite(
            build_rows(specs[source].files.read()) if source else build_rows()
        )

    sorter = TopologicalSorter(
        {name: requested & {specs[name].source} for name in requested}
    )
    sorter.prepare()
    with shuffle_cleanup(context.spark):
        while ready := sorter.get_ready():
            run_concurrently(
                context.spark, *(partial(write_report, name) for name in ready)
            )
            sorter.done(*ready)


def export_software(context: JobContext) -> None:
    """Export all software installations, and quarantine incomplete records."""
    warehouse = context.warehouse
    feed_df = intake.read(context, "installed_software")
    run_concurrently(
        context.spark,
        lambda: warehouse.software_report.overwrite(software.installations(feed_df)),
        lambda: warehouse.rejected_software.overwrite(
            software.get_rejected_installations(feed_df)
        ),
    )
