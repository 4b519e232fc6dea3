"""Dashboard views defined over the warehouse tables.

A metastore stores views as SQL text, so each view is a Spark SQL file in ``sql``. In those files,
``{name}`` is a placeholder for a table or upstream view, and ``{now}`` for the publishing run's time.
"""

import re
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame

from fleetsift.context import JobContext
from fleetsift.normalize.events import EVENT_LOG_SPECS
from fleetsift.normalize.patches import PATCHES
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.plans.intake import broken_responses_table
from fleetsift.reports import integrity
from fleetsift.sources.api_fields import RESOURCES
from fleetsift.storage.folders import qualify_path
from fleetsift.storage.tables import DatePartitionedTable, SnapshotTable
from fleetsift.streaming.live import LIVE_TABLE_JOBS

REPORT_VIEWS = (
    "groups_with_all_assets",
    "incidents_enriched",
    "incidents_by_group",
    "mitigation_hours",
    "detected_mitigated_active",
    "mitigated_and_active",
)
INVENTORY_VIEWS = ("unified_assets",)
DASHBOARD_VIEWS = (
    "security_gap",
    "no_cve_by_severity",
    "mitigation_evolution",
    "pending_reboots",
)
STANDARD_REPORTS = (
    "top_vulnerable_assets",
    "severity_summary",
    "assets_in_both_feeds",
    "open_critical_cves",
    "app_risk_counts",
)
VIEWS = (
    *REPORT_VIEWS,
    *INVENTORY_VIEWS,
    *DASHBOARD_VIEWS,
    *STANDARD_REPORTS,
    "apps_with_patch",
)


def select(context: JobContext, names: Sequence[str]) -> dict[str, DataFrame]:
    """Return the named views or tables from the current warehouse state, without reading any feed."""
    tables = _get_publishable_tables(context)
    resolved = {}

    def resolve(name: str) -> DataFrame:
        if name in resolved:
            return resolved[name]
        if name in tables:
            return resolved.setdefault(name, tables[name].read())
        view_sql = _render_view_sql(context, name)
        sources = {
            source: resolve(source) for source in re.findall(r"\{(\w+)\}", view_sql)
        }
        return resolved.setdefault(name, context.spark.sql(view_sql, **sources))

    return {name: resolve(name) for name in names}


def publish_temp_views(
    context: JobContext, names: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Register temporary views in the current session. Defaults to all views and tables.

    The views reflect the tables at the time of the call, so each run must republish them.
    """
    published = select(context, names or [*_get_publishable_tables(context), *VIEWS])
    if not names:
        published["quarantine_summary"] = quarantine_summary(context)
    for name, view in published.items():
        view.createOrReplaceTempView(name)
    return published


def publish_persistent_views(
    context: JobContext, database: str, names: Sequence[str] | None = None
) -> None:
    """Register views and their dependencies in a metastore database. Defaults to all views and tables.

    They persist across sessions and reflect later loads. As with any Spark table, a session that
    has already read one needs ``REFRESH TABLE`` to see those loads.
    """
    spark = context.spark
    tables = _get_publishable_tables(context)
    registered = set()
    sql_params = {"folder": qualify_path(spark, f"{context.warehouse.root}/database")}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder", sql_params)

    def register(name: str) -> str:
        if name not in registered and name in tables:
            context.warehouse.register(tables[name], f"{database}.{name}")
        elif name not in registered:
            view_sql = re.sub(
                r"\{(\w+)\}",
                lambda match: register(match[1]),
                _render_view_sql(context, name),
            )
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {view_sql}")
        registered.add(name)
        return f"{database}.{name}"

    for name in names or [*tables, *VIEWS]:
        register(name)


def quarantine_summary(context: JobContext) -> DataFrame:
    """Summarize the rows quarantined while loading the polled feeds."""
    sources = [kind.name for kind in EVENT_LOG_SPECS]
    sources += [
        VULNERABILITIES.feed,
        PATCHES.feed,
        "scanner_assets",
        "scanner_findings",
    ]
    sources += map(broken_responses_table, RESOURCES)
    quarantines = {
        source: context.warehouse.quarantine(source).read() for source in sources
    }
    return integrity.quarantine_summary(quarantines)


def _get_publishable_tables(
    context: JobContext,
) -> dict[str, SnapshotTable | DatePartitionedTable]:
    return context.warehouse.published() | {
        job.name: job(context).table for job in LIVE_TABLE_JOBS
    }


def _render_view_sql(context: JobContext, name: str) -> str:
    if name not in VIEWS:
        raise ValueError(f"unknown view {name}; choose from {VIEWS}")
    template = (files("fleetsift.plans") / "sql" / f"{name}.sql").read_text("utf-8")
    return template.replace("{now}", f"TIMESTAMP_NTZ '{context.settings.as_of}'")
