"""Queries that load a warehouse, publish its views to a dedicated database, and read them back."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.operators.merges import union_all
from fleetsift.plans import reconcile, runs, scanner, tasks, views
from fleetsift.queries.support import create_temp_context
from fleetsift.schema import create_empty_df, create_literal_df
from fleetsift.storage.folders import shuffle_cleanup

_REPORT_ROWS_SCHEMA = {
    **dict.fromkeys(
        ["report_name", "item", "hostname", "vulnerability_name"], "string"
    ),
    **dict.fromkeys(["item_count", "with_patch_count"], "bigint"),
    "score": "double",
}
_VIEW_SIZES_SCHEMA = {
    "view_name": "string",
    "row_count": "bigint",
    "host_count": "bigint",
}

# The columns of each standard report that map to item, item_count and score, in that order.
_REPORT_COLUMNS = {
    "top_vulnerable_assets": ("asset_uuid", "finding_count", "avg_cvss"),
    "severity_summary": ("severity", "finding_count", "avg_cvss"),
    "assets_in_both_feeds": ("unified_asset_id", "detection_count"),
    "open_critical_cves": ("cve", "affected_assets", "cvss"),
    "app_risk_counts": ("risk_level", "app_count"),
}


def _refresh_reports(context: JobContext, *reports: str) -> None:
    runs.raise_on_failures(runs.scheduled_refresh(context, reports))


def _generate_database_name() -> str:
    return f"fleetsift_{uuid4().hex}"


def standard_reports(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Union the four scanner reports and the application counts, read only from stored tables."""
    context = create_temp_context(spark, feeds_path)
    load_agent_tables = partial(
        _refresh_reports, context, "endpoints", "catalogue", "patch_tags"
    )
    run_concurrently(spark, load_agent_tables, partial(scanner.scanner_sync, context))
    views.publish_persistent_views(
        context, _generate_database_name(), views.STANDARD_REPORTS
    )
    combined = create_empty_df(spark, _REPORT_ROWS_SCHEMA)
    for name, report in views.select(context, views.STANDARD_REPORTS).items():
        column_mapping = dict(
            zip(_REPORT_COLUMNS[name], ["item", "item_count", "score"])
        )
        report_rows = report.withColumnsRenamed(column_mapping).withColumn(
            "report_name", F.lit(name)
        )
        combined = combined.unionByName(report_rows, allowMissingColumns=True).select(
            *_REPORT_ROWS_SCHEMA
        )
    return combined


def publish_views(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Publish the eleven dashboard views and count their rows and hosts from a new session."""
    context = create_temp_context(spark, feeds_path)
    database = _generate_database_name()

    def load_agent_tables() -> None:
        _refresh_reports(
            context,
            "endpoints",
            "group_members",
            "incidents",
            "tasks",
            "vulnerabilities",
        )
        tasks.audit_reboots(context)

    other_jobs = (
        scanner.upsert_assets,
        reconcile.reconcile_findings,
        reconcile.backfill_history,
    )
    with shuffle_cleanup(spark):
        run_concurrently(
            spark, load_agent_tables, *(partial(job, context) for job in other_jobs)
        )
    view_names = (*views.REPORT_VIEWS, *views.INVENTORY_VIEWS, *views.DASHBOARD_VIEWS)
    views.publish_persistent_views(context, database, view_names)
    new_session = spark.newSession()
    with shuffle_cleanup(new_session):
        sizes = union_all(
            _count_view_rows(name, new_session.table(f"{database}.{name}"))
            for name in view_names
        )
        return create_literal_df(spark, _VIEW_SIZES_SCHEMA, sizes.collect())


def _count_view_rows(name: str, view: DataFrame) -> DataFrame:
    host_column = next(
        (column for column in ("endpoint_id", "hostname") if column in view.columns),
        None,
    )
    return view.agg(
        F.lit(name).alias("view_name"),
        F.count("*").alias("row_count"),
        (F.count_distinct(host_column) if host_column else F.lit(None)).alias(
            "host_count"
        ),
    )
