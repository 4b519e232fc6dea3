"""Queries that export a CSV report and read it back from the output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.operators.merges import union_all
from fleetsift.plans import exports, runs
from fleetsift.queries.support import create_temp_context
from fleetsift.storage.folders import shuffle_cleanup


def software_report(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Export the software installed on each endpoint."""
    context = create_temp_context(spark, feeds_path)
    exports.export_software(context)
    return context.warehouse.software_report.read()


def clean_incident_report(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Export deduplicated incidents, excluding hosts that are no longer in the inventory."""
    context = create_temp_context(spark, feeds_path)
    exports.export_reports(context, ["incidents", "incidents_clean"])
    return context.warehouse.incident_report.read()


def clean_vulnerability_report(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Export the open vulnerabilities, one row per endpoint and CVE."""
    context = create_temp_context(spark, feeds_path)
    exports.export_reports(context, ["vulnerabilities", "vulnerabilities_clean"])
    return context.warehouse.vulnerability_report.read()


def mitigation_time_report(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Export the days between each detection and each mitigation of a CVE on an endpoint."""
    context = create_temp_context(spark, feeds_path)
    exports.export_reports(context, ["incidents", "incidents_clean", "mitigation_time"])
    return context.warehouse.mitigation_time_report.read()


def export_reports(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Export the ten reports for an external BI tool and return row and host counts for each."""
    context = create_temp_context(spark, feeds_path)
    required_reports = ["endpoints", "group_members", "tasks", "patches"]
    with shuffle_cleanup(spark):
        runs.raise_on_failures(runs.scheduled_refresh(context, required_reports))
    exports.export_reports(context)
    return union_all(
        report.files.read().agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("endpoint_name").alias("host_names"),
            F.count_if(F.isnull("endpoint_name")).alias("nameless_rows"),
        )
        for name, report in exports.build_bi_exports(context).items()
    )
