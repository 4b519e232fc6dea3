"""Audit exposures against the remediation deadline for their severity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.context import JobContext
from fleetsift.normalize.events import INCIDENTS
from fleetsift.reports import exposure
from fleetsift.reports.inventory import groups_with_all_assets
from fleetsift.storage.folders import materialize


def audit_deadlines(context: JobContext) -> DataFrame:
    """Write the incident log's overdue exposure episodes, and return totals per group and month."""
    warehouse = context.warehouse
    episodes = exposure.build_episodes(warehouse.events(INCIDENTS))
    episodes_with_deadlines = materialize(
        exposure.with_deadlines(episodes, context.settings), "deadlines"
    )
    warehouse.late_exposures.overwrite(
        episodes_with_deadlines.filter(F.isnotnull("days_late"))
    )
    memberships = groups_with_all_assets(
        warehouse.group_members.read(), warehouse.endpoints.read()
    )
    return exposure.summarize_missed_deadlines(episodes_with_deadlines, memberships)
