"""Maintain the scanner's keyed tables and referential integrity between findings and assets."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.functions.times import time_literal
from fleetsift.normalize import scanner
from fleetsift.normalize.events import INCIDENTS
from fleetsift.normalize.rejects import to_rejects
from fleetsift.operators.joins import lookup
from fleetsift.operators.merges import union_all
from fleetsift.plans import intake, views
from fleetsift.plans.logs import quarantine_new_polls
from fleetsift.reports import integrity
from fleetsift.reports.inventory import AGENT, SCANNER
from fleetsift.sources.feeds import get_polls_after
from fleetsift.storage.tables import SnapshotTable


def upsert_assets(context: JobContext) -> None:
    """Upsert assets from the polls made since the last merge and quarantine invalid rows."""
    feed = "scanner_assets"
    table = context.warehouse.scanner_assets
    run_concurrently(
        context.spark,
        lambda: _merge_new_polls(context, feed, table, scanner.merge_assets),
        lambda: quarantine_new_polls(context, feed, scanner.rejected_assets),
    )


def upsert_findings(context: JobContext) -> None:
    """Upsert findings from the polls made since the last merge. Assets must be upserted first."""
    feed = "scanner_findings"
    table = context.warehouse.scanner_findings
    assets = context.warehouse.scanner_assets.read()
    merge_fn = partial(scanner.merge_findings, assets=assets)
    reject_fn = partial(scanner.rejected_findings, assets=assets)
    run_concurrently(
        context.spark,
        lambda: _merge_new_polls(context, feed, table, merge_fn),
        lambda: quarantine_new_polls(context, feed, reject_fn),
    )


def _merge_new_polls(
    context: JobContext,
    feed: str,
    table: SnapshotTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    new_polls = get_polls_after(context.feeds.read(feed), table.position())
    if new_polls:
        table.overwrite(merge_fn(table.read(), new_polls.rows), new_polls.end)
    elif not table.exists():
        table.overwrite(table.read())


def scanner_sync(context: JobContext) -> DataFrame:
    """Upsert assets, then findings, publish the unified inventory and return row counts."""
    upsert_assets(context)
    upsert_findings(context)
    unified_assets = views.publish_temp_views(context, views.INVENTORY_VIEWS)[
        "unified_assets"
    ]
    dfs_by_measure = {
        "assets": context.warehouse.scanner_assets.read(),
        "findings": context.warehouse.scanner_findings.read(),
        "unified_agent": unified_assets.filter(F.col("source") == AGENT),
        "unified_scanner": unified_assets.filter(F.col("source") == SCANNER),
    }
    return union_all(
        df.agg(F.lit(name).alias("measure"), F.count("*").alias("row_count"))
        for name, df in dfs_by_measure.items()
    )


def delete_unreported_assets(context: JobContext) -> None:
    """Delete the assets missing from the last merged poll, along with their findings.

    Findings are deleted first, so an interrupted run leaves no orphaned findings. Raises
    ``IncompletePollError`` if the poll is missing a page or has gained rows since it was merged.
    """
    assets_table = context.warehouse.scanner_assets
    findings_table = context.warehouse.scanner_findings
    position = assets_table.position()
    if position is None:
        return
    intake.require_complete_poll(context, "scanner_assets", position.run_at)
    unmerged_polls = get_polls_after(context.feeds.read("scanner_assets"), position)
    if unmerged_polls and unmerged_polls.since == position.run_at:
        raise intake.IncompletePollError(
            f"merge the rest of the poll of {position.run_at} first"
        )
    is_stale = F.col("updated_at") < time_literal(position.run_at)
    stale_assets = assets_table.read().filter(is_stale).select("asset_uuid")
    if stale_assets.isEmpty():
        return
    retained_findings = lookup(
        findings_table.read(), stale_assets, ["asset_uuid"], "left_anti"
    )
    findings_table.overwrite(retained_findings, findings_table.position())
    assets_table.overwrite(assets_table.read().filter(~is_stale), position)


def quarantine_orphans(context: JobContext) -> None:
    """Record hosts missing from the stored inventories and quarantine their findings and incidents."""
    warehouse = context.warehouse
    findings = intake.read(context, "scanner_findings")
    incidents = INCIDENTS.of_type(intake.read(context, INCIDENTS.feed))
    assets = warehouse.scanner_assets.read()
    endpoints = warehouse.endpoints.read()
    unknown_hosts = integrity.unknown_hosts(findings, assets, incidents, endpoints)
    warehouse.unknown_hosts.overwrite(unknown_hosts)

    def find_orphans(feed: str, df: DataFrame, host_col: str) -> DataFrame:
        hosts = warehouse.unknown_hosts.read().filter(F.col("feed") == feed)
        keyed_df = df.withColumn("asset_key", F.col(host_col).cast("string"))
        orphans_df = lookup(keyed_df, hosts, ["asset_key"]).filter(
            F.col("run_at") <= F.col("last_run_at")
        )
        return to_rejects(
            orphans_df, f"unknown {feed} host", F.to_json(F.struct(*df.columns))
        )

    scanner_orphans = find_orphans("scanner", findings, "asset_uuid")
    warehouse.orphans.overwrite(
        scanner_orphans.union(find_orphans("agent", incidents, "endpoint_id"))
    )
