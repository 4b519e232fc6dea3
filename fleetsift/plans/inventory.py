"""Jobs that reload the agent's snapshots: endpoints, groups, applications, attributes and risk factors."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.normalize import attributes, endpoints, groups, software, tags
from fleetsift.plans import intake
from fleetsift.plans.logs import load_new_polls
from fleetsift.sources.feeds import get_latest_poll_rows, get_latest_poll
from fleetsift.storage.folders import materialize

logger = logging.getLogger(__name__)


def sync_endpoints(context: JobContext) -> None:
    """Overwrite the endpoint inventory with the agent's latest host list."""
    feed_df = intake.read_complete_snapshot(context, "agent_endpoints")
    poll = get_latest_poll(feed_df)
    endpoints_df = endpoints.normalize_endpoints(poll.rows if poll else feed_df)
    context.warehouse.endpoints.overwrite(endpoints_df, poll.end if poll else None)


def resume_endpoints(context: JobContext) -> int | None:
    """Resume an interrupted host list load, and return the endpoint id it resumed after.

    The list is fetched in id order, so an interrupted load has stored the lowest ids. The remaining
    endpoints are appended to the inventory and the status history, leaving existing rows unchanged.
    If the inventory is empty or from an earlier poll, load the whole list and return ``None``.
    """
    table = context.warehouse.endpoints
    poll = get_latest_poll(intake.read_complete_snapshot(context, "agent_endpoints"))
    existing_rows = table.read()
    position = table.position()
    if poll and position and position.run_at != poll.since:
        existing_rows = existing_rows.limit(0)
    last_id = existing_rows.agg(F.max("endpoint_id")).first()[0]
    if poll:
        remaining_rows = (
            poll.rows
            if last_id is None
            else poll.rows.filter(F.col("endpoint_id") > last_id)
        )
        if not remaining_rows.isEmpty():
            # Write the history first: once the inventory is complete, a rerun finds nothing to add.
            context.warehouse.endpoint_status.append_new(
                endpoints.extract_status_updates(remaining_rows)
            )
            table.overwrite(
                existing_rows.union(endpoints.normalize_endpoints(remaining_rows)),
                poll.end,
            )
    return last_id


def append_endpoint_status(context: JobContext) -> None:
    """Add the polls since the last call to the append-only endpoint status history."""

    def append_status_updates(polls: DataFrame) -> None:
        context.warehouse.endpoint_status.append_new(
            endpoints.extract_status_updates(polls)
        )

    load_new_polls(context, "endpoint_status", "agent_endpoints", append_status_updates)


def sync_groups(context: JobContext) -> int:
    """Overwrite the groups, counting only stored endpoints as members. Return the total member count."""
    warehouse = context.warehouse
    feed_df = intake.read_complete_snapshot(context, "endpoint_groups")
    warehouse.groups.overwrite(groups.groups(feed_df, warehouse.endpoints.read()))
    membership_count = warehouse.groups.read().agg(F.sum("asset_count")).first()[0] or 0
    logger.info("The groups have %d members in all", membership_count)
    return membership_count


def sync_group_members(context: JobContext) -> None:
    """Overwrite the group memberships of the stored endpoints."""
    warehouse = context.warehouse
    feed_df = intake.read_complete_snapshot(context, "endpoint_groups")
    warehouse.group_members.overwrite(
        groups.group_members(feed_df, warehouse.endpoints.read())
    )


def sync_applications(context: JobContext) -> None:
    """Overwrite the table of risk-rated applications."""
    feed_df = intake.read_complete_snapshot(context, "applications")
    context.warehouse.apps.overwrite(software.filter_rated_applications(feed_df))


def sync_catalogue(context: JobContext) -> None:
    """Overwrite the application catalogue, which covers all risk levels, including nonstandard ones."""
    feed_df = intake.read_complete_snapshot(context, "applications")
    context.warehouse.catalogue.overwrite(software.catalogue(feed_df))


def sync_patch_tags(context: JobContext) -> None:
    """Overwrite the products' patch tags, and quarantine broken pages and incomplete records."""
    warehouse = context.warehouse
    catalogue = software.catalogue(
        intake.read_complete_snapshot(context, "applications")
    )
    records = materialize(tags.read_tag_records(context.feeds), "tags")
    run_concurrently(
        context.spark,
        lambda: warehouse.patch_tags.overwrite(tags.patch_tags(records, catalogue)),
        lambda: warehouse.rejected_tags.overwrite(
            records.filter(F.isnotnull("reason"))
        ),
    )


def sync_risk_factors(context: JobContext) -> None:
    """Overwrite each endpoint's exploitability and impact factors."""
    warehouse = context.warehouse
    poll_rows = get_latest_poll_rows(
        intake.read_complete_snapshot(context, "agent_endpoints")
    )
    run_concurrently(
        context.spark,
        lambda: warehouse.exploitability_factors.overwrite(
            endpoints.exploitability_factors(poll_rows)
        ),
        lambda: warehouse.impact_factors.overwrite(endpoints.impact_factors(poll_rows)),
    )


def sync_attributes(context: JobContext) -> None:
    """Overwrite the endpoint attributes, and quarantine broken pages and incomplete records."""
    warehouse = context.warehouse
    pages = context.feeds.read("attribute_pages")
    parsed = materialize(attributes.parse_attribute_pages(pages), "attributes")
    run_concurrently(
        context.spark,
        lambda: warehouse.attributes.overwrite(attributes.attributes(parsed)),
        lambda: warehouse.rejected_attributes.overwrite(
            parsed.filter(F.isnotnull("reason"))
        ),
    )
