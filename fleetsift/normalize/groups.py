"""Normalize endpoint groups and their members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.operators.dedupe import deduplicate_by_arrival
from fleetsift.operators.joins import lookup

GROUPS_SCHEMA = {
    "group_id": "bigint",
    "group_name": "string",
    "team_id": "bigint",
    "team_name": "string",
    "asset_count": "bigint",
}
GROUP_MEMBERS_SCHEMA = {
    "group_id": "bigint",
    "endpoint_id": "bigint",
    "group_name": "string",
    "endpoint_name": "string",
    "endpoint_hash": "string",
}


def _extract_groups(feed: DataFrame) -> DataFrame:
    return deduplicate_by_arrival(feed, "group_id").select(
        "group_id",
        "group_name",
        F.col("team.id").alias("team_id"),
        F.col("team.name").alias("team_name"),
    )


def _extract_memberships(feed: DataFrame, endpoints: DataFrame) -> DataFrame:
    return lookup(
        feed.select("group_id", "endpoint_id").distinct(), endpoints, ["endpoint_id"]
    )


def groups(feed: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return one row per group, including empty ones, with its team and current member count."""
    member_counts = (
        _extract_memberships(feed, endpoints)
        .groupBy("group_id")
        .agg(F.count("*").alias("asset_count"))
    )
    return (
        _extract_groups(feed)
        .join(member_counts, "group_id", "left")
        .fillna({"asset_count": 0})
    )


def group_members(feed: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return one row per group and current member, using the group's first-seen name."""
    members = lookup(
        _extract_memberships(feed, endpoints), _extract_groups(feed), ["group_id"]
    )
    return members.select(*GROUP_MEMBERS_SCHEMA)


def parse_legacy_group_members(export: DataFrame) -> DataFrame:
    """Explode the legacy export's pipe-delimited ``names``, ``ids`` and ``hashes`` into member rows.

    The three lists are zipped by 1-based ``position`` and truncated to the shortest. If a list
    omits a member, its later values are misaligned, and the export has no information to correct
    this. All other columns are copied to each member row.
    """
    list_columns = ("names", "ids", "hashes")
    other_columns = [name for name in export.columns if name not in list_columns]
    split_export = export.withColumns(
        {name: F.split(name, r"\|") for name in list_columns}
    )
    members = F.slice(
        F.arrays_zip(*list_columns), 1, F.least(*map(F.array_size, list_columns))
    )
    return split_export.select(
        *other_columns, F.posexplode(members).alias("index", "member")
    ).select(
        *other_columns,
        (F.col("index") + 1).cast("bigint").alias("position"),
        F.col("member.names").alias("endpoint_name"),
        F.col("member.ids").try_cast("bigint").alias("endpoint_id"),
        F.col("member.hashes").alias("endpoint_hash"),
    )
