"""Fleet inventory views: hosts from both feeds, group memberships and offline periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.functions.hosts import unified_asset_id
from fleetsift.functions.text import null_to_empty, fill_null
from fleetsift.functions.times import time_literal
from fleetsift.normalize.staging import ALL_ASSETS
from fleetsift.settings import Settings

AGENT = "Agent"
SCANNER = "Scanner"

GROUP_LABEL_PREFIX = "AllAssets|"


def unified_assets(
    endpoints: DataFrame, assets: DataFrame, settings: Settings
) -> DataFrame:
    """Union both inventories. A host present in both gets the same ``unified_asset_id``."""
    scanner_hosts = assets.select(
        unified_asset_id(F.col("hostname"), F.col("ip_address")).alias(
            "unified_asset_id"
        ),
        F.lit(SCANNER).alias("source"),
        F.col("asset_uuid").alias("source_id"),
        *(
            "hostname",
            "ip_address",
            "operating_system",
            "last_seen",
            "created_at",
            "updated_at",
        ),
    )
    agent_hosts = endpoints.select(
        unified_asset_id(F.col("endpoint_name"), F.col("endpoint_hash")).alias(
            "unified_asset_id"
        ),
        F.lit(AGENT).alias("source"),
        F.col("endpoint_hash").alias("source_id"),
        F.col("endpoint_name").alias("hostname"),
        F.col("os_name").alias("operating_system"),
        time_literal(settings.as_of).alias("created_at"),
        time_literal(settings.as_of).alias("updated_at"),
    )
    return scanner_hosts.unionByName(agent_hosts, allowMissingColumns=True)


def count_assets_per_source(unified_inventory: DataFrame) -> DataFrame:
    """Count the host records in each feed."""
    return (
        unified_inventory.groupBy("source")
        .agg(F.count("*").alias("asset_count"))
        .orderBy("source")
    )


def assets_in_both_feeds(unified_inventory: DataFrame) -> DataFrame:
    """Return the unified asset ids present in both feeds, with their record counts."""
    counts = unified_inventory.groupBy("unified_asset_id").agg(
        F.count_if(F.col("source") == AGENT).alias("by_agent"),
        F.count("*").alias("detection_count"),
    )
    return (
        counts.filter(F.col("by_agent").between(1, F.col("detection_count") - 1))
        .withColumn("detected_by", F.lit(f"{AGENT}, {SCANNER}"))
        .select("unified_asset_id", "detected_by", "detection_count")
        .orderBy("unified_asset_id")
    )


def groups_with_all_assets(memberships: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return all memberships, plus a catch-all group containing every endpoint."""
    all_assets_group = endpoints.select(
        "endpoint_id", "endpoint_hash", F.lit(ALL_ASSETS)
    )
    return memberships.select("endpoint_id", "endpoint_hash", "group_name").union(
        all_assets_group
    )


def label_assets_with_groups(memberships: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Label each endpoint with a pipe-delimited list of its groups."""
    labels = memberships.groupBy("endpoint_id").agg(
        F.array_join(F.sort_array(F.collect_list("group_name")), "|").alias("names"),
        F.count("*").alias("group_count"),
    )
    return endpoints.join(labels, "endpoint_id", "left").select(
        "endpoint_id",
        "endpoint_name",
        F.concat(F.lit(GROUP_LABEL_PREFIX), null_to_empty("names")).alias(
            "group_label"
        ),
        fill_null("group_count", 0).alias("group_count"),
    )


def find_offline_periods(status_history: DataFrame) -> DataFrame:
    """Find each endpoint's offline periods. Only a poll that reports it alive ends a period.

    The history has one row per endpoint and poll, so window partitions stay small.
    """
    latest_first_window = Window.partitionBy("endpoint_id").orderBy(F.desc("run_at"))
    next_alive_at = F.min(F.when(F.col("alive"), F.col("run_at"))).over(
        latest_first_window
    )
    return (
        status_history.withColumn("back_at", next_alive_at)
        .filter(~F.col("alive"))
        .groupBy("endpoint_id", "back_at")
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            F.count("*").alias("runs"),
            F.max_by("last_contact_at", "run_at").alias("last_contact_at"),
        )
        .select(
            "endpoint_id",
            "first_run_at",
            "last_run_at",
            "runs",
            "last_contact_at",
            "back_at",
        )
    )
