"""The two join keys used to match hostnames across feeds, and business group assignment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsift.settings import Settings

UNKNOWN_HOST_KEY = "UNKNOWN"


def short_hostname(name: Column) -> Column:
    """Return the uppercased text before the first dot, without trimming whitespace."""
    return F.upper(F.substring_index(name, ".", 1))


def host_key(name: Column) -> Column:
    """Return the join key for reconciling findings. Null and empty names share a single key."""
    return F.when(name != "", short_hostname(name)).otherwise(UNKNOWN_HOST_KEY)


def unified_asset_id(name: Column, fallback: Column) -> Column:
    """Return the join key for comparing inventories. Unlike ``host_key``, it keeps the domain."""
    return F.lower(F.trim(F.coalesce(name, fallback, F.lit("unknown"))))


def business_group(key: Column, settings: Settings) -> Column:
    """Return the first group keyword that an uppercased host key contains, or the default group."""
    matches = (
        F.when(key.contains(keyword), keyword) for keyword in settings.group_keywords
    )
    return F.coalesce(*matches, F.lit(settings.default_group))
