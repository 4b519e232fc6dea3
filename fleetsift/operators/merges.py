"""Pure functions that merge a batch into a target table's rows and return the new table contents."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.operators.joins import lookup

# Maximum number of batch keys to broadcast, which amounts to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_new_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Return the batch rows whose key is not in ``target``.

    If the batch is small and its keys are fixed-width, they are broadcast and ``target`` is only
    scanned. Otherwise both sides are shuffled.
    """
    keys = list(keys)
    existing_keys = target.select(*keys)
    if (
        batch_size <= MAX_BROADCAST_KEYS
        and "string" not in dict(existing_keys.dtypes).values()
    ):
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(batch.select(*keys)), keys, "left_semi")
        )
    return batch.join(existing_keys, keys, "left_anti")


def merge_latest_versions(
    target: DataFrame, batch: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Merge two DataFrames with unique keys, keeping each key's row with the higher ``version_col``."""
    old, new = target.alias("old"), batch.alias("new")
    keys_match = F.col(f"old.{key}") == F.col(f"new.{key}")
    is_newer = F.col(f"new.{version_col}") > F.col(f"old.{version_col}")
    unchanged = old.join(new, keys_match & is_newer, "left_anti")
    return unchanged.unionByName(new.join(old, keys_match & ~is_newer, "left_anti"))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """Insert rows with new keys and overwrite existing rows, even with null values.

    The batch has the target's schema, with ``run_at`` and ``seq`` in place of ``created_at`` and
    ``updated_at``, and may span several polls. A key's earliest row sets ``created_at`` and the
    ``keep_first`` columns; its latest row sets the rest. Replaying any poll is idempotent.
    """
    run_at = F.col("run_at")
    versions = batch.withColumns(
        {"created_at": run_at, "updated_at": run_at}
    ).unionByName(target, allowMissingColumns=True)
    earliest_cols = ["created_at", "seq", *keep_first]
    latest_cols = ["updated_at", "seq"]
    latest_cols += [
        name
        for name in target.columns
        if name not in (*keys, *earliest_cols, *latest_cols)
    ]
    merged = (
        versions.select(
            *keys,
            F.struct(*earliest_cols).alias("_first"),
            F.struct(*latest_cols).alias("_last"),
        )
        .groupBy(*keys)
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    )
    return merged.select(*keys, "_first.*", "_last.*").select(*target.columns)


def update_matching(
    target: DataFrame, updates: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Overwrite target rows that match on ``key``, even with null values. Never insert rows.

    ``updates`` must have one row per key. The ``keep`` columns retain their existing values.
    """
    update_cols = [name for name in target.columns if name not in (key, *keep)]
    joined = target.join(
        updates.select(key, F.struct(*update_cols).alias("_update")), key, "left"
    )
    merged_values = F.when(F.isnotnull("_update"), F.col("_update")).otherwise(
        F.struct(*update_cols)
    )
    updated = joined.select(key, *keep, merged_values.alias("_chosen")).select(
        key, *keep, "_chosen.*"
    )
    return updated.select(*target.columns)


def replace_groups(
    target: DataFrame, group_keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace the target rows of each key in ``group_keys`` with its ``new_rows``, which may be none."""
    unchanged = lookup(target, group_keys, group_keys.columns, "left_anti")
    return unchanged.unionByName(new_rows).select(*target.columns)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows matching ``condition``. As in SQL, rows where it is null are kept."""
    return target.filter(~F.coalesce(condition, F.lit(False)))
