"""Exact medians for groups that are too large for a single task.

Spark's ``median`` holds all of a group's values in one task's memory. This module first builds a
histogram to find the buckets containing the middle ranks, then ranks only their distinct values.
"""

from collections.abc import Sequence
from sys import float_info

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize

# Log-scale buckets are about 0.4% wide, so 6,000 of them span a millisecond to half a year.
BUCKETS_PER_LOG_UNIT = 256


def _contains_rank(rank_col: str) -> Column:
    """Check whether a 1-based rank is in the range ``(_before, _before + _count]``."""
    return (F.col(rank_col) - F.col("_before")).between(1, F.col("_count"))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per key, with the median of the non-negative ``value_col`` as ``output_col``.

    For an even count, the median is the mean of the two middle values. ``df`` is scanned twice.
    """
    bucketed = df.filter(F.isnotnull(value_col)).select(
        F.struct(*keys).alias("_group"),
        F.floor(F.log(F.col(value_col) + float_info.min) * BUCKETS_PER_LOG_UNIT).alias(
            "_range"
        ),
        value_col,
    )
    row_count = F.count("*").alias("_count")
    group_window = Window.partitionBy("_group")
    group_size = F.sum("_count").over(group_window)
    median_buckets = (
        bucketed.groupBy("_group", "_range")
        .agg(row_count)
        .withColumns(
            {
                "_before": F.sum("_count").over(group_window.orderBy("_range"))
                - F.col("_count"),
                "_lower": F.shiftright(group_size + 1, 1),
                "_upper": F.shiftright(group_size, 1) + 1,
            }
        )
        .filter(_contains_rank("_lower") | _contains_rank("_upper"))
        .drop("_count")
    )
    # Materialize so that Spark knows this side is small and doesn't broadcast the values instead.
    median_buckets = materialize(median_buckets, "middle-ranges")
    bucket_window = Window.partitionBy("_group", "_range").orderBy(value_col)
    ranked = (
        lookup(bucketed, median_buckets, ["_group", "_range"])
        .groupBy(*median_buckets.columns, value_col)
        .agg(row_count)
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_count").over(bucket_window) - F.col("_count"),
        )
    )
    lower, upper = (
        F.max(F.when(_contains_rank(rank_col), F.col(value_col)))
        for rank_col in ("_lower", "_upper")
    )
    medians = ranked.groupBy("_group").agg((lower / 2 + upper / 2).alias(output_col))
    return medians.select("_group.*", output_col)
