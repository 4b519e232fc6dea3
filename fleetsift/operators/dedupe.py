"""Deduplication and top-N per key with explicit ordering; ``dropDuplicates`` keeps an arbitrary row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so the task for a hot key
    receives at most ``n`` of that key's rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are treated as equal."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_arrival(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, keeping the row that arrived first (lowest ``seq``)."""
    return first_per_key(df, keys, "seq")
