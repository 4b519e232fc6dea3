"""Time interval operators: sessionization and minimum over a look-ahead window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.functions.times import floor_div
from fleetsift.operators.joins import lookup
from fleetsift.operators.ordered import MIN, KeyOrder


def with_session_start(
    df: DataFrame, key: str, time_col: str, gap: int, output_col: str
) -> DataFrame:
    """Add each row's session start time. Inactivity longer than ``gap`` ends a session.

    Rows in the same time bucket of width ``gap`` always share a session, so the window function
    scans only one row per bucket, even for a hot key.
    """
    bucketed = df.withColumn("_slot", floor_div(F.col(time_col), gap))
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("first") - gap <= F.lag("last").over(window)
    session_starts = (
        bucketed.groupBy(key, "_slot")
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn(output_col, F.when(is_same_session, None).otherwise(F.col("first")))
        .select(key, "_slot", F.max(output_col).over(window).alias(output_col))
    )
    return lookup(bucketed, session_starts, [key, "_slot"]).drop("_slot")


def with_min_in_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    value_col: str,
) -> DataFrame:
    """Add to each probe row the minimum ``value_col`` of its key's events in ``[time, time + width]``.

    Both bounds are inclusive, and the result is null if no event matches. A range join would pair
    each probe with every matching event. Instead, time is bucketed into blocks of ``width``, so the
    window spans the rest of the probe's block and the start of the next. Shifting a copy of the
    events back by one block lets both parts be computed as running minima.
    """
    block_events = events.select(*keys, time_col, F.col(value_col).alias("_here"))
    shifted_events = events.select(
        *keys,
        (F.col(time_col) - width).alias(time_col),
        F.col(value_col).alias("_next")
    )
    combined = (
        probes.withColumn("_is_probe", F.lit(True))
        .unionByName(block_events, allowMissingColumns=True)
        .unionByName(shifted_events, allowMissingColumns=True)
        .withColumn("_block", floor_div(F.col(time_col), width))
    )
    block_order = KeyOrder.of(combined, [*keys, "_block"], [time_col])
    combined = block_order.running(
        combined, "_here", MIN, F.col("_here"), backwards=True
    )
    combined = block_order.running(combined, "_next", MIN, F.col("_next"))
    return combined.filter("_is_probe").select(
        *probes.columns, F.least("_here", "_next").alias(value_col)
    )
