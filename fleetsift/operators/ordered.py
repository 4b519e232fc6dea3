"""Running aggregates and row numbers per key that stay parallel for hot keys.

A window function sends all rows of a key to one task. This module uses a bounded sample to detect
keys with more than one task's share of the rows and to range-partition them into slices. Each
slice is aggregated independently, then combined with the aggregate of the preceding slices.
Sampling only affects partitioning: results are exact for any choice of split points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

SAMPLES_PER_SLICE = 16
SLICES_PER_TASK = 2
MAX_SAMPLES = 65_536


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function paired with a function that combines two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MIN = MergeableAggregate(F.min, F.least)


@dataclass(frozen=True)
class KeyOrder:
    """A window partitioned by ``keys`` and ascending by ``order``, with split points for hot keys."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column | None = None
    hot_keys: Sequence[int] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "KeyOrder":
        """Compute the split points in a single pass that collects at most ``MAX_SAMPLES`` rows."""
        unsplit = cls(keys, order)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = min(
            num_partitions * SLICES_PER_TASK * SAMPLES_PER_SLICE, MAX_SAMPLES
        )
        sort_cols = ["_key", *order]
        # The lowest hash in each of `sample_size` buckets gives a uniform sample for any row count.
        sample = (
            df.select(unsplit._key_hash().alias("_key"), *order)
            .withColumn("_draw", F.xxhash64(*sort_cols))
            .groupBy(F.pmod("_draw", F.lit(sample_size)))
            .agg(*(F.min_by(name, "_draw").alias(name) for name in sort_cols))
            .select(*sort_cols)
        )
        sorted_sample = (
            sample.orderBy(*sort_cols)
            .limit(sample_size)
            .select("_key", F.to_json(F.struct(*sort_cols)))
        )
        split_rows = [
            row
            for _, key_rows in groupby(sorted_sample.collect(), key=lambda row: row[0])
            for row in list(key_rows)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        ]
        if not split_rows:
            return unsplit
        split_points_json = F.lit(
            "[" + ",".join(row_json for _, row_json in split_rows) + "]"
        )
        split_points = F.sort_array(
            F.from_json(split_points_json, ArrayType(sample.schema))
        )
        return cls(
            keys, order, split_points, sorted({key_hash for key_hash, _ in split_rows})
        )

    def running(
        self,
        df: DataFrame,
        output_col: str,
        agg: MergeableAggregate,
        value: Column,
        backwards: bool = False,
    ) -> DataFrame:
        """Add the running aggregate of ``value`` per key, up to the current row and including ties.

        With ``backwards``, aggregate from the current row to the key's last row instead.
        """
        direction = F.desc if backwards else F.asc
        order_by = [direction(column) for column in self.order]
        agg_expr = agg.aggregate(value)
        if self.cuts is None:
            return df.withColumn(
                output_col,
                agg_expr.over(Window.partitionBy(*self.keys).orderBy(*order_by)),
            )

        group_key = F.struct(*self.keys) if self.keys else F.lit(0)
        sliced = df.withColumns({"_group": group_key, "_slice": self._slice()})
        preceding_slices = (
            Window.partitionBy("_group")
            .orderBy(direction("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # At most two rows per split point, so this is safe to broadcast.
        prefix_aggregates = (
            sliced.filter(self._is_hot())
            .groupBy("_group", "_slice")
            .agg(agg_expr.alias("_carried"))
            .withColumn(
                "_carried", agg.aggregate(F.col("_carried")).over(preceding_slices)
            )
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*order_by)
        return (
            sliced.withColumn(output_col, agg_expr.over(slice_window))
            .join(F.broadcast(prefix_aggregates), ["_group", "_slice"], "left")
            .withColumn(output_col, agg.combine(F.col(output_col), F.col("_carried")))
            .drop("_group", "_slice", "_carried")
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number per key. The ordering must have no ties."""
        return self.running(df, output_col, SUM, F.lit(1))

    def _key_hash(self) -> Column:
        return F.xxhash64(F.lit(0), *self.keys)

    def _is_hot(self) -> Column:
        return self._key_hash().isin(list(self.hot_keys))

    def _slice(self) -> Column:
        """For a hot key, count the split points at or before the row using binary search."""
        sort_key = F.struct(self._key_hash().alias("_key"), *self.order)
        max_split_points = MAX_SAMPLES // SAMPLES_PER_SLICE
        strides = F.lit(
            [1 << bit for bit in reversed(range(max_split_points.bit_length()))]
        )

        def advance_index(index: Column, stride: Column) -> Column:
            can_advance = F.try_element_at(self.cuts, index + stride) <= sort_key
            return F.when(can_advance, index + stride).otherwise(index)

        return F.when(self._is_hot(), F.aggregate(strides, F.lit(0), advance_index))


def numbered(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ascending by ``order_by``. The ordering must have no ties."""
    sort_cols = {f"_order{index}": column for index, column in enumerate(order_by)}
    df = df.withColumns(sort_cols)
    return (
        KeyOrder.of(df, keys, list(sort_cols)).numbered(df, output_col).drop(*sort_cols)
    )
