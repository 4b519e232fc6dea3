"""Parquet tables with three write modes: full overwrite, partition overwrite and append by key.

Each table has a declared schema and reads as empty until it is first written. A table supports a
single writer and any number of concurrent readers.
"""

import math
import re
import secrets
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetsift.functions.times import (
    first_of_month,
    trunc_to_month,
    trunc_nanos_to_month,
    time_literal,
)
from fleetsift.operators.dedupe import deduplicate_by_arrival
from fleetsift.operators.joins import (
    MAX_GRID_TASKS,
    TASKS_PER_CELL,
    get_shuffle_parallelism,
)
from fleetsift.operators.merges import filter_new_keys
from fleetsift.schema import Schema, to_ddl, create_empty_df, create_null_row_df
from fleetsift.sources.csv_reports import read_report, write_report
from fleetsift.storage import folders
from fleetsift.storage.positions import PositionCheckpoint, ReadPosition

EMPTIED_MARKER = "_emptied"

# Target rows per hash slice of a log's monthly partition, small enough to sort in a task's memory.
SLICE_ROWS = 250_000

# Hash buckets per month used to detect skew. A hot key shows up as an oversized bucket.
_NUM_BUCKETS = 256

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_FOLDER_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Table:
    """A directory of files that are always read with the declared schema."""

    spark: SparkSession
    path: str
    schema: Schema
    after_write: Callable[["Table"], None] = field(default=lambda _: None, kw_only=True)

    def add_columns(self, columns: Schema) -> Self:
        """Return a copy with any missing columns added. They read as null for existing rows."""
        for name, data_type in columns.items():
            if self.schema.get(name, data_type) != data_type:
                raise ValueError(
                    f"{name} is {self.schema[name]} in {self.path}, not {data_type}"
                )
        return replace(self, schema={**self.schema, **columns})


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A versioned table that is fully overwritten on each write.

    Each write creates a new version directory, and readers use the latest one with a ``_SUCCESS``
    marker. A write can therefore read the table it replaces, and an interrupted write leaves the
    previous version current. Old versions are never deleted here, as readers may still use them.
    """

    def exists(self) -> bool:
        return self.location() is not None

    def location(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        for version in reversed(self._versions()):
            if folders.exists(self.spark, f"{self.path}/{version}/_SUCCESS"):
                return f"{self.path}/{version}"
        return None

    def superseded(self) -> list[str]:
        """Return the version paths before the current one. Later ones may be in-progress writes."""
        current_path = self.location() or ""
        version_paths = (f"{self.path}/{version}" for version in self._versions())
        return [folder for folder in version_paths if folder < current_path]

    def position(self) -> ReadPosition | None:
        """Return the feed read position saved with the current version."""
        location = self.location()
        return self._cursor(location).load() if location else None

    def read(self) -> DataFrame:
        location = self.location()
        return (
            self._read(location)
            if location
            else create_empty_df(self.spark, self.schema)
        )

    def overwrite(self, rows: DataFrame, position: ReadPosition | None = None) -> None:
        """Overwrite the table, committing ``position`` atomically with the data."""
        next_version = (
            max((int(version[1:]) for version in self._versions()), default=0) + 1
        )
        folder = f"{self.path}/v{next_version:08d}"
        if position is not None:
            self._cursor(folder).save(position)
        writer = (
            rows.select(*self.schema)
            .write.mode("append")
            .options(**_SUCCESS_MARKER_OPTIONS)
        )
        self._write(writer, folder)
        self.after_write(self)

    def advance(self, position: ReadPosition) -> None:
        """Advance the current version's read position without rewriting its data."""
        self._cursor(self.location()).save(position)

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(folder)

    def _write(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder)

    def _versions(self) -> list[str]:
        return list(
            filter(
                _VERSION_FOLDER_PATTERN.fullmatch,
                folders.list_child_names(self.spark, self.path),
            )
        )

    def _cursor(self, folder: str) -> PositionCheckpoint:
        return PositionCheckpoint(self.spark, f"{folder}/_position.json")


@dataclass(frozen=True)
class CsvReport(SnapshotTable):
    """A snapshot table stored as CSV for external tools.

    ``compression`` applies only to writes. Reads infer the codec from the file extension.
    """

    compression: str = "none"

    def _read(self, folder: str) -> DataFrame:
        return read_report(self.spark, folder, self.schema)

    def _write(self, writer: DataFrameWriter, folder: str) -> None:
        write_report(writer, folder, self.compression)


@dataclass(frozen=True)
class DatePartitionedTable(Table):
    """A table partitioned by a date column and loaded with dynamic partition overwrite."""

    date_column: str

    @property
    def stored_schema(self) -> Schema:
        return {**self.schema, EMPTIED_MARKER: "boolean", self.date_column: "date"}

    def dates(self) -> list[date]:
        prefix = f"{self.date_column}="
        names = folders.list_child_names(self.spark, self.path)
        return [
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        ]

    def exists(self) -> bool:
        return bool(self.dates())

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only ``dates``, without listing files in other partitions."""
        selected_dates = [day for day in self.dates() if dates is None or day in dates]
        if not selected_dates:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.stored_schema)).option(
            "basePath", self.path
        )
        df = reader.parquet(*map(self._folder, selected_dates))
        return df.filter(F.isnull(EMPTIED_MARKER)).select(*self.schema)

    def replace_dates(self, rows: DataFrame, dates: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``dates``."""
        files_before = {day: self._files(day) for day in dates}
        self._replace(self._dated(rows))
        # Dynamic overwrite skips partitions with no new rows, so clear those with a tombstone row.
        stale_dates = [
            day
            for day, files in files_before.items()
            if files and files == self._files(day)
        ]
        if stale_dates:
            tombstone_cols = {
                EMPTIED_MARKER: F.lit(True),
                self.date_column: F.explode(F.lit(stale_dates)),
            }
            self._replace(
                create_null_row_df(self.spark, self.schema).withColumns(tombstone_cols)
            )

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _files(self, day: date) -> list[str]:
        return folders.list_child_names(self.spark, self._folder(day))

    def _replace(self, rows: DataFrame) -> None:
        # Rebalance to avoid one small file per task and date. Spark still splits large partitions.
        self._write(rows.hint("rebalance", self.date_column), "overwrite")

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        # Use a random attempt ID, or Hadoop would also commit leftover output from a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(self.date_column).parquet(self.path)
        self.after_write(self)


class MonthStats(NamedTuple):
    """One month's incoming row count, earliest time and skew (largest bucket size minus mean)."""

    start: date | None
    size: int
    earliest: datetime | int | None
    excess: float


@dataclass(frozen=True, kw_only=True)
class LogTable(DatePartitionedTable):
    """An append-only table with unique keys, partitioned by month.

    The first key column, a timestamp or epoch nanoseconds, determines the partition. Duplicate keys
    therefore always fall in the same partition, and a load reads only the months it affects.
    """

    keys: tuple[str, ...]
    date_column: str = "month"

    @property
    def month(self) -> Column:
        """The expression that computes a row's partition value."""
        time_col = F.col(self.keys[0])
        return (
            trunc_nanos_to_month(time_col)
            if self.schema[self.keys[0]] == "bigint"
            else trunc_to_month(time_col)
        )

    def read_from(self, min_key: int) -> DataFrame:
        """Read rows at or after a nanosecond key, without listing files in earlier partitions."""
        df = self.read(
            [month for month in self.dates() if month >= first_of_month(min_key)]
        )
        return df.filter(F.col(self.keys[0]) >= min_key)

    def append_new(
        self, incoming_df: DataFrame, month_stats: Sequence[MonthStats] | None = None
    ) -> None:
        """Append the first row by ``seq`` for each key that is not already in the table.

        Existing rows never change, so the load is idempotent and safe to retry if interrupted.
        Pass ``month_stats`` from ``compute_month_stats`` to avoid an extra scan of the input.
        """
        if month_stats is None:
            month_stats = compute_month_stats(incoming_df, [(self, F.lit(True))])[
                self.path
            ]
        if not month_stats:
            return
        df = incoming_df
        if any(stats.excess > SLICE_ROWS for stats in month_stats):
            # Deduplicating first costs a shuffle, but stops a hot key from skewing a single slice.
            df = deduplicate_by_arrival(df, *self.keys)
        dated_stats = [stats for stats in month_stats if stats.start]
        if self.exists():
            earliest = min((stats.earliest for stats in dated_stats), default=None)
            lower_bound = (
                time_literal(earliest) if isinstance(earliest, datetime) else earliest
            )
            existing_df = self.read([stats.start for stats in dated_stats]).filter(
                F.col(self.keys[0]) >= lower_bound
            )
            df = filter_new_keys(
                existing_df, df, self.keys, sum(stats.size for stats in month_stats)
            )
        slice_counts = {
            stats.start: math.ceil(stats.size / SLICE_ROWS) for stats in dated_stats
        }
        self._write(self._first_in_slices(df, slice_counts), "append")

    def _first_in_slices(
        self, df: DataFrame, slice_counts: dict[date, int]
    ) -> DataFrame:
        """Keep the first row per key, using one shuffle for both deduplication and file layout."""
        month = F.col(self.date_column)
        slice_count_map = F.create_map(
            *(F.lit(value) for entry in slice_counts.items() for value in entry)
        )
        num_slices = (
            F.coalesce(slice_count_map[month], F.lit(1)) if slice_counts else F.lit(1)
        )
        max_partitions = max(get_shuffle_parallelism(self.spark), MAX_GRID_TASKS)
        num_partitions = min(
            TASKS_PER_CELL * sum(slice_counts.values()), max_partitions
        )
        repartitioned_df = (
            df.withColumn(self.date_column, self.month)
            .withColumn("_slice", F.pmod(F.xxhash64(*self.keys), num_slices))
            .repartition(max(num_partitions, 1), month, "_slice")
        )
        deduplicated_df = deduplicate_by_arrival(
            repartitioned_df, self.date_column, "_slice", *self.keys
        )
        return deduplicated_df.select(*self.schema, month)

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema, self.month.alias(self.date_column))


def compute_month_stats(
    rows: DataFrame, routes: Sequence[tuple[LogTable, Column]]
) -> dict[str, list[MonthStats]]:
    """Compute monthly statistics of incoming rows for several log tables, keyed by table path.

    The input is scanned once. ``routes`` pairs each table with the predicate that selects its rows.
    The predicates must be mutually exclusive.
    """
    logs = [log for log, _ in routes]
    min_time_aggs = [
        F.min(time_col).alias(time_col)
        for time_col in sorted({log.keys[0] for log in logs})
    ]

    def build_routed_column(get_value: Callable[[LogTable], Column | int]) -> Column:
        return F.coalesce(
            *(F.when(predicate, get_value(log)) for log, predicate in routes)
        )

    bucket_stats_df = (
        rows.filter(reduce(or_, (predicate for _, predicate in routes)))
        .groupBy(
            build_routed_column(logs.index).alias("log"),
            build_routed_column(lambda log: log.month).alias("start"),
            build_routed_column(
                lambda log: F.pmod(F.xxhash64(*log.keys), F.lit(_NUM_BUCKETS))
            ).alias("lot"),
        )
        .agg(F.count("*").alias("size"), *min_time_aggs)
    )
    skew = (F.max("size") - F.sum("size") / _NUM_BUCKETS).alias("excess")
    month_stats_df = bucket_stats_df.groupBy("log", "start").agg(
        F.sum("size").alias("size"), skew, *min_time_aggs
    )
    stats_by_path = {log.path: [] for log in logs}
    for row in month_stats_df.collect():
        log = logs[row.log]
        stats_by_path[log.path].append(
            MonthStats(row.start, row.size, row[log.keys[0]], row.excess)
        )
    return stats_by_path
