"""Persistent, deduplicated log of the events that a streaming job has seen."""

import json
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.storage import folders
from fleetsift.storage.tables import LogTable

_UNBOUNDED_TIME_RANGE = (-math.inf, math.inf)


@dataclass(frozen=True)
class EventLedger:
    """Stores the first delivery of each event, with its ``seq``, for range queries on ``time``.

    The log is partitioned by the month of the event key, which may differ from the month of
    ``time``. To allow partition pruning, a small metadata file tracks each partition's min and max
    time, and queries list only overlapping partitions. Without the file, all partitions are read.
    """

    log: LogTable
    time: str

    def add(self, batch: DataFrame) -> DataFrame:
        """Append a batch and return the events that were first delivered in it.

        These are identified by sequence number, so replaying a batch returns the same events.
        """
        min_max_aggs = [
            agg_fn(name) for name in (self.time, "seq") for agg_fn in (F.min, F.max)
        ]
        partition_stats = batch.groupBy(self.log.month).agg(*min_max_aggs).collect()
        if not partition_stats:
            return self.log.read([])
        ranges = self._ranges()
        for month, batch_min, batch_max, *_ in partition_stats:
            stored_min, stored_max = ranges.get(month, (batch_min, batch_max))
            ranges[month] = min(batch_min, stored_min), max(batch_max, stored_max)
        ranges_json = json.dumps(
            {str(month): time_range for month, time_range in ranges.items()}
        )
        folders.write_text(self.log.spark, self._ranges_file, ranges_json)
        self.log.append_new(batch)
        months, _, _, min_seqs, max_seqs = zip(*partition_stats)
        return self.log.read(months).filter(
            F.col("seq").between(min(min_seqs), max(max_seqs))
        )

    def read(self) -> DataFrame:
        return self.log.read()

    def between(self, start: int, end: int = 2**63 - 1) -> DataFrame:
        """Return the events whose time is between ``start`` and ``end``, inclusive."""
        months = [
            month
            for month, (low, high) in self._ranges().items()
            if low <= end and high >= start
        ]
        return self.log.read(months).filter(F.col(self.time).between(start, end))

    @property
    def _ranges_file(self) -> str:
        return f"{self.log.path}/_times.json"

    def _ranges(self) -> dict[date, tuple[float, float]]:
        stored_ranges = json.loads(
            folders.read_text(self.log.spark, self._ranges_file) or "{}"
        )
        return {
            month: stored_ranges.get(str(month), _UNBOUNDED_TIME_RANGE)
            for month in self.log.dates()
        }
