"""Dependencies shared by every job: the input feeds, the output warehouse and the settings."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import SparkSession

from fleetsift.settings import Settings
from fleetsift.sources.feeds import Feeds
from fleetsift.storage.warehouse import Warehouse


@dataclass(frozen=True)
class JobContext:
    feeds: Feeds
    warehouse: Warehouse
    settings: Settings

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        feeds_path: str,
        warehouse_path: str,
        settings: Settings | None = None,
        feeds_cls: type[Feeds] = Feeds,
    ) -> "JobContext":
        """Create a context for Parquet feeds or another ``feeds_cls`` such as ``ResponseFeeds``."""
        feeds = feeds_cls(spark, feeds_path)
        warehouse = Warehouse(spark, warehouse_path)
        return cls(feeds, warehouse, settings or Settings())

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    def at(self, as_of: datetime) -> "JobContext":
        """Return a point-in-time context that reads only the polls made up to ``as_of``."""
        return replace(
            self,
            feeds=replace(self.feeds, polled_until=as_of),
            settings=replace(self.settings, as_of=as_of),
        )
