"""Shared query helpers: a fixed as-of time, a temporary warehouse and feed-backed tables."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetsift.context import JobContext
from fleetsift.normalize import scanner
from fleetsift.normalize.answers import RESPONSE_KEY, PagedFeedSpec, get_response_pages
from fleetsift.normalize.endpoints import normalize_endpoints
from fleetsift.normalize.events import INCIDENTS, TASKS, EventLogSpec
from fleetsift.normalize.groups import group_members
from fleetsift.normalize.scores import exploit_scores
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.reports import drift, vulnerabilities
from fleetsift.schema import create_empty_df
from fleetsift.settings import Settings
from fleetsift.sources.feeds import Feeds, get_latest_poll_rows
from fleetsift.sources.schemas import BRIEF_VULNERABILITY_PAGES_SCHEMA
from fleetsift.storage.folders import create_scratch_folder

AS_OF = datetime(2024, 1, 31)
SETTINGS = Settings(as_of=AS_OF)


def create_temp_context(spark: SparkSession, feeds_path: str) -> JobContext:
    """Create a job context with an empty temporary warehouse that lasts until Spark exits."""
    return JobContext.open(
        spark, feeds_path, create_scratch_folder(spark, "warehouse"), SETTINGS
    )


class FeedBackedTables:
    """Lazy DataFrames equivalent to the warehouse tables, computed directly from the feeds."""

    def __init__(self, spark: SparkSession, feeds_path: str):
        self.spark = spark
        self.feeds = Feeds(spark, feeds_path)

    def events(self, kind: EventLogSpec) -> DataFrame:
        return kind.events(self.feeds.read(kind.feed), SETTINGS)

    def reloads(self, kind: PagedFeedSpec, pages: DataFrame) -> DataFrame:
        """Return the response retained per endpoint when ``pages`` is loaded into an empty table."""
        endpoint_feed = self.feeds.read("agent_endpoints")
        listed_responses = drift.filter_listed_endpoints(
            kind.sized_answers(pages), endpoint_feed
        )
        empty_counts = drift.count_rows_per_endpoint(
            create_empty_df(self.spark, kind.schema)
        )
        return drift.reloads(listed_responses, empty_counts)

    @cached_property
    def vulnerability_pages(self) -> DataFrame:
        """Vulnerability pages without the summary field, which no report uses."""
        return self.feeds.read(VULNERABILITIES.feed, BRIEF_VULNERABILITY_PAGES_SCHEMA)

    @cached_property
    def recent_vulnerability_pages(self) -> DataFrame:
        return self.feeds.recent(VULNERABILITIES.feed, BRIEF_VULNERABILITY_PAGES_SCHEMA)

    @cached_property
    def newest_vulnerabilities(self) -> DataFrame:
        return VULNERABILITIES.rows(
            get_latest_poll_rows(self.recent_vulnerability_pages), SETTINGS
        )

    @cached_property
    def active_vulnerabilities(self) -> DataFrame:
        pages = self.vulnerability_pages
        retained_pages = get_response_pages(
            pages, self.reloads(VULNERABILITIES, pages).select(*RESPONSE_KEY)
        )
        return VULNERABILITIES.flatten(retained_pages, SETTINGS).select(
            *VULNERABILITIES.schema
        )

    @cached_property
    def endpoints(self) -> DataFrame:
        return normalize_endpoints(
            get_latest_poll_rows(self.feeds.recent("agent_endpoints"))
        )

    @cached_property
    def group_members(self) -> DataFrame:
        return group_members(self.feeds.read("endpoint_groups"), self.endpoints)

    @cached_property
    def incidents(self) -> DataFrame:
        return self.events(INCIDENTS)

    @cached_property
    def tasks(self) -> DataFrame:
        return self.events(TASKS)

    @cached_property
    def vulnerability_report(self) -> DataFrame:
        raw_report = vulnerabilities.build_raw_report(
            self.recent_vulnerability_pages, SETTINGS
        )
        return vulnerabilities.clean_report(raw_report)

    @cached_property
    def exploit_scores(self) -> DataFrame:
        return exploit_scores(self.feeds.read("score_lines"))

    @cached_property
    def scanner_assets(self) -> DataFrame:
        empty_target = create_empty_df(self.spark, scanner.SCANNER_ASSETS_SCHEMA)
        return scanner.merge_assets(empty_target, self.feeds.read("scanner_assets"))

    @cached_property
    def scanner_findings(self) -> DataFrame:
        empty_target = create_empty_df(self.spark, scanner.SCANNER_FINDINGS_SCHEMA)
        feed = self.feeds.read("scanner_findings")
        return scanner.merge_findings(empty_target, feed, self.scanner_assets)
