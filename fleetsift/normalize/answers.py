"""Normalize the paginated, per-endpoint feeds: open vulnerabilities and pending patches.

A page is valid if it has a ``total_count``. An endpoint's response in a poll consists of the latest
valid page for each offset. If there is no valid page at offset 0, the response is missing, which
is not the same as an empty response.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.normalize.rejects import (
    WHOLE_ROW_POSITION,
    to_rejects,
    missing_field_reason,
    all_not_null,
)
from fleetsift.operators.joins import lookup
from fleetsift.schema import Schema
from fleetsift.settings import Settings

RESPONSE_KEY = ["endpoint_hash", "run_at"]


def _filter_valid_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.isnotnull("total_count"))


def get_responses(pages: DataFrame) -> DataFrame:
    """Return one row per response, with the ``total_count`` reported by its first page."""
    first_pages = _filter_valid_pages(pages).filter(F.col("page_offset") == 0)
    return first_pages.groupBy(*RESPONSE_KEY).agg(
        F.max_by("total_count", "seq").alias("total_count")
    )


def get_response_pages(
    pages: DataFrame, responses: DataFrame | None = None
) -> DataFrame:
    """Return the pages of the given ``responses`` (default: all), joined with their extra columns.

    Pages are selected using only their header columns, so the large record arrays go through a
    single join, on the unique ``seq``.
    """
    responses = (
        get_responses(pages).select(*RESPONSE_KEY) if responses is None else responses
    )
    latest_fetches = (
        _filter_valid_pages(pages)
        .groupBy(*RESPONSE_KEY, "page_offset")
        .agg(F.max("seq").alias("seq"))
    )
    selected_fetches = lookup(latest_fetches, responses, RESPONSE_KEY).drop(
        *RESPONSE_KEY, "page_offset"
    )
    return pages.join(
        selected_fetches,
        "seq",
        "left_semi" if selected_fetches.columns == ["seq"] else "inner",
    )


@dataclass(frozen=True)
class PagedFeedSpec:
    """Specification for flattening a paginated feed into a table.

    Attributes:
        records: Name of the array column that holds a page's records.
        required: Record fields that must be non-null; otherwise the record is quarantined.
        derive: Adds the ``schema`` columns to rows holding a page header and a single ``record``.
    """

    name: str
    feed: str
    records: str
    required: tuple[str, ...]
    schema: Schema
    derive: Callable[[DataFrame, Settings], DataFrame]

    def rows(self, pages: DataFrame, settings: Settings) -> DataFrame:
        """Return one flattened row per complete record in every response, keeping duplicates."""
        return self.flatten(get_response_pages(pages), settings).select(*self.schema)

    def flatten(self, response_pages: DataFrame, settings: Settings) -> DataFrame:
        """Flatten the complete records from ``get_response_pages``, keeping the page columns."""
        return self.derive(
            self._records(response_pages).filter(all_not_null(self._required)), settings
        )

    def record_keys(
        self, pages: DataFrame, responses: DataFrame | None = None
    ) -> DataFrame:
        """Return the complete records from ``get_response_pages``, reading only required fields."""
        response_pages = get_response_pages(
            pages.withColumn(self.records, self._complete_keys()), responses
        )
        return response_pages.select("*", F.inline(self.records)).drop(self.records)

    def sized_answers(self, pages: DataFrame) -> DataFrame:
        """Return each response with its actual ``row_count``, computed without flattening."""
        record_count = F.coalesce(F.array_size(self._complete_keys()), F.lit(0))
        reported_total = F.when(F.col("page_offset") == 0, F.col("total_count"))
        return (
            _filter_valid_pages(pages)
            .select(
                *RESPONSE_KEY,
                "page_offset",
                "seq",
                reported_total.alias("total"),
                record_count.alias("size"),
            )
            .groupBy(*RESPONSE_KEY, "page_offset")
            .agg(
                F.max_by("total", "seq").alias("total"),
                F.max_by("size", "seq").alias("size"),
            )
            .groupBy(*RESPONSE_KEY)
            .agg(F.max("total").alias("total_count"), F.sum("size").alias("row_count"))
            .filter(F.isnotnull("total_count"))
        )

    def rejects(self, pages: DataFrame) -> DataFrame:
        """Return rejects for failed pages and for incomplete records in any valid page."""
        is_failed = F.isnull("total_count")
        records = F.when(is_failed, F.array(F.lit(None))).otherwise(F.col(self.records))
        invalid_records = self._records(pages.withColumn(self.records, records)).filter(
            ~all_not_null(self._required)
        )
        position = F.when(is_failed, WHOLE_ROW_POSITION).otherwise(F.col("position"))
        reason = F.when(is_failed, "failed fetch").otherwise(
            missing_field_reason(self._required)
        )
        return to_rejects(invalid_records.withColumn("position", position), reason)

    @property
    def _required(self) -> list[str]:
        return [f"record.{name}" for name in self.required]

    def _complete_keys(self) -> Column:
        paths = {
            path.rpartition(".")[2]: f"{self.records}.{path}" for path in self.required
        }
        keys = F.arrays_zip(*(F.col(path).alias(name) for name, path in paths.items()))
        return F.filter(keys, lambda key: all_not_null([key[name] for name in paths]))

    def _records(self, pages: DataFrame) -> DataFrame:
        exploded_records = F.posexplode(self.records).alias("position", "record")
        return pages.select("*", exploded_records).drop(self.records)
