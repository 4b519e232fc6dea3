"""Row-count change detection for deciding which endpoints' vulnerabilities or patches to reload.

The check is cheap but misses changes that leave the count the same;
``vulnerabilities.detect_cve_changes`` shows what it misses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.text import fill_null
from fleetsift.normalize.answers import RESPONSE_KEY


def count_rows_per_endpoint(stored_df: DataFrame) -> DataFrame:
    """Count the rows (not distinct CVEs or patches) for each endpoint."""
    return stored_df.groupBy("endpoint_hash").agg(F.count("*").alias("stored_count"))


def filter_listed_endpoints(
    responses: DataFrame, endpoint_feed: DataFrame
) -> DataFrame:
    """Keep the responses whose endpoint is in the host list of the same poll."""
    return responses.join(
        endpoint_feed.select(*RESPONSE_KEY).distinct(), RESPONSE_KEY, "left_semi"
    )


def detect_count_drift(responses: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Find endpoints whose reported count in a single poll differs from the stored count."""
    counts = responses.join(stored_counts, "endpoint_hash", "left").select(
        "endpoint_hash",
        fill_null("stored_count", 0).alias("stored_count"),
        F.col("total_count").alias("source_count"),
    )
    return counts.filter(F.col("stored_count") != F.col("source_count"))


def reloads(response_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Return each endpoint's latest response that triggers a reload, across any number of polls.

    Whether a poll triggers a reload depends on the row count stored after the previous poll. This
    is resolved by folding over an array of counts with one entry per poll, so catching up on many
    polls rewrites the table only once. ``stored_count`` is the endpoint's count after the reload.
    """
    polls = F.sort_array(F.collect_list(F.struct("run_at", "total_count", "row_count")))
    initial_state = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("run_at"),
        fill_null("stored_count", 0).alias("row_count"),
    )

    def update_state(state: Column, response: Column) -> Column:
        count_changed = response["total_count"] != state["row_count"]
        return F.when(count_changed, response.dropFields("total_count")).otherwise(
            state
        )

    return (
        response_counts.groupBy("endpoint_hash")
        .agg(polls.alias("polls"))
        .join(stored_counts, "endpoint_hash", "left")
        .select(
            "endpoint_hash",
            F.aggregate("polls", initial_state, update_state).alias("last"),
        )
        .filter(F.isnotnull("last.run_at"))
        .select(
            "endpoint_hash",
            "last.run_at",
            F.col("last.row_count").alias("stored_count"),
        )
    )
