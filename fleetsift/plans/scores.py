"""Load the exploit score history."""

from pyspark.sql import functions as F

from fleetsift.concurrency import run_concurrently
from fleetsift.context import JobContext
from fleetsift.functions.times import time_literal
from fleetsift.normalize import scores
from fleetsift.schema import create_literal_df
from fleetsift.sources.score_files import read_score_files


def load_exploit_scores(context: JobContext, files_path: str | None = None) -> None:
    """Load scores from the ``score_lines`` feed, or from the gzip files under ``files_path``.

    A date partition is overwritten only if its download is newer than the stored one or has
    gained lines.
    """
    warehouse = context.warehouse
    spark = context.spark
    lines = (
        read_score_files(spark, files_path)
        if files_path
        else context.feeds.read("score_lines")
    )
    # Safe to collect: both DataFrames have one row per calendar date.
    loaded = {row.score_date: row for row in warehouse.score_downloads.read().collect()}
    pending = {
        row.score_date: row
        for row in scores.get_latest_downloads(lines).collect()
        if row.score_date not in loaded or row > loaded[row.score_date]
    }
    if loaded:
        latest_fetched_at = max(row.fetched_at for row in loaded.values())
        since = min([latest_fetched_at, *(row.fetched_at for row in pending.values())])
        lines = lines.filter(F.col("fetched_at") >= time_literal(since))

    def overwrite_pending_dates() -> None:
        if pending:
            pending_downloads = create_literal_df(
                spark, scores.SCORE_DOWNLOADS_SCHEMA, pending.values()
            )
            warehouse.exploit_scores.replace_dates(
                scores.exploit_scores(lines, pending_downloads), pending
            )
            all_downloads = create_literal_df(
                spark, scores.SCORE_DOWNLOADS_SCHEMA, (loaded | pending).values()
            )
            warehouse.score_downloads.overwrite(all_downloads)

    run_concurrently(
        spark,
        overwrite_pending_dates,
        lambda: warehouse.rejected_scores.append_new(scores.get_rejected_lines(lines)),
    )
