"""Run a single job, e.g. ``python -m fleetsift --feeds FEEDS --warehouse WAREHOUSE reconcile``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from fleetsift.context import JobContext
from fleetsift.functions.times import parse_day
from fleetsift.normalize.events import EVENT_LOG_SPECS
from fleetsift.plans import (
    exports,
    inventory,
    logs,
    reconcile,
    runs,
    scanner,
    scores,
    tasks,
    views,
)
from fleetsift.plans.deadlines import audit_deadlines
from fleetsift.session import session_builder
from fleetsift.settings import Settings
from fleetsift.sources.csv_reports import write_report
from fleetsift.sources.feeds import Feeds
from fleetsift.sources.responses import ResponseFeeds
from fleetsift.streaming.ingest import IncidentIngest, TaskIngest
from fleetsift.streaming.live import LIVE_TABLE_JOBS

FEED_SOURCES = {"parquet": Feeds, "responses": ResponseFeeds}
EVENT_LOGS = {spec.name: spec for spec in EVENT_LOG_SPECS}
STREAMING_JOBS = {
    job.name: job for job in (IncidentIngest, TaskIngest, *LIVE_TABLE_JOBS)
}

# Jobs that take no options.
NO_ARG_JOBS = {
    "reconcile": reconcile.reconcile_feeds,
    "backfill-history": reconcile.backfill_history,
    "delete-unreported-assets": scanner.delete_unreported_assets,
    "quarantine-orphans": scanner.quarantine_orphans,
    "audit-reboots": tasks.audit_reboots,
    "rebuild-cursors": logs.rebuild_cursors,
}


def _run_sync(context: JobContext, args: Namespace) -> None:
    """Initialize the warehouse on the first run, and sync its logs incrementally on later runs."""
    runs.raise_on_failures(runs.sync(context, args.lookback_months))


def _run_refresh(context: JobContext, args: Namespace) -> None:
    """Refresh the snapshot tables and waiting tasks, or run the named reports."""
    report_names = (
        list(runs.REPORTS) if args.all else args.report or runs.DEFAULT_REFRESH_REPORTS
    )
    runs.raise_on_failures(runs.scheduled_refresh(context, report_names))


def _run_resume_endpoints(context: JobContext, _: Namespace) -> None:
    """Add the endpoints that have landed since an incomplete host list was loaded."""
    inventory.resume_endpoints(context)


def _run_scanner_sync(context: JobContext, _: Namespace) -> None:
    """Merge the scanner's new polls and show what is stored."""
    scanner.scanner_sync(context).show()


def _run_event_log_sync(context: JobContext, args: Namespace) -> None:
    """Sync one event log, or load a date range into it."""
    logs.sync_log(context, EVENT_LOGS[args.name], args.start, args.end)


def _run_backfill(context: JobContext, args: Namespace) -> None:
    """Backfill the incidents between two dates and show the totals for each 30-day slice."""
    logs.backfill_incidents(context, args.start, args.end).orderBy("slice_no").show(
        1000
    )


def _run_delete_tasks(context: JobContext, args: Namespace) -> None:
    """Delete recent waiting tasks, or one automation's tasks, so that they are re-fetched."""
    if args.automation is None:
        tasks.delete_waiting_tasks(context, args.created_after)
    else:
        tasks.delete_automation_tasks(context, args.created_after, args.automation)


def _run_load_scores(context: JobContext, args: Namespace) -> None:
    """Load exploit scores from their feed, or from a folder of gzip files."""
    scores.load_exploit_scores(context, args.files)


def _run_export(context: JobContext, args: Namespace) -> None:
    """Export the named CSV reports, or by default the ten reports for an external BI tool."""
    if "software" in args.names:
        exports.export_software(context)
    names = set(args.names) - {"software"} if args.names else None
    exports.export_reports(context, names, args.compression)


def _run_report(context: JobContext, args: Namespace) -> None:
    """Show standard reports from the stored tables, or write them as CSV."""
    for name, report_df in views.select(
        context, args.name or views.STANDARD_REPORTS
    ).items():
        print(name)
        _show_or_write_csv(report_df, args.csv and f"{args.csv}/{name}")


def _run_deadlines(context: JobContext, args: Namespace) -> None:
    """Store the exposures that missed their deadline, and show or write the totals."""
    _show_or_write_csv(audit_deadlines(context), args.csv)


def _show_or_write_csv(df: DataFrame, csv_dir: str | None) -> None:
    if csv_dir:
        write_report(df.write, csv_dir)
    else:
        df.show(truncate=False)


def _stream(context: JobContext, args: Namespace) -> None:
    """Run a streaming job until it has caught up, or indefinitely at a trigger interval."""
    STREAMING_JOBS[args.name](context, args.files_per_batch).start(
        args.every
    ).awaitTermination()


def _run_sql(context: JobContext, args: Namespace) -> None:
    """Query the tables and views, and show the first rows or write the full result as CSV."""
    views.publish_temp_views(context)
    _show_or_write_csv(context.spark.sql(args.statement), args.csv)


def _run_list_superseded(context: JobContext, _: Namespace) -> None:
    """Print the folders of old table versions, for a retention job to remove."""
    for path in context.warehouse.superseded():
        print(path)


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fleetsift", description="Run one job of the warehouse."
    )
    parser.add_argument(
        "--feeds", required=True, help="the folder in which the feeds land"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--source", choices=FEED_SOURCES, default="parquet", help="the feeds' format"
    )
    parser.add_argument(
        "--as-of", type=_parse_utc_time, help="run as at this UTC time, not now"
    )
    parser.add_argument("--settings", type=Path, help="a TOML file with business rules")
    parser.add_argument(
        "--database", help="a metastore database for the tables and views"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, handler: Callable[[JobContext, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_job("sync", _run_sync).add_argument(
        "--lookback-months", type=int, choices=runs.LOOKBACK_MONTHS, default=6
    )
    subparser = add_job("refresh", _run_refresh)
    subparser.add_argument("--report", action="append", choices=runs.REPORTS)
    subparser.add_argument("--all", action="store_true")
    add_job("resume-endpoints", _run_resume_endpoints)
    add_job("scanner", _run_scanner_sync)
    subparser = add_job("log", _run_event_log_sync)
    subparser.add_argument("name", choices=EVENT_LOGS)
    subparser.add_argument("--start", type=parse_day)
    subparser.add_argument("--end", type=parse_day)
    subparser = add_job("backfill", _run_backfill)
    subparser.add_argument("start")
    subparser.add_argument("end")
    subparser = add_job("delete-tasks", _run_delete_tasks)
    subparser.add_argument("created_after", type=_parse_utc_time)
    subparser.add_argument("--automation", type=int)
    add_job("scores", _run_load_scores).add_argument("--files")
    export_parser = add_job("export", _run_export)
    export_parser.add_argument("names", nargs="*")
    export_parser.add_argument(
        "--compression", choices=["gzip", "none"], default="gzip"
    )
    subparser = add_job("report", _run_report)
    subparser.add_argument("--name", action="append", choices=views.STANDARD_REPORTS)
    subparser.add_argument("--csv", help="a folder in which each report gets a new one")
    add_job("deadlines", _run_deadlines).add_argument(
        "--csv", help="a new folder for the totals"
    )
    subparser = add_job("stream", _stream)
    subparser.add_argument("name", choices=STREAMING_JOBS)
    subparser.add_argument("--every", help='an interval such as "4 hours"')
    subparser.add_argument("--files-per-batch", type=int)
    subparser = add_job("sql", _run_sql)
    subparser.add_argument("statement")
    subparser.add_argument("--csv", help="a new folder for the result")
    add_job("list-superseded", _run_list_superseded)
    for name, job_fn in NO_ARG_JOBS.items():
        subparser = subparsers.add_parser(name, help=job_fn.__doc__.splitlines()[0])
        subparser.set_defaults(run=lambda context, _, job_fn=job_fn: job_fn(context))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetsift").setLevel(logging.INFO)
    settings = (
        Settings.from_toml(args.settings.read_text()) if args.settings else Settings()
    )
    spark = session_builder().getOrCreate()
    context = JobContext.open(
        spark, args.feeds, args.warehouse, settings, FEED_SOURCES[args.source]
    )
    try:
        args.run(context.at(args.as_of) if args.as_of else context, args)
    finally:
        if args.database:
            views.publish_persistent_views(context, args.database)
