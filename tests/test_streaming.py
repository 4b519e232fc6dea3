"""Test that streaming jobs match batch results across micro-batch splits, restarts and replays."""

from dataclasses import replace
from datetime import datetime
from itertools import batched, combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from fleetsift.normalize.events import EVENT_LOG_SPECS
from fleetsift.plans import views
from fleetsift.plans.inventory import sync_endpoints
from fleetsift.queries.definitions import get_query_sql
from fleetsift.sources.feeds import Feeds
from fleetsift.storage.tables import DatePartitionedTable
from fleetsift.streaming.incidents import (
    ImpersonationBursts,
    IncidentWindows,
    OpenFindings,
)
from fleetsift.streaming.ingest import IncidentIngest, ingest_events
from fleetsift.streaming.tasks import PatchConfirmations, TaskProgress
from tests.compare import assert_matches_sql, rows, values
from tests.frames import count_rows_read
from tests.landing import (
    attempt,
    make_detection,
    endpoint,
    make_event,
    january,
    mitigation,
    make_task_event,
)

JOBS = {
    "stream_task_updates": TaskProgress,
    "stream_open_findings": OpenFindings,
    "stream_incident_windows": IncidentWindows,
    "stream_impersonation_bursts": ImpersonationBursts,
    "stream_patch_confirmation": PatchConfirmations,
}


def land_in_batches(landing, feeds_path: str) -> None:
    for feed, num_batches in (
        ("agent_endpoints", 1),
        ("incident_events", 3),
        ("task_events", 2),
    ):
        records = (
            pq.read_table(f"{feeds_path}/{feed}.parquet").sort_by("seq").to_pylist()
        )
        for batch in batched(records, len(records) // num_batches + 1):
            landing.land(feed, *batch)


@pytest.mark.parametrize("feeds", ["sample_feeds", "unruly_feeds"])
@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_crash_recovery(
    request, context, landing, name, feeds
):
    class CrashingJob(JOBS[name]):
        batches = 0

        def process(self, batch) -> None:
            super().process(batch)
            self.batches += 1
            if self.batches == 2:
                raise RuntimeError("stopped before the batch was committed")

    land_in_batches(landing, request.getfixturevalue(feeds))
    sync_endpoints(context)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        CrashingJob(context, files_per_batch=2).catch_up()
    assert_matches_sql(
        JOBS[name](context).catch_up(), get_query_sql(name), landing.path
    )


def test_batched_ingest_populates_event_logs_and_quarantine(
    context, landing, unruly_feeds
):
    land_in_batches(landing, unruly_feeds)
    index_df = ingest_events(context, files_per_batch=2)
    assert_matches_sql(index_df, get_query_sql("stream_event_ingest"), landing.path)
    invalid_df = context.feeds.read("task_events").filter(
        "task_id IS NULL OR endpoint_id IS NULL"
    )
    quarantined_seqs = values(context.warehouse.quarantine("tasks").read(), "seq")
    assert quarantined_seqs == sorted(set(values(invalid_df, "seq")))


def test_batch_is_scanned_once_for_counts_and_once_per_target_table(
    spark, context, landing
):
    events = (
        make_detection(january(1)),
        attempt(january(2)),
        make_detection(january(3), endpoint_id=None),
    )
    landing.land("incident_events", *events)
    batch_df = context.feeds.read("incident_events")
    num_target_tables = 3
    rows_read = count_rows_read(
        spark, lambda: IncidentIngest(context).process(batch_df)
    )
    assert rows_read == (1 + num_target_tables) * len(events)


def test_logs_sharing_a_feed_have_disjoint_event_types():
    for spec_a, spec_b in combinations(EVENT_LOG_SPECS, 2):
        if spec_a.feed == spec_b.feed:
            assert spec_a.event_types and spec_b.event_types
            assert set(spec_a.event_types).isdisjoint(spec_b.event_types)


def test_edge_case_rows_are_routed_to_log_or_quarantine_exactly_once(context, landing):
    job = IncidentIngest(context)
    june = datetime(2023, 6, 15)
    assert job.catch_up().isEmpty()
    same_key_events = (
        make_detection(june),
        mitigation(june),
        attempt(june),
        make_event("NewEndpoint", june),
    )
    null_key = make_detection(january(1), created_nano=None, seq=100)
    null_process = attempt(january(2), None, seq=101)
    unknown_type_events = make_event("Unheard", january(3)), make_event(
        None, january(4)
    )
    landing.land(
        "incident_events",
        *same_key_events,
        null_key,
        null_key,
        null_process,
        *unknown_type_events,
    )
    job.catch_up()
    null_endpoint = make_event("NewEndpoint", january(5), endpoint_id=None)
    landing.land(
        "incident_events", *same_key_events, null_endpoint, run_at=january(31, days=30)
    )
    job.catch_up()
    job.process(context.feeds.read("incident_events"))
    assert rows(job.read(), "log_name", "endpoint_id", "detail") == [
        ("asset_events", None, "NewEndpoint"),
        ("asset_events", 1, "NewEndpoint"),
        ("impersonation", 1, "ImpersonationAttempt"),
        ("incidents", 1, "DetectedVulnerability"),
    ]
    quarantine_dfs = (
        context.warehouse.quarantine(spec.name).read() for spec in job.kinds
    )
    assert [values(df, "seq") for df in quarantine_dfs] == [[100], [], [101]]


def test_late_mitigation_closes_only_earlier_detections(context, landing):
    def ingest_and_get_open_findings(*events) -> list[tuple]:
        landing.land("incident_events", *events)
        return rows(OpenFindings(context).catch_up(), "open_since", "detections")

    assert ingest_and_get_open_findings(
        make_detection(january(2)), make_detection(january(6))
    ) == [(january(2), 2)]
    assert ingest_and_get_open_findings(mitigation(january(4))) == [(january(6), 1)]
    assert ingest_and_get_open_findings(mitigation(january(9))) == []
    assert ingest_and_get_open_findings(make_detection(january(8))) == []


def test_late_attempt_merges_two_bursts(context, landing):
    def ingest_and_get_bursts(*minutes_and_processes) -> list[tuple]:
        attempts = (
            attempt(january(1, minutes=m), process)
            for m, process in minutes_and_processes
        )
        landing.land("incident_events", *attempts)
        return rows(ImpersonationBursts(context).catch_up(), "attempts", "processes")

    assert ingest_and_get_bursts((-45, "a"), (-20, "a"), (0, "a"), (60, "b")) == [
        (1, 1),
        (3, 1),
    ]
    assert ingest_and_get_bursts((30, "A"), (60, "repeat")) == [(5, 2)]


def test_late_confirmation_is_matched_to_succeeded_task(context, landing):
    landing.land("task_events", make_task_event(january(1), january(31), "Succeeded"))
    assert values(PatchConfirmations(context).catch_up(), "delay_hours") == [None]
    mitigation_times = (
        january(31, hours=72, milliseconds=offset_ms) for offset_ms in (0, 1)
    )
    landing.land(
        "incident_events",
        *(mitigation(ts, product={"name": "Editor"}) for ts in mitigation_times),
    )
    assert values(PatchConfirmations(context).catch_up(), "delay_hours") == [72.0]


def test_running_stream_picks_up_new_files(spark, context, landing):
    query = TaskProgress(context).start(every="100 milliseconds")
    try:
        for day, status in ((2, "Succeeded"), (1, "Waiting")):
            landing.land(
                "task_events", make_task_event(january(1), january(day), status)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    views.publish_temp_views(context, ["task_progress"])
    assert rows(spark.table("task_progress"), "action_status", "versions") == [
        ("Succeeded", 2)
    ]


def test_stream_fails_on_missing_feed_path(spark, context, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        TaskProgress(
            replace(context, feeds=Feeds(spark, str(tmp_path / "typo")))
        ).catch_up()


def land_sample_events(landing, event_time: datetime, endpoint_number: int) -> None:
    events = make_detection(event_time, number=endpoint_number), attempt(
        event_time, number=endpoint_number
    )
    landing.land("incident_events", *events)
    landing.land(
        "task_events",
        make_task_event(event_time, event_time, "Succeeded", endpoint_number),
    )


@pytest.mark.parametrize("job", JOBS.values())
def test_batch_reads_and_rewrites_only_partitions_with_new_events(
    context, landing, job
):
    def list_data_files() -> set[Path]:
        return set(Path(job(context).table.path).rglob("*.parquet"))

    june = datetime(2023, 6, 15)
    land_sample_events(landing, june, 1)
    job(context).start().awaitTermination()
    files_before = list_data_files()
    land_sample_events(landing, june, 1)
    job(context).start().awaitTermination()
    assert list_data_files() == files_before

    # Deliberately corrupt the June partitions of the table and ledgers so that reading them fails.
    for file in Path(context.warehouse.root).rglob("month=2023-06-01/*.parquet"):
        file.write_bytes(b"not parquet")
    land_sample_events(landing, january(15), 1)
    if job is OpenFindings:
        # A finding may have been open since any month, so this job always scans all partitions.
        job(context).table.replace_dates(
            job(context).table.read([]), [june.date().replace(day=1)]
        )
        files_before = list_data_files()
    job(context).start().awaitTermination()
    assert {file.parent.name for file in list_data_files() ^ files_before} == {
        "month=2024-01-01"
    }


def test_late_event_recomputes_only_affected_finding(context, landing):
    class OpenFindingsSpy(OpenFindings):
        def revise(self, affected):
            self.revision = super().revise(affected)
            self.recomputed = rows(self.revision.rows, "endpoint_id", "detections")
            return self.revision

    landing.land(
        "incident_events", *(make_detection(january(n), number=n) for n in range(5, 25))
    )
    job = OpenFindingsSpy(context)
    job.catch_up()
    landing.land(
        "incident_events",
        make_detection(january(1), number=7),
        make_detection(january(9)),
    )
    assert job.catch_up().count() == 20
    assert job.recomputed == [(7, 2)]


def test_recovers_from_crash_during_partition_overwrite(context, landing, monkeypatch):
    original_replace_dates = DatePartitionedTable.replace_dates

    def truncate_partitions_and_fail(table, df, dates):
        original_replace_dates(table, df.limit(0), dates)
        raise RuntimeError("stopped halfway")

    landing.land("incident_events", make_detection(january(1), "untouched"))
    OpenFindings(context).catch_up()
    landing.land("incident_events", make_detection(january(2), "new"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="halfway"
    ):
        patch.setattr(
            DatePartitionedTable, "replace_dates", truncate_partitions_and_fail
        )
        OpenFindings(context).catch_up()
    assert values(OpenFindings(context).catch_up(), "cve") == ["new", "untouched"]


def test_incident_windows_reflect_endpoint_group_changes(context, landing):
    def sync_and_get_group_counts(hostname: str, day: int) -> list[tuple]:
        landing.land(
            "agent_endpoints", endpoint(1, endpoint_name=hostname), run_at=january(day)
        )
        sync_endpoints(context)
        return rows(IncidentWindows(context).catch_up(), "group_name", "detections")

    landing.land("incident_events", make_detection(january(1)))
    assert values(IncidentWindows(context).catch_up(), "group_name") == ["OTROS"]
    landing.land("incident_events", make_detection(january(1, minutes=1)))
    assert sync_and_get_group_counts("korval-1", 1) == [("KORVAL", 2)]
    assert sync_and_get_group_counts("renamed", 2) == [("OTROS", 2)]


def test_backlog_is_processed_in_bounded_batches(context, landing, monkeypatch):
    class BatchSizeRecorder(OpenFindings):
        sizes = []

        def process(self, batch) -> None:
            self.sizes.append(batch.count())

    monkeypatch.setattr("fleetsift.sources.feeds.BATCH_BYTES_PER_CORE", 1)
    for day in (1, 2):
        landing.land("incident_events", make_detection(january(day)))
    BatchSizeRecorder(context).catch_up()
    assert BatchSizeRecorder.sizes == [0, 1, 1]
