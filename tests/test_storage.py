import shutil
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetsift.functions.times import to_epoch_nanos
from fleetsift.storage import catalog, folders, tables
from fleetsift.storage.positions import PositionCheckpoint, ReadPosition
from fleetsift.storage.tables import (
    CsvReport,
    DatePartitionedTable,
    LogTable,
    SnapshotTable,
)
from tests.compare import assert_same_rows, rows, values
from tests.frames import measure_shuffle_bytes, frame
from tests.landing import january

JANUARY = to_epoch_nanos(january(15))
FEBRUARY = to_epoch_nanos(january(15, days=31))


@pytest.fixture
def snapshot(spark, tmp_path) -> SnapshotTable:
    return SnapshotTable(spark, str(tmp_path / "table"), {"id": "bigint"})


@pytest.fixture
def log(spark, tmp_path) -> LogTable:
    return LogTable(
        spark, str(tmp_path / "log"), {"key": "bigint", "text": "string"}, keys=("key",)
    )


def deliveries(spark, *records):
    sequenced_rows = [(seq, *row) for seq, row in enumerate(records)]
    return frame(spark, "seq bigint, key bigint, text string", sequenced_rows)


def test_unwritten_tables_are_empty(snapshot, log):
    for table in (snapshot, log):
        assert not table.exists()
        assert table.read().isEmpty()
        assert dict(table.read().dtypes) == table.schema


def test_snapshot_can_be_overwritten_by_query_on_itself(spark, snapshot):
    snapshot.overwrite(spark.range(2))
    previous_df = snapshot.read()
    snapshot.overwrite(snapshot.read().withColumn("id", F.col("id") + 10))
    assert values(snapshot.read(), "id") == [10, 11]
    assert values(previous_df, "id") == [0, 1]


def test_failed_write_preserves_previous_rows_and_position(spark, snapshot):
    snapshot.overwrite(spark.range(2), ReadPosition(january(1), 5))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        snapshot.overwrite(failing_df, ReadPosition(january(2), 9))
    assert (values(snapshot.read(), "id"), snapshot.position()) == (
        [0, 1],
        (january(1), 5),
    )
    snapshot.overwrite(spark.range(0))
    assert snapshot.exists() and snapshot.read().isEmpty()


def test_replace_dates_overwrites_or_clears_only_given_partitions(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path / "dated"), {"day": "date", "n": "int"}, "day"
    )
    first, second, third = (date(2024, 1, day) for day in (1, 2, 3))
    table.replace_dates(
        frame(spark, "day date, n int", [(first, 1), (second, 2), (third, 3)])
    )
    table.replace_dates(
        frame(spark, "day date, n int", [(first, None)]), [first, second]
    )
    assert rows(table.read()) == [(first, None), (third, 3)]
    assert rows(table.read([second, third])) == [(third, 3)]


def test_log_deduplicates_by_key_keeping_first_record(spark, log):
    log.append_new(
        deliveries(spark, (JANUARY, "first"), (JANUARY, "again"), (JANUARY + 1, None))
    )
    log.append_new(deliveries(spark, (JANUARY + 1, "again"), (FEBRUARY, "new")))
    assert rows(log.read()) == [
        (JANUARY, "first"),
        (JANUARY + 1, None),
        (FEBRUARY, "new"),
    ]


def test_append_scans_only_affected_month_partitions(spark, log):
    log.append_new(deliveries(spark, (JANUARY, "a"), (FEBRUARY, "b")))
    # Corrupt the January partition so the append fails if it is scanned.
    for file in Path(log.path, "month=2024-01-01").glob("*.parquet"):
        file.write_bytes(b"not parquet")
    log.append_new(deliveries(spark, (FEBRUARY, "again"), (FEBRUARY + 1, "c")))
    assert values(log.read([date(2024, 2, 1)]), "text") == ["b", "c"]


def test_append_ignores_leftover_task_output_from_killed_job(spark, log, tmp_path):
    killed_job_log = LogTable(
        spark, str(tmp_path / "killed"), log.schema, keys=log.keys
    )
    killed_job_log.append_new(deliveries(spark, (JANUARY, "a")))
    shutil.copytree(
        killed_job_log.path, Path(log.path, "_temporary", "0", "task_1_0001_m_000000")
    )
    log.append_new(deliveries(spark, (JANUARY, "a")))
    assert rows(log.read()) == [(JANUARY, "a")]


def test_added_columns_are_null_in_older_rows(spark, log):
    log.append_new(deliveries(spark, (JANUARY, "old")))
    evolved_log = log.add_columns({"score": "int"})
    evolved_log.append_new(
        deliveries(spark, (JANUARY + 1, "new")).withColumn("score", F.lit(7))
    )
    assert rows(evolved_log.read(), "text", "score") == [("new", 7), ("old", None)]
    assert evolved_log.add_columns({"score": "int", "text": "string"}) == evolved_log
    with pytest.raises(ValueError, match="score is int"):
        evolved_log.add_columns({"score": "string"})


def test_small_append_writes_one_file_per_month_partition(spark, log, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = [month + offset for month in (JANUARY, FEBRUARY) for offset in range(100)]
    log.append_new(deliveries(spark, *((key, "text") for key in keys)))
    assert len(log.read().inputFiles()) == 2


def test_append_shuffles_rows_once(spark, log):
    rng = Random(1)
    batch_df = deliveries(
        spark, *((JANUARY + n, rng.randbytes(1000).hex()) for n in range(500))
    )
    assert (
        0.5e6 < measure_shuffle_bytes(spark, lambda: log.append_new(batch_df)) < 1.3e6
    )
    assert log.read().count() == 500


@pytest.mark.parametrize("copies", [1, 300])
def test_large_month_partition_is_split_into_files_with_disjoint_keys(
    spark, log, monkeypatch, copies
):
    monkeypatch.setattr(tables, "SLICE_ROWS", 100)
    originals = [(JANUARY + n, "first") for n in range(150)] + [(FEBRUARY, None)]
    duplicates = [(key, "again") for key, _ in originals] + [(JANUARY, "hot")] * copies
    batch_df = deliveries(spark, *originals, *duplicates)
    log.append_new(batch_df.union(batch_df))
    assert_same_rows(rows(log.read()), originals)
    assert len(log.read([date(2024, 1, 1)]).inputFiles()) > 2
    assert len(log.read([date(2024, 2, 1)]).inputFiles()) == 1


def test_working_tables_are_deleted_on_context_exit(spark):
    with folders.working_tables(spark, "test") as materialize:
        [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert folders.exists(spark, file)
    assert not folders.exists(spark, file)


def test_registering_snapshot_points_catalog_at_latest_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "it's a table"), {"id": "bigint"})
    for size in (1, 2):
        table.overwrite(spark.range(size))
        catalog.register(table, "registered_snapshot")
        assert spark.table("registered_snapshot").count() == size


def test_registering_log_adds_partitions_and_columns_and_hides_cleared_partitions(
    spark, log
):
    log.append_new(deliveries(spark, (JANUARY, "old")))
    catalog.register(log, "registered_log")
    evolved_log = log.add_columns({"score": "int"})
    evolved_log.append_new(
        deliveries(spark, (FEBRUARY, "new")).withColumn("score", F.lit(7))
    )
    for _ in range(2):
        catalog.register(evolved_log, "registered_log")
        assert rows(spark.table("registered_log")) == [
            (JANUARY, "old", None),
            (FEBRUARY, "new", 7),
        ]
    evolved_log.replace_dates(evolved_log.read([]), [date(2024, 1, 1)])
    catalog.register(evolved_log, "registered_log")
    assert values(spark.table("registered_log"), "text") == ["new"]


def test_checkpoint_rewind_never_advances_and_empty_file_loads_as_none(spark, tmp_path):
    checkpoint = PositionCheckpoint(spark, str(tmp_path / "cursor.json"))
    checkpoint.save(ReadPosition(january(5), 40))
    checkpoint.rewind(january(6))
    assert checkpoint.load() == (january(5), 40)
    checkpoint.rewind(january(5))
    assert checkpoint.load() == (january(5), None)
    folders.write_text(spark, checkpoint.path, "")
    assert checkpoint.load() is None


EDGE_CASE_TEXT_STRATEGY = (
    st.none() | st.text("\"',;\\ \t\r\n\0#\ufeff\u2028Né😀") | st.text()
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_TEXT_STRATEGY, st.none() | st.floats(), EDGE_CASE_TEXT_STRATEGY
        ),
        min_size=40,
    )
)
@example(
    [
        (None, None, None),
        ("", 1e-7, ""),
        ('\0"', None, "\r"),
        ("x" * 50_000, None, '""'),
    ]
)
def test_csv_report_round_trips_all_values(spark, tmp_path_factory, records):
    schema = {"first": "string", "number": "double", "last": "string"}
    report = CsvReport(spark, str(tmp_path_factory.mktemp("csv")), schema)
    report.overwrite(frame(spark, "first string, number double, last string", records))
    assert_same_rows(rows(report.read()), records)


def test_scratch_folder_is_created_under_session_checkpoint_dir(spark):
    folder = folders.create_scratch_folder(spark, "test")
    checkpoint_dir = spark.conf.get(
        folders.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir) and folders.exists(spark, folder)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    stub_spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
        folders.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_spark_context), "test"
        )
