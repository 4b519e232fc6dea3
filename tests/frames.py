"""Test helpers for building small DataFrames and inspecting query plans and metrics."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_column_function(
    spark: SparkSession, function, data_type: str, inputs
) -> list:
    """Apply a column function to each input and return the results in order."""
    df = frame(spark, f"value {data_type}", [(value,) for value in inputs])
    result: Column = function(df["value"])
    return [value for (value,) in df.select(result).collect()]


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString()


def count_rows_scanned(df: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows decoded by its scan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle bytes written by its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of bytes its jobs read from files."""
    return sum(stage.inputBytes() for stage in _collect_stage_metrics(spark, action))


def get_retained_shuffle_ids(spark: SparkSession) -> set[str]:
    """Return the IDs of the shuffles whose output Spark still retains."""
    shuffle_statuses = spark._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    return set(shuffle_statuses.keys().mkString(" ").split())


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
