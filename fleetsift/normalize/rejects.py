"""Shared schema and helpers for quarantined input: source position, reject reason and record."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_ROW_POSITION = -1

REJECTS_SCHEMA = {
    "seq": "bigint",
    "position": "int",
    "reason": "string",
    "record": "string",
}
POLLED_REJECTS_SCHEMA = {"run_at": "timestamp_ntz", **REJECTS_SCHEMA}


def all_not_null(fields: Sequence[Column | str]) -> Column:
    return reduce(and_, map(F.isnotnull, fields))


def missing_field_reason(fields: Sequence[str]) -> Column:
    """Return a reject reason naming the first null field, or null if all fields are present."""
    return F.coalesce(*(F.when(F.isnull(name), f"missing {name}") for name in fields))


def to_rejects(
    df: DataFrame, reason: Column | str, record: Column | None = None
) -> DataFrame:
    """Convert rows to the rejects schema. ``record`` defaults to the whole row as JSON.

    ``position`` is the record's index within its page, or ``WHOLE_ROW_POSITION``.
    """
    return df.select(
        *(["run_at"] if "run_at" in df.columns else []),
        "seq",
        (
            "position"
            if "position" in df.columns
            else F.lit(WHOLE_ROW_POSITION).alias("position")
        ),
        F.lit(reason).alias("reason"),
        (F.to_json(F.struct("*")) if record is None else record).alias("record"),
    )


def reject_incomplete_rows(
    df: DataFrame, required_fields: Sequence[str], record: Column | None = None
) -> DataFrame:
    """Return rejects for rows with a null in any required field."""
    return to_rejects(
        df.filter(~all_not_null(required_fields)),
        missing_field_reason(required_fields),
        record,
    )
