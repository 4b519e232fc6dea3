"""Helpers for explicit (never inferred) schemas: ordered maps of column name to Spark SQL type."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def struct_of(**fields: str) -> str:
    return f"struct<{to_ddl(fields)}>"


def array_of(**fields: str) -> str:
    return f"array<{struct_of(**fields)}>"


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    return {name: schema[name] for name in names}


def drop_fields(schema: Schema, *names: str) -> dict[str, str]:
    return {name: data_type for name, data_type in schema.items() if name not in names}


def create_null_row_df(spark: SparkSession, schema: Schema) -> DataFrame:
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs}")


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_null_row_df(spark, schema).limit(0)


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small metadata DataFrame from literal rows without starting a Python worker."""
    records_json = json.dumps(
        [dict(zip(schema, row)) for row in rows], default=lambda dt: dt.isoformat()
    )
    parsed = F.from_json(F.lit(records_json), array_of(**schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
