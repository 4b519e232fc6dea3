"""Normalize the agent's host list into inventory, status history and risk factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.text import flag_text, null_to_empty
from fleetsift.functions.times import from_epoch_ms
from fleetsift.operators.dedupe import deduplicate_by_arrival, first_per_key
from fleetsift.schema import select_fields

ENDPOINTS_SCHEMA = {
    "endpoint_id": "bigint",
    "endpoint_name": "string",
    "endpoint_hash": "string",
    "alive": "boolean",
    "os_name": "string",
    "agent_version": "string",
    "substatus": "string",
    "connected_by_proxy": "string",
    "token_issued_at": "timestamp_ntz",
    "deployed_ms": "bigint",
    "last_contact_ms": "bigint",
    "deployed_at": "timestamp_ntz",
    "last_contact_at": "timestamp_ntz",
}
ENDPOINT_STATUS_SCHEMA = {
    "endpoint_id": "bigint",
    "run_at": "timestamp_ntz",
    **select_fields(
        ENDPOINTS_SCHEMA,
        "endpoint_name",
        "endpoint_hash",
        "alive",
        "connected_by_proxy",
    ),
    "last_contact_at": "timestamp_ntz",
}
_FACTOR_BASE_SCHEMA = {
    "endpoint_id": "bigint",
    "term": "string",
    "endpoint_name": "string",
}
EXPLOITABILITY_FACTORS_SCHEMA = {**_FACTOR_BASE_SCHEMA, "description": "string"}
IMPACT_FACTORS_SCHEMA = {**_FACTOR_BASE_SCHEMA, "score": "double"}


def _with_contact_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "connected_by_proxy": flag_text(F.col("connected_by_proxy")),
            "last_contact_at": from_epoch_ms(F.col("updated_ms")),
        }
    )


def normalize_endpoints(host_list: DataFrame) -> DataFrame:
    """Return one row per endpoint from a single poll of ``agent_endpoints``."""
    derived_columns = {
        "substatus": null_to_empty("substatus"),
        "token_issued_at": from_epoch_ms(F.col("token_ms")),
        "deployed_ms": F.col("created_ms"),
        "last_contact_ms": F.col("updated_ms"),
        "deployed_at": from_epoch_ms(F.col("created_ms")),
    }
    unique_endpoints = deduplicate_by_arrival(host_list, "endpoint_id")
    return (
        _with_contact_columns(unique_endpoints)
        .withColumns(derived_columns)
        .select(*ENDPOINTS_SCHEMA)
    )


def extract_status_updates(feed: DataFrame) -> DataFrame:
    """Return the endpoint status reported by each feed row, with its ``seq``."""
    return _with_contact_columns(feed).select(*ENDPOINT_STATUS_SCHEMA, "seq")


def endpoint_status(feed: DataFrame) -> DataFrame:
    """Return one status row per endpoint and poll."""
    return deduplicate_by_arrival(
        extract_status_updates(feed), "endpoint_id", "run_at"
    ).drop("seq")


def exploitability_factors(host_list: DataFrame) -> DataFrame:
    """Return one row per endpoint and exploitability term, keeping the first description."""
    return _extract_factors(host_list, "scores.exploitability_factors").select(
        *EXPLOITABILITY_FACTORS_SCHEMA
    )


def impact_factors(host_list: DataFrame) -> DataFrame:
    """Return one row per endpoint and impact term, keeping the first score."""
    return _extract_factors(host_list, "scores.impact_factors").select(
        *IMPACT_FACTORS_SCHEMA
    )


def _extract_factors(host_list: DataFrame, factors_column: str) -> DataFrame:
    factors = (
        deduplicate_by_arrival(host_list, "endpoint_id")
        .select(
            "endpoint_id",
            "endpoint_name",
            F.posexplode(factors_column).alias("place", "factor"),
        )
        .select("endpoint_id", "endpoint_name", "place", "factor.*")
        .filter(F.isnotnull("term"))
    )
    return first_per_key(factors, ["endpoint_id", "term"], "place")
