"""Flatten each endpoint's pending patches, which arrive as nested aggregation buckets.

A node's name identifies the field stored in its id. Names are matched by substring, and the last
match is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.arrays import flatten_non_null, last_match
from fleetsift.functions.text import null_to_empty
from fleetsift.functions.times import from_epoch_ms
from fleetsift.normalize.answers import PagedFeedSpec
from fleetsift.settings import Settings


def _extract_node_value(nodes: Column, name_substring: str) -> Column:
    return last_match(nodes, lambda node: node["name"].contains(name_substring))["id"]


def _parse_bigint(value: Column, min_digits: int, max_digits: int) -> Column:
    digits = F.regexp_extract(value, rf"\A\d{{{min_digits},{max_digits}}}\z", 0)
    return F.nullif(digits, F.lit("")).cast("bigint")


def _derive_columns(buckets: DataFrame, _: Settings) -> DataFrame:
    child_nodes = F.col("record.children")
    reference_nodes = F.filter(
        child_nodes, lambda node: node["name"].contains("externalReferenceIds")
    )
    reference_children = flatten_non_null(reference_nodes["children"])
    string_columns = {
        "patch_name": F.col("record.id"),
        "severity_level": null_to_empty(
            _extract_node_value(child_nodes, "sensitivityLevelRanks")
        ),
        "severity_name": null_to_empty(
            _extract_node_value(child_nodes, "sensitivityLevelNames")
        ),
        "description": null_to_empty(
            _extract_node_value(child_nodes, "patchDescriptions")
        ),
        "released": _extract_node_value(child_nodes, "patchReleaseDates"),
        "patch_id": _extract_node_value(reference_children, "patchIds"),
        "source_id": _extract_node_value(
            flatten_non_null(reference_children["children"]),
            "externalReferenceSourceIds",
        ),
    }
    typed_columns = {
        "released_at": F.coalesce(
            from_epoch_ms(_parse_bigint(F.col("released"), 13, 13)), "run_at"
        ),
        "patch_id": _parse_bigint(F.col("patch_id"), 1, 18),
        "source_id": _parse_bigint(F.col("source_id"), 1, 18),
    }
    return buckets.withColumns(string_columns).withColumns(typed_columns)


PATCHES = PagedFeedSpec(
    name="endpoint_patches",
    feed="patch_pages",
    records="patch_buckets",
    required=("id",),
    schema={
        "run_at": "timestamp_ntz",
        "endpoint_hash": "string",
        "endpoint_name": "string",
        "patch_name": "string",
        "severity_level": "string",
        "severity_name": "string",
        "description": "string",
        "released_at": "timestamp_ntz",
        "patch_id": "bigint",
        "source_id": "bigint",
    },
    derive=_derive_columns,
)
