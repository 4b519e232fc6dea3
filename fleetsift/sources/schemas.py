"""Schemas of the twelve raw feeds. ``seq`` is the arrival order and ``run_at`` the poll time."""

from fleetsift.schema import Schema, array_of, struct_of

DELIVERY_FIELDS = {"seq": "bigint", "run_at": "timestamp_ntz"}

_ENDPOINT_FIELDS = {
    "endpoint_id": "bigint",
    "endpoint_name": "string",
    "endpoint_hash": "string",
}
_AFFECTED_PRODUCT_TYPE = struct_of(
    publisher_id="bigint", publisher_name="string", name="string"
)
_BUCKET_NODE_FIELDS = {"name": "string", "id": "string"}


def _vulnerability_pages_schema(**extra_fields: str) -> Schema:
    return {
        **DELIVERY_FIELDS,
        "endpoint_hash": "string",
        "endpoint_id": "bigint",
        "endpoint_name": "string",
        "page_offset": "bigint",
        "total_count": "bigint",
        "records": array_of(
            vulnerability=struct_of(
                id="bigint",
                cve="string",
                severity="string",
                base_score="double",
                exploitability="double",
                **extra_fields,
            ),
            product_name="string",
            os_name="string",
            raw_entry_name="string",
            version_name="string",
            sub_version="string",
            patch=struct_of(id="bigint", name="string", release_date="bigint"),
            created_ms="bigint",
            updated_ms="bigint",
        ),
    }


# Spark can't prune nested fields of an exploded array, so the long summaries must be omitted from
# the read schema to avoid scanning them.
BRIEF_VULNERABILITY_PAGES_SCHEMA = _vulnerability_pages_schema()

FEED_SCHEMAS: dict[str, Schema] = {
    "agent_endpoints": {
        **DELIVERY_FIELDS,
        **_ENDPOINT_FIELDS,
        "alive": "boolean",
        "connected_by_proxy": "boolean",
        "os_name": "string",
        "agent_version": "string",
        "substatus": "string",
        "created_ms": "bigint",
        "updated_ms": "bigint",
        "token_ms": "bigint",
        "scores": struct_of(
            exploitability_factors=array_of(term="string", description="string"),
            impact_factors=array_of(term="string", score="double"),
        ),
    },
    "attribute_pages": {"seq": "bigint", "page_offset": "bigint", "body": "string"},
    "endpoint_groups": {
        "seq": "bigint",
        "group_id": "bigint",
        "group_name": "string",
        "team": struct_of(id="bigint", name="string"),
        "endpoint_id": "bigint",
    },
    "installed_software": {
        "seq": "bigint",
        "endpoint_id": "bigint",
        "endpoint_name": "string",
        "application": struct_of(id="bigint", name="string"),
        "product_id": "bigint",
        "product_hash": "string",
        "raw_entry_name": "string",
        "publisher_name": "string",
        "version_name": "string",
        "os_family": "string",
        "hashtags": "array<string>",
    },
    "applications": {
        "seq": "bigint",
        "product_hash": "string",
        "product_id": "bigint",
        "product_name": "string",
        "updated_ms": "bigint",
        "scores": struct_of(
            score="double",
            risk_level="string",
            impact_terms="array<string>",
            exploitability_notes="array<string>",
        ),
    },
    "vulnerability_pages": _vulnerability_pages_schema(summary="string"),
    "patch_pages": {
        **DELIVERY_FIELDS,
        "endpoint_hash": "string",
        "endpoint_name": "string",
        "page_offset": "bigint",
        "total_count": "bigint",
        "patch_buckets": array_of(
            id="string",
            children=array_of(
                **_BUCKET_NODE_FIELDS,
                children=array_of(
                    **_BUCKET_NODE_FIELDS, children=array_of(**_BUCKET_NODE_FIELDS)
                ),
            ),
        ),
    },
    "incident_events": {
        **DELIVERY_FIELDS,
        "event_type": "string",
        "created_nano": "bigint",
        "created_ms": "bigint",
        "updated_ms": "bigint",
        **_ENDPOINT_FIELDS,
        "endpoint_os": "string",
        "endpoint_external_id": "string",
        "detected_ms": "bigint",
        "patch_id": "bigint",
        "vulnerability": struct_of(
            cve="string",
            severity="string",
            threat_level_id="bigint",
            base_score="double",
            exploitability="double",
            summary="string",
        ),
        "os": _AFFECTED_PRODUCT_TYPE,
        "product": _AFFECTED_PRODUCT_TYPE,
        "process": struct_of(
            victim_product="string",
            parent_name="string",
            name="string",
            user_name="string",
        ),
    },
    "task_events": {
        **DELIVERY_FIELDS,
        "task_id": "bigint",
        "created_nano": "bigint",
        "updated_nano": "bigint",
        "created_ms": "bigint",
        "updated_ms": "bigint",
        **_ENDPOINT_FIELDS,
        "endpoint_status": "string",
        "automation_id": "bigint",
        "automation_name": "string",
        "team_name": "string",
        "run_sequence": "string",
        "task_user": struct_of(first_name="string", last_name="string"),
        "task_type": "string",
        "task_status": "string",
        "publisher_name": "string",
        "product_name": "string",
        "os_name": "string",
        "patch": struct_of(
            name="string",
            file_name="string",
            release_date="bigint",
            description="string",
        ),
        "package": struct_of(status="string", message="string"),
    },
    "scanner_assets": {
        **DELIVERY_FIELDS,
        "asset_uuid": "string",
        "hostname": "array<string>",
        "fqdn": "array<string>",
        "ipv4": "array<string>",
        "operating_system": "array<string>",
        "last_seen": "string",
    },
    "scanner_findings": {
        **DELIVERY_FIELDS,
        "asset_uuid": "string",
        "plugin_id": "bigint",
        "plugin_name": "string",
        "cve": "string",
        "v3_base_score": "double",
        "v2_base_score": "double",
        "severity_default_id": "bigint",
        "first_found": "string",
        "last_found": "string",
        "vulnerability_state": "string",
    },
    "score_lines": {
        "seq": "bigint",
        "fetched_at": "timestamp_ntz",
        "file_name": "string",
        "line_text": "string",
    },
}

# Product tags arrive in ``installed_software.hashtags``, in a separate feed of raw pages, or both.
TAG_PAGES_FEED = "tag_pages"

ALL_FEED_SCHEMAS = FEED_SCHEMAS | {TAG_PAGES_FEED: FEED_SCHEMAS["attribute_pages"]}
