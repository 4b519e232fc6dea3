"""Normalize each endpoint's open vulnerabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions import text
from fleetsift.functions.times import from_epoch_by_size, from_epoch_ms, time_literal
from fleetsift.normalize.answers import PagedFeedSpec
from fleetsift.settings import Settings

# Labels that dashboards expect for OS vulnerabilities, application vulnerabilities and missing patches.
OS_CVE_TYPE = "SO"
APPLICATION_CVE_TYPE = "App"
NO_PATCH = "n\\a"


def _vulnerability_columns(settings: Settings) -> dict[str, Column]:
    vuln = F.col("record.vulnerability")
    return {
        **{
            name: vuln[name]
            for name in ("cve", "severity", "base_score", "exploitability")
        },
        "vulnerability_id": vuln["id"],
        "summary": text.scrub(vuln["summary"], text.VULNERABILITY_SUMMARY_REPLACEMENTS),
        "link": F.concat(
            F.lit(settings.link_base), vuln["id"], F.lit("/"), vuln["cve"]
        ),
        "created_at": from_epoch_ms(F.col("record.created_ms")),
        "updated_at": from_epoch_ms(F.col("record.updated_ms")),
    }


def _software_columns() -> dict[str, Column]:
    os_name = F.col("record.os_name")
    app_name = F.col("record.product_name")
    raw_entry = F.col("record.raw_entry_name")
    return {
        "product_name": text.scrub(
            F.coalesce(os_name, app_name, F.lit("")), text.PRODUCT_NAME_REPLACEMENTS
        ),
        "cve_type": F.when(os_name.isNotNull(), OS_CVE_TYPE)
        .when(app_name.isNotNull(), APPLICATION_CVE_TYPE)
        .otherwise(""),
        "raw_entry_name": text.scrub(raw_entry, text.PRODUCT_NAME_REPLACEMENTS),
        "version_name": text.null_to_empty("record.version_name"),
        "sub_version": F.coalesce("record.sub_version", raw_entry),
    }


def _patch_columns(settings: Settings) -> dict[str, Column]:
    patch = F.col("record.patch")
    has_patch = patch["id"] > 0
    has_release_date = has_patch & (patch["release_date"] > 0)
    release_epoch = F.when(has_release_date, patch["release_date"]).otherwise(
        F.col("record.created_ms")
    )
    return {
        "patch_id": F.when(has_patch, patch["id"]).otherwise(0),
        "patch_name": F.when(has_patch, patch["name"]).otherwise(NO_PATCH),
        "patch_release_date": release_epoch,
        "patch_released_at": F.coalesce(
            from_epoch_by_size(release_epoch), time_literal(settings.as_of)
        ),
    }


def _derive_columns(records: DataFrame, settings: Settings) -> DataFrame:
    if "summary" not in records.select("record.vulnerability.*").columns:
        with_null_summary = F.col("record").withField(
            "vulnerability.summary", F.lit(None).cast("string")
        )
        records = records.withColumn("record", with_null_summary)
    return records.withColumns(
        _vulnerability_columns(settings)
        | _software_columns()
        | _patch_columns(settings)
    )


VULNERABILITIES = PagedFeedSpec(
    name="active_vulnerabilities",
    feed="vulnerability_pages",
    records="records",
    required=("vulnerability.id", "vulnerability.cve"),
    schema={
        "run_at": "timestamp_ntz",
        "endpoint_hash": "string",
        "endpoint_id": "bigint",
        "endpoint_name": "string",
        "cve": "string",
        "vulnerability_id": "bigint",
        "severity": "string",
        "base_score": "double",
        "exploitability": "double",
        "summary": "string",
        "product_name": "string",
        "cve_type": "string",
        "raw_entry_name": "string",
        "version_name": "string",
        "sub_version": "string",
        "patch_id": "bigint",
        "patch_name": "string",
        "patch_release_date": "bigint",
        "patch_released_at": "timestamp_ntz",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "link": "string",
    },
    derive=_derive_columns,
)
