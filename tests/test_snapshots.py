"""Tests for loading agent snapshots, per-endpoint results and scores, and exporting reports."""

import csv
import gzip
import json
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetsift.normalize.patches import PATCHES
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.plans import exports, inventory
from fleetsift.plans.answers import sync_changed
from fleetsift.plans.scores import load_exploit_scores
from fleetsift.queries.definitions import get_query_sql
from fleetsift.reports.incidents import mitigation_pairs
from tests.compare import assert_matches_sql, rows, values
from tests.frames import measure_bytes_read, get_retained_shuffle_ids
from tests.landing import (
    make_vulnerability_page,
    make_detection,
    endpoint,
    january,
    epoch_millis,
    mitigation,
)


def test_resumed_endpoint_load_adds_only_higher_ids_from_same_poll(context, landing):
    table = context.warehouse.endpoints
    landing.land("agent_endpoints", endpoint(2), run_at=january(30))
    inventory.sync_endpoints(context)
    landing.land("agent_endpoints", endpoint(1), endpoint(3), run_at=january(30))
    assert inventory.resume_endpoints(context) == 2
    assert values(table.read(), "endpoint_id") == [2, 3]
    assert values(context.warehouse.endpoint_status.read(), "endpoint_id") == [3]
    completed_version = table.location()
    assert (
        inventory.resume_endpoints(context) == 3
        and table.location() == completed_version
    )
    landing.land("agent_endpoints", endpoint(1), run_at=january(31))
    assert inventory.resume_endpoints(context) is None
    assert values(table.read(), "endpoint_id") == [1]


def test_status_history_deduplicates_by_endpoint_and_poll(context, landing):
    for day, endpoint_ids in ((29, [1, 2, 2]), (30, [1]), (30, [1])):
        landing.land(
            "agent_endpoints", *map(endpoint, endpoint_ids), run_at=january(day)
        )
        inventory.append_endpoint_status(context)
    history = rows(context.warehouse.endpoint_status.read(), "endpoint_id", "run_at")
    assert history == [(1, january(29)), (1, january(30)), (2, january(29))]


def test_group_sync_counts_distinct_current_members_and_returns_total(context, landing):
    landing.land("agent_endpoints", endpoint(1), endpoint(2))
    memberships = [(10, 1), (10, 1), (10, 2), (10, 99), (11, None), (12, 2)]
    landing.land(
        "endpoint_groups", *({"group_id": g, "endpoint_id": e} for g, e in memberships)
    )
    inventory.sync_endpoints(context)
    assert inventory.sync_groups(context) == 3
    sizes = rows(context.warehouse.groups.read(), "group_id", "asset_count")
    assert sizes == [(10, 2), (11, 0), (12, 1)]


def test_malformed_attribute_pages_are_quarantined_with_raw_text(context, landing):
    def make_record(endpoint_id) -> dict:
        return {
            "endpointAttributesEndpoint": {
                "endpointId": endpoint_id,
                "endpointName": "",
                "endpointHash": "h",
            },
            "endpointAttributesAttribute": {
                "attributeExternalId": "é",
                "attributeAttributeSource": {"attributeSourceName": "Site"},
            },
        }

    valid_json = json.dumps(
        {"serverResponseObject": [make_record("one"), make_record(2)]}
    )
    # Deliberately truncate the JSON after a complete record.
    truncated_json = json.dumps({"serverResponseObject": [make_record(3)]})[:-1]
    landing.land(
        "attribute_pages",
        *({"page_offset": 0, "body": body} for body in (valid_json, truncated_json)),
    )
    inventory.sync_attributes(context)
    assert rows(context.warehouse.attributes.read()) == [(2, "Site", "é", "", "h")]
    rejected = dict(
        rows(context.warehouse.rejected_attributes.read(), "reason", "record")
    )
    assert rejected["bad page"] == truncated_json
    assert json.loads(rejected["missing endpoint_id"]) == make_record("one")


def test_only_endpoints_whose_count_changed_are_reloaded(context, landing):
    (
        same_count,
        increased,
        emptied,
        failed,
        no_response,
        unlisted,
        missing_first_page,
    ) = range(7)
    table = context.warehouse.answered(VULNERABILITIES)
    landing.land("agent_endpoints", *map(endpoint, range(7)), run_at=january(30))
    landing.land(
        "vulnerability_pages",
        *(make_vulnerability_page(n, "old") for n in range(7)),
        run_at=january(30),
    )
    sync_changed(context, VULNERABILITIES)

    landing.land("agent_endpoints", *(endpoint(n) for n in range(7) if n != unlisted))
    landing.land(
        "vulnerability_pages",
        make_vulnerability_page(same_count, "new"),
        make_vulnerability_page(increased, "superseded", total_count=3),
        make_vulnerability_page(increased, "new", None, total_count=3),
        make_vulnerability_page(increased, "newer", total_count=3, page_offset=500),
        make_vulnerability_page(emptied),
        make_vulnerability_page(failed, total_count=None),
        make_vulnerability_page(unlisted),
        make_vulnerability_page(missing_first_page, "new", "newer", page_offset=500),
    )
    sync_changed(context, VULNERABILITIES)
    unchanged_rows = [
        (n, "old")
        for n in (same_count, failed, no_response, unlisted, missing_first_page)
    ]
    expected = sorted([*unchanged_rows, (increased, "new"), (increased, "newer")])
    assert rows(table.read(), "endpoint_id", "cve") == expected
    reasons = values(
        context.warehouse.quarantine("vulnerability_pages").read(), "reason"
    )
    assert reasons == ["failed fetch", "missing record.vulnerability.cve"]

    version = table.location()
    sync_changed(context, VULNERABILITIES)
    assert table.location() == version


def test_vulnerability_without_patch_uses_creation_time_as_release_date(
    context, landing
):
    record = {
        "vulnerability": {"id": 4, "cve": "CVE-1"},
        "os_name": "Os, 11",
        "product_name": "App",
        "patch": {"id": 0, "name": "ignored", "release_date": 5},
        "created_ms": epoch_millis(january(2)),
    }
    landing.land("vulnerability_pages", make_vulnerability_page(1, records=[record]))
    flattened_df = VULNERABILITIES.rows(
        context.feeds.read("vulnerability_pages"), context.settings
    )
    assert rows(
        flattened_df,
        "product_name",
        "cve_type",
        "patch_name",
        "patch_released_at",
        "link",
    ) == [("Os 11", "SO", "n\\a", january(2), "https://vulns.example/4/CVE-1")]


def test_patches_use_last_matching_bucket_and_do_not_forward_fill(context, landing):
    def make_bucket(name, value, *children) -> dict:
        return {"name": name, "id": value, "children": list(children)}

    source = {"name": "externalReferenceSourceIds", "id": "9"}
    child_buckets = [
        make_bucket("patchDescriptions", "draft"),
        make_bucket("x.patchDescriptions.raw", "final"),
        make_bucket("patchReleaseDates", "1700000000"),
        make_bucket("externalReferenceIds", "1", make_bucket("patchIds", "8", source)),
    ]
    buckets = [{"id": "P-1", "children": child_buckets}, {"id": "P-2"}, {"id": None}]
    landing.land("patch_pages", make_vulnerability_page(1, patch_buckets=buckets))
    flattened_df = PATCHES.rows(context.feeds.read("patch_pages"), context.settings)
    assert rows(
        flattened_df,
        "patch_name",
        "description",
        "released_at",
        "patch_id",
        "source_id",
    ) == [
        ("P-1", "final", january(31), 8, 9),
        ("P-2", "", january(31), None, None),
    ]


def test_newer_score_file_overwrites_only_its_own_date(context, tmp_path):
    def write_score_file(folder: str, day: int, mtime: int, *lines: str) -> str:
        file = tmp_path / folder / f"scores-2024-01-0{day}.csv.gz"
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(
            gzip.compress("\n".join(["#v1", "cve,epss,percentile", *lines]).encode())
        )
        os.utime(file, (mtime, mtime))
        return str(file.parent)

    def read_scores() -> list[tuple]:
        return rows(
            context.warehouse.exploit_scores.read(), "score_date", "cve", "epss"
        )

    write_score_file(
        "first", 1, 1000, "CVE-1,0.1,0.1", "CVE-1,0.9,0.9", "CVE-2,0.2,0.2"
    )
    first_dir = write_score_file("first", 2, 1000, "CVE-1,0.3,0.3", "CVE-2,NaN,0.3")
    load_exploit_scores(context, first_dir)
    assert [score for *_, score in read_scores()] == [0.1, 0.2, 0.3]

    load_exploit_scores(context, write_score_file("second", 1, 2000, "CVE-2,0.5,0.5"))
    load_exploit_scores(context, first_dir)
    assert read_scores() == [
        (date(2024, 1, 1), "CVE-2", 0.5),
        (date(2024, 1, 2), "CVE-1", 0.3),
    ]
    assert values(context.warehouse.rejected_scores.read(), "reason") == [
        "malformed line"
    ]

    load_exploit_scores(context, write_score_file("third", 1, 3000))
    assert read_scores() == [(date(2024, 1, 2), "CVE-1", 0.3)]


def test_software_report_is_uncompressed_csv_with_header(context, landing):
    installed = endpoint(
        1, application={"id": 5, "name": 'Ed "X", 2'}, raw_entry_name="Ed, Inc"
    )
    landing.land("installed_software", installed, endpoint(2))
    exports.export_software(context)
    files = Path(context.warehouse.software_report.location()).glob("*.csv")
    [row] = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert (row["product_name"], row["publisher_name"]) == ('Ed "X"  2', "Ed Inc")
    assert (row["product_version"], row["product_key"]) == ("-", "a5")
    reasons = values(context.warehouse.rejected_software.read(), "reason")
    assert reasons == ["missing application.name"]


def test_mitigation_joins_to_earlier_and_later_detections(context, landing):
    landing.land("agent_endpoints", endpoint(1))
    duplicate_with_new_key = make_detection(january(1), created_nano=1)
    events = [
        make_detection(january(1)),
        mitigation(january(3)),
        make_detection(january(5)),
    ]
    removed_host_events = [event | endpoint(2) for event in events]
    landing.land(
        "incident_events", *events, duplicate_with_new_key, *removed_host_events
    )
    with pytest.raises(FileNotFoundError):
        exports.export_reports(context, ["mitigation_time"])
    exports.export_reports(context, ["incidents_clean", "incidents"])
    exports.export_reports(context, ["mitigation_time"])
    assert values(
        context.warehouse.mitigation_time_report.read(), "mitigation_days"
    ) == [-2.0, 2.0]


def test_compressed_report_matches_uncompressed_and_is_smaller(context, landing):
    landing.land(
        "incident_events", *(make_detection(january(1, days=n)) for n in range(200))
    )
    report = context.warehouse.raw_incident_report
    exports.export_reports(context, ["incidents"])
    [compressed] = [
        file.read_bytes() for file in Path(report.location()).glob("*.csv.gz")
    ]
    exports.export_reports(context, ["incidents"], compression="none")
    [uncompressed] = [
        file.read_bytes() for file in Path(report.location()).glob("*.csv")
    ]
    assert gzip.decompress(compressed) == uncompressed
    assert 3 * len(compressed) < len(uncompressed)
    header, *lines = csv.reader(uncompressed.decode().splitlines())
    assert header == list(report.schema) and len(lines) == report.read().count() == 200


def test_export_cleans_up_shuffles_and_preserves_session_config(
    spark, context, landing
):
    landing.land("agent_endpoints", endpoint(1))
    landing.land("incident_events", make_detection(january(1)), mitigation(january(2)))
    shuffle_ids_before = get_retained_shuffle_ids(spark)
    conf_before = spark.conf.getAll
    exports.export_reports(context, ["incidents", "incidents_clean", "mitigation_time"])
    assert get_retained_shuffle_ids(spark) <= shuffle_ids_before
    assert spark.conf.getAll == conf_before


def test_mitigation_pairs_counts_both_join_sides_in_one_scan(spark, context, landing):
    landing.land("agent_endpoints", endpoint(1))
    landing.land("incident_events", make_detection(january(1)), mitigation(january(2)))
    exports.export_reports(context, ["incidents", "incidents_clean"])
    cleaned_report = context.warehouse.incident_report
    single_scan_bytes = measure_bytes_read(spark, cleaned_report.read().collect)
    assert (
        0
        < measure_bytes_read(spark, lambda: mitigation_pairs(cleaned_report.read()))
        <= single_scan_bytes
    )


def test_mitigation_times_handle_empty_input_duplicates_and_nulls(context, landing):
    def export_and_verify() -> int:
        exports.export_reports(
            context, ["incidents", "incidents_clean", "mitigation_time"]
        )
        pairs_df = context.warehouse.mitigation_time_report.read()
        assert_matches_sql(
            pairs_df, get_query_sql("mitigation_time_report"), landing.path
        )
        return pairs_df.count()

    assert export_and_verify() == 0
    landing.land("agent_endpoints", endpoint(1))
    no_cve = [
        make_detection(january(1), None),
        mitigation(january(2), None, endpoint_name=None),
    ]
    no_host = [event | {"endpoint_id": None} for event in no_cve]
    landing.land(
        "incident_events", *no_cve, *no_cve, *no_host, mitigation(january(3), "alone")
    )
    assert export_and_verify() == 1


def test_mitigation_pairs_distributes_skewed_host_across_partitions(context, landing):
    landing.land("agent_endpoints", endpoint(1))
    landing.land(
        "incident_events", *(make_detection(january(1, seconds=n)) for n in range(8000))
    )
    landing.land(
        "incident_events", *(mitigation(january(2, seconds=n)) for n in range(2))
    )
    exports.export_reports(context, ["incidents", "incidents_clean"])
    pairs_df = mitigation_pairs(context.warehouse.incident_report.read())
    partition_sizes = values(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )
