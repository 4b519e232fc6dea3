"""Tests for reading feeds from saved API responses. All responses are synthetic."""

import json
from itertools import count

import pytest
from pyspark.errors import PySparkException

from fleetsift import JobContext
from fleetsift.normalize.events import INCIDENTS
from fleetsift.normalize.groups import groups
from fleetsift.normalize.vulnerabilities import VULNERABILITIES
from fleetsift.plans import inventory, runs, scanner, views
from fleetsift.plans.intake import IncompletePollError, broken_responses_table
from fleetsift.plans.reconcile import reconcile_feeds
from fleetsift.queries.support import SETTINGS
from fleetsift.sources import responses
from fleetsift.sources.feeds import filter_polled_since
from fleetsift.sources.responses import ResponseFeeds, is_broken
from fleetsift.streaming.tasks import TaskProgress
from tests.compare import rows, values
from tests.landing import january, epoch_millis


@pytest.fixture
def context(spark, tmp_path) -> JobContext:
    return JobContext.open(
        spark, str(tmp_path), str(tmp_path / "out"), SETTINGS, ResponseFeeds
    )


@pytest.fixture
def respond(tmp_path):
    response_numbers = count(1)

    def save_response(feed: str, body: dict | str, day: int = 31, **request) -> None:
        text = body if isinstance(body, str) else json.dumps(body, indent=1)
        line = {"number": next(response_numbers), "offset": 0, "body": text} | request
        file = (
            tmp_path
            / feed
            / f"run_ms={epoch_millis(january(day))}"
            / f"{line['number']}.jsonl"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps(line))

    return save_response


def page(*records) -> dict:
    return {"serverResponseCount": len(records), "serverResponseObject": records}


def read_quarantined_records(context: JobContext, feed: str) -> list[str]:
    return values(
        context.warehouse.quarantine(broken_responses_table(feed)).read(), "record"
    )


def detected(nano: int, **fields) -> dict:
    cve = {"vulnerabilityExternalReference": {"externalReferenceExternalId": "CVE-1"}}
    return fields | {
        "incidentEventIncidentEventType": "DetectedVulnerability",
        "analyticsEventCreatedAtNano": nano,
        "incidentEventEndpoint": {"endpointId": 7},
        "incidentEventVulnerability": cve,
    }


def test_reconciles_agent_and_scanner_feeds_from_raw_responses(context, respond):
    respond(
        "agent_endpoints",
        page({"endpointId": 7, "endpointName": "web1", "unknown": [1]}),
    )
    respond("incident_events", page(detected(1)))
    asset = {"id": "u", "hostname": ["WEB1.corp"], "last_seen": "2024-01-30T00:00:00Z"}
    respond("scanner_assets", {"assets": [asset]})
    findings = [
        {"plugin_id": 1, "cve": ["CVE-1", "CVE-2"]},
        {"plugin_id": 2, "cve": "CVE-3"},
    ]
    respond("scanner_findings", {"vulnerabilities": findings}, parent="u")
    reconcile_feeds(context)
    assert rows(context.warehouse.findings.read(), "cve_id", "source_detection") == [
        ("CVE-1", "AMBAS"),
        ("CVE-2", "SCANNER_ONLY"),
        ("CVE-3", "SCANNER_ONLY"),
    ]


def test_parsing_preserves_key_precision_and_distinguishes_empty_from_null(
    context, respond
):
    nano = 1_700_000_000_123_456_789
    product = {
        "incidentEventOrganizationPublisherProducts": {
            "organizationPublisherProductsProduct": {"productName": "App"}
        },
        "patchId": "not a number",
    }
    systems = (
        {"incidentEventOrganizationPublisherOperatingSystems": os} for os in ({}, None)
    )
    records = (
        detected(nano + n, **product, **system) for n, system in enumerate(systems)
    )
    respond("incident_events", page(*records, None, 5))
    events_df = INCIDENTS.events(context.feeds.read("incident_events"), SETTINGS)
    flattened = rows(events_df, "created_nano", "product", "patch_id")
    assert flattened == [(nano, "", 0), (nano + 1, "App", 0)]


def test_malformed_response_is_treated_as_failed_page_not_empty_result(
    context, respond
):
    record = {
        "organizationEndpointVulnerabilitiesEndpoint": {"endpointId": 7},
        "organizationEndpointVulnerabilitiesVulnerability": {
            "vulnerabilityId": 3,
            "vulnerabilityExternalReference": {"externalReferenceExternalId": "CVE-1"},
        },
    }
    bodies = {
        "full": page(record),
        "empty": page(),
        "cut": json.dumps(page(record))[:-1],
        "refused": {"error": "too many requests", "serverResponseCount": 0},
    }
    for parent, body in bodies.items():
        respond("vulnerability_pages", body, parent=parent)
    pages_df = context.feeds.read("vulnerability_pages")
    totals = dict(rows(pages_df, "endpoint_hash", "total_count"))
    assert totals == {"full": 1, "empty": 0, "cut": None, "refused": None}
    assert rows(VULNERABILITIES.rows(pages_df, SETTINGS), "endpoint_id", "cve") == [
        (7, "CVE-1")
    ]
    malformed_df = context.feeds.responses("vulnerability_pages").filter(
        is_broken("vulnerability_pages")
    )
    assert values(malformed_df, "parent") == ["cut", "refused"]


def test_groups_join_members_from_latest_poll(spark, context, respond):
    for day, name in ((30, "Old name"), (31, "Sales")):
        group = {
            "organizationEndpointGroupId": 4,
            "organizationEndpointGroupName": name,
        }
        respond("endpoint_groups", page(group), day)
        respond(
            "endpoint_groups",
            page({"endpointId": day}, {"endpointId": 1}),
            day,
            parent="4",
        )
    groups_df = groups(
        context.feeds.read("endpoint_groups"), spark.range(99).toDF("endpoint_id")
    )
    assert rows(groups_df, "group_name", "asset_count") == [("Sales", 2)]


def test_incremental_read_prunes_earlier_poll_partitions(context, respond, tmp_path):
    for day in (30, 31):
        respond("incident_events", page(detected(day)), day)
    # Corrupt the earlier poll so the read fails if its partition is scanned.
    (
        tmp_path / "incident_events" / f"run_ms={epoch_millis(january(30))}" / "1.jsonl"
    ).write_text("{")
    recent_df = filter_polled_since(context.feeds.read("incident_events"), january(31))
    assert values(recent_df, "created_nano") == [31]


def test_responses_can_be_streamed(context, respond):
    script_task = {"taskId": 1, "taskTaskType": {"taskTypeName": "RunScript"}}
    task_event = {
        "analyticsEventCreatedAtNano": 1,
        "analyticsEventUpdatedAtNano": 2,
        "taskEndpointsEventEndpoint": {"endpointId": 7},
        "taskEndpointsEventTask": script_task
        | {"taskTaskStatus": {"taskStatusName": "Failed"}},
    }
    respond("task_events", page(task_event))
    respond("task_events", "Bad gateway")
    assert values(TaskProgress(context).catch_up(), "action_status") == ["Failed"]
    assert read_quarantined_records(context, "task_events") == ["Bad gateway"]


def test_truncated_asset_page_is_quarantined_and_blocks_deletes(context, respond):
    def make_asset_page(uuid: str) -> str:
        return json.dumps(
            {"assets": [{"id": uuid, "last_seen": "2024-01-29T00:00:00Z"}]}
        )

    for offset, uuid in enumerate(["listed", "on the lost page", "gone"]):
        respond("scanner_assets", make_asset_page(uuid), 30, offset=offset)
        respond(
            "scanner_findings", {"vulnerabilities": [{"plugin_id": 1}]}, 30, parent=uuid
        )
    respond("scanner_assets", make_asset_page("listed"))
    respond("scanner_assets", make_asset_page("on the lost page")[:-5], offset=1)
    scanner.scanner_sync(context)
    assert read_quarantined_records(context, "scanner_assets") == [
        make_asset_page("on the lost page")[:-5]
    ]
    with pytest.raises(IncompletePollError, match="offset 1"):
        scanner.delete_unreported_assets(context)

    respond("scanner_assets", make_asset_page("on the lost page"), offset=1)
    with pytest.raises(IncompletePollError, match="merge the rest"):
        scanner.delete_unreported_assets(context)
    findings_table = context.warehouse.scanner_findings
    assert findings_table.read().count() == 3
    scanner.upsert_assets(context)
    scanner.delete_unreported_assets(context)
    assert values(findings_table.read(), "asset_uuid") == ["listed", "on the lost page"]


def test_incomplete_poll_leaves_inventory_unchanged_but_appends_events(
    context, respond
):
    respond("agent_endpoints", page({"endpointId": 1}, {"endpointId": 2}), 30)
    inventory.sync_endpoints(context)
    respond("agent_endpoints", page({"endpointId": 1}))
    respond("agent_endpoints", "<html>", offset=1)
    respond("incident_events", page(detected(1)))
    respond("incident_events", "", offset=1)
    assert list(runs.scheduled_refresh(context, ["endpoints", "incidents"])) == [
        "endpoints"
    ]
    assert values(context.warehouse.endpoints.read(), "endpoint_id") == [1, 2]
    assert context.warehouse.events(INCIDENTS).count() == 1
    assert read_quarantined_records(context, "agent_endpoints") == ["<html>"]
    assert read_quarantined_records(context, "incident_events") == [""]


def test_endpoint_sync_scans_only_latest_poll_partition(context, respond, tmp_path):
    for day in (30, 31):
        respond("agent_endpoints", page({"endpointId": day}), day)
    # Corrupt the earlier poll so the read fails if its partition is scanned.
    (
        tmp_path / "agent_endpoints" / f"run_ms={epoch_millis(january(30))}" / "1.jsonl"
    ).write_text("{")
    inventory.sync_endpoints(context)
    assert values(context.warehouse.endpoints.read(), "endpoint_id") == [31]


def test_response_exceeding_its_sequence_number_range_raises(
    context, respond, monkeypatch
):
    monkeypatch.setattr(responses, "SEQ_PER_RESPONSE", 2)
    respond("incident_events", page(*map(detected, range(3))))
    with pytest.raises(PySparkException, match="more than 2 records"):
        values(context.feeds.read("incident_events"), "seq")


def test_patch_tags_load_from_separate_tag_pages(context, respond):
    def make_tag_record(product_hash: str | None, tag: str) -> dict:
        hashtag = {
            "organizationEndpointPublisherProductHashtagsHashtag": {"hashtagTag": tag}
        }
        return {"publisherProductHash": product_hash} | hashtag

    level = {
        "organizationPublisherProductsScoresSensitivityLevel": {
            "sensitivityLevelName": "Low"
        }
    }
    scores = {"organizationPublisherProductsOrganizationPublisherProductsScores": level}
    respond(
        "applications",
        page(*({"publisherProductHash": name} | scores for name in "ab")),
    )
    tags = (
        make_tag_record("a", "#has_patch"),
        make_tag_record("b", "#HAS_PATCH"),
        make_tag_record("c", ""),
        make_tag_record(None, "x"),
    )
    respond("tag_pages", page(*tags, tags[0]))
    respond("tag_pages", "Bad gateway", offset=5)
    assert runs.scheduled_refresh(context, ["apps", "patch_tags"]) == {}
    stored = rows(
        context.warehouse.patch_tags.read(), "product_hash", "has_patch", "in_catalogue"
    )
    assert stored == [("a", True, True), ("b", False, True), ("c", False, False)]
    rejected = dict(rows(context.warehouse.rejected_tags.read(), "reason", "record"))
    assert rejected.pop("bad page") == "Bad gateway" and list(rejected) == [
        "missing product_hash"
    ]
    [patchable_df] = views.select(context, ["apps_with_patch"]).values()
    assert values(patchable_df, "product_hash") == ["a"]
