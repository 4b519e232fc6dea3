"""Mappings from feed columns to JSON paths in the agent and scanner API responses.

The paths use the APIs' own field names, misspellings included.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from fleetsift.schema import drop_fields
from fleetsift.sources.schemas import FEED_SCHEMAS, TAG_PAGES_FEED


@dataclass(frozen=True)
class NestedFields:
    """Mapping for the object or each array element at ``path``. An empty path is the current node."""

    path: str
    content: "Fields | str"


Fields = Mapping[str, str | NestedFields]
FieldSpec = str | NestedFields | Fields

# Path segment that selects the first element of an array.
FIRST_INDEX = "0"


@dataclass(frozen=True)
class Resource:
    """Mapping from an API resource's responses to the rows of a feed.

    Attributes:
        records: Response field that holds the array of records.
        fields: Feed columns extracted from each record, or the whole response if ``keeps_pages``.
        request: Feed columns available only from the request, mapped to their request fields.
        keeps_pages: If true, emit one row per response (including failures), not one per record.
    """

    fields: Fields
    records: str = "serverResponseObject"
    request: Mapping[str, str] = field(default_factory=dict)
    keeps_pages: bool = False


def _endpoint_fields(path: str, *columns: str) -> dict[str, str]:
    api_field_names = {
        "endpoint_id": "endpointId",
        "endpoint_name": "endpointName",
        "endpoint_hash": "endpointHash",
    }
    return {
        column: f"{path}.{api_field_names[column]}"
        for column in columns or api_field_names
    }


_EVENT_TIME_FIELDS = {
    "created_nano": "analyticsEventCreatedAtNano",
    "created_ms": "analyticsEventCreatedAt",
    "updated_ms": "analyticsEventUpdatedAt",
}
_VULNERABILITY_FIELDS = {
    "cve": "vulnerabilityExternalReference.externalReferenceExternalId",
    "severity": "vulnerabilitySensitivityLevel.sensitivityLevelName",
    "base_score": "vulnerabilityV3BaseScore",
    "exploitability": "vulnerabilityV3ExploitabilityLevel",
    "summary": "vulnerabilitySummary",
}

_ENDPOINT_FIELDS = {
    "endpoint_id": "endpointId",
    "endpoint_name": "endpointName",
    "endpoint_hash": "endpointHash",
    "alive": "endpointAlive",
    "connected_by_proxy": "endpointConnectedByProxy",
    "os_name": "endpointOperatingSystem.operatingSystemName",
    "agent_version": "endpointVersion.versionName",
    "substatus": "endpointEndpointSubStatus.endpointSubStatusName",
    "created_ms": "endpointCreatedAt",
    "updated_ms": "endpointUpdatedAt",
    "token_ms": "endpointTokenGenerationTime",
    "scores": NestedFields(
        "endpointEndpointScores",
        {
            "exploitability_factors": NestedFields(
                "endpointScoresExploitabilityRiskFactors",
                {"term": "riskFactorTerm", "description": "riskFactorDescription"},
            ),
            "impact_factors": NestedFields(
                "endpointScoresImpactRiskFactors",
                {"term": "riskFactorTerm", "score": "riskFactorScore"},
            ),
        },
    ),
}

# Covers both response types: the group list, followed by each group's member endpoints.
_GROUP_FIELDS = {
    "group_id": "organizationEndpointGroupId",
    "group_name": "organizationEndpointGroupName",
    "team": NestedFields(
        "organizationEndpointGroupOrganizationTeam",
        {"id": "organizationTeamId", "name": "organizationTeamName"},
    ),
    "endpoint_id": "endpointId",
}

_INSTALLATION_FIELDS = {
    **_endpoint_fields(
        "organizationEndpointPublisherProductVersionsEndpoint",
        "endpoint_id",
        "endpoint_name",
    ),
    "application": NestedFields(
        "organizationEndpointPublisherProductVersionsApplication",
        {"id": "applicationId", "name": "applicationName"},
    ),
    "product_id": "organizationEndpointPublisherProductVersionsProduct.productId",
    "product_hash": "publisherProductHash",
    "raw_entry_name": NestedFields(
        "organizationEndpointPublisherProductVersionsProductRawEntry",
        "productRawEntryName",
    ),
    "publisher_name": "organizationEndpointPublisherProductVersionsPublisher.publisherName",
    "version_name": "organizationEndpointPublisherProductVersionsVersion.versionName",
    "os_family": NestedFields(
        "organizationEndpointPublisherProductVersionsOperatingSystemFamily",
        "operatingSystemFamilyName",
    ),
}

_APPLICATION_FIELDS = {
    "product_hash": "publisherProductHash",
    "product_id": "organizationPublisherProductsProduct.productId",
    "product_name": "organizationPublisherProductsProduct.productName",
    "updated_ms": "organizationPublisherProductsUpdatedAt",
    "scores": NestedFields(
        "organizationPublisherProductsOrganizationPublisherProductsScores",
        {
            "score": "organizationPublisherProductsScoresScore",
            "risk_level": NestedFields(
                "organizationPublisherProductsScoresSensitivityLevel",
                "sensitivityLevelName",
            ),
            "impact_terms": NestedFields(
                "organizationPublisherProductsScoresImpactRiskFactors", "riskFactorTerm"
            ),
            "exploitability_notes": NestedFields(
                "organizationPublisherProductsScoresExploitabilityRiskFactors",
                "riskFactorDescription",
            ),
        },
    ),
}

_VULNERABILITY_PAGE_FIELDS = {
    **_endpoint_fields(
        "serverResponseObject.0.organizationEndpointVulnerabilitiesEndpoint",
        "endpoint_id",
        "endpoint_name",
    ),
    "total_count": "serverResponseCount",
    "records": NestedFields(
        "serverResponseObject",
        {
            "vulnerability": NestedFields(
                "organizationEndpointVulnerabilitiesVulnerability",
                {"id": "vulnerabilityId", **_VULNERABILITY_FIELDS},
            ),
            "product_name": "organizationEndpointVulnerabilitiesProduct.productName",
            "os_name": "organizationEndpointVulnerabilitiesOperatingSystem.operatingSystemName",
            "raw_entry_name": NestedFields(
                "organizationEndpointVulnerabilitiesProductRawEntry",
                "productRawEntryName",
            ),
            "version_name": "organizationEndpointVulnerabilitiesVersion.versionName",
            "sub_version": "organizationEndpointVulnerabilitiesSubVersion.subVersionName",
            "patch": NestedFields(
                "organizationEndpointVulnerabilitiesPatch",
                {
                    "id": "patchId",
                    "name": "patchName",
                    "release_date": "patchReleaseDate",
                },
            ),
            "created_ms": "organizationEndpointVulnerabilitiesCreatedAt",
            "updated_ms": "organizationEndpointVulnerabilitiesUpdatedAt",
        },
    ),
}


def _bucket_node_fields(depth: int) -> NestedFields:
    child_fields = {"children": _bucket_node_fields(depth - 1)} if depth > 1 else {}
    node_fields = {"name": "aggregationName", "id": "aggregationId", **child_fields}
    return NestedFields("aggregationAggregations", node_fields)


_PATCH_PAGE_FIELDS = {
    "total_count": "serverResponseCount",
    "patch_buckets": NestedFields(
        "serverResponseObject",
        {"id": "aggregationId", "children": _bucket_node_fields(3)},
    ),
}

_INCIDENT_EVENT_FIELDS = {
    "event_type": "incidentEventIncidentEventType",
    **_EVENT_TIME_FIELDS,
    **_endpoint_fields("incidentEventEndpoint"),
    "endpoint_os": "incidentEventEndpoint.endpointOperatingSystem.operatingSystemName",
    "endpoint_external_id": NestedFields(
        "incidentEventEndpoint.endpointEndpointExternalReferences",
        "endpointExternalReferencesExternalReference.externalReferenceExternalId",
    ),
    "detected_ms": "incidentEventDetecetdDate",
    "patch_id": "patchId",
    "vulnerability": NestedFields(
        "incidentEventVulnerability",
        {
            **_VULNERABILITY_FIELDS,
            "threat_level_id": "vulnerabilitySensitivityLevel.threatLevelId",
        },
    ),
    "os": NestedFields(
        "incidentEventOrganizationPublisherOperatingSystems",
        {
            "publisher_id": "organizationPublisherOperatingSystemsPublisher.publisherId",
            "publisher_name": "organizationPublisherOperatingSystemsPublisher.publisherName",
            "name": "organizationPublisherOperatingSystemsOperatingSystem.operatingSystemName",
        },
    ),
    "product": NestedFields(
        "incidentEventOrganizationPublisherProducts",
        {
            "publisher_id": "organizationPublisherProductsPublisher.publisherId",
            "publisher_name": "organizationPublisherProductsPublisher.publisherName",
            "name": "organizationPublisherProductsProduct.productName",
        },
    ),
    "process": NestedFields(
        "",
        {
            "victim_product": NestedFields(
                "incidentEventPublisherProductProcesses",
                "publisherProductProcessesProduct.productName",
            ),
            "parent_name": "incidentEventParentProcess.processName",
            "name": "incidentEventProcess.processName",
            "user_name": "incidentEventAttributes.attributeExternalId",
        },
    ),
}

_TASK_EVENT_FIELDS = {
    "task_id": "taskEndpointsEventTask.taskId",
    **_EVENT_TIME_FIELDS,
    "updated_nano": "analyticsEventUpdatedAtNano",
    **_endpoint_fields("taskEndpointsEventEndpoint"),
    "endpoint_status": "taskEndpointsEventEndpoint.endpointEndpointStatus.endpointStatusName",
    "automation_id": "taskEndpointsEventTask.taskAutomation.automationId",
    "automation_name": "taskEndpointsEventTask.taskAutomation.automationName",
    "team_name": NestedFields(
        "taskEndpointsEventTask.taskAutomation",
        "automationOrganizationTeam.organizationTeamName",
    ),
    "run_sequence": "taskEndpointsEventTask.taskAutomationRun.automationRunSequence",
    "task_user": NestedFields(
        "taskEndpointsEventTask.taskUser",
        {"first_name": "userFirstName", "last_name": "userLastName"},
    ),
    "task_type": "taskEndpointsEventTask.taskTaskType.taskTypeName",
    "task_status": "taskEndpointsEventTask.taskTaskStatus.taskStatusName",
    "publisher_name": "taskEndpointsEventTask.taskPublisher.publisherName",
    "product_name": "taskEndpointsEventTask.taskProduct.productName",
    "os_name": "taskEndpointsEventTask.taskOperatingSystem.operatingSystemName",
    "patch": NestedFields(
        "taskEndpointsEventTask.taskPatch",
        {
            "name": "patchName",
            "file_name": "patchFileName",
            "release_date": "patchReleaseDate",
            "description": "patchDescription",
        },
    ),
    "package": NestedFields(
        "taskEndpointsEventOrganizationEndpointPatchPatchPackages",
        {
            "status": "organizationEndpointPatchPatchPackagesActionStatus.actionStatusName",
            "message": "organizationEndpointPatchPatchPackagesStatusMessage",
        },
    ),
}


def _passthrough_fields(feed: str) -> dict[str, str]:
    """Return an identity mapping, since scanner feeds keep the API's field names."""
    return {
        name: name
        for name in drop_fields(FEED_SCHEMAS[feed], "seq", "run_at", "asset_uuid")
    }


_ENDPOINT_REQUEST_FIELDS = {"endpoint_hash": "parent", "page_offset": "offset"}
_UNPARSED_PAGES = Resource(
    {}, request={"page_offset": "offset", "body": "body"}, keeps_pages=True
)

RESOURCES = {
    "agent_endpoints": Resource(_ENDPOINT_FIELDS),
    "attribute_pages": _UNPARSED_PAGES,
    TAG_PAGES_FEED: _UNPARSED_PAGES,
    "endpoint_groups": Resource(_GROUP_FIELDS, request={"group_id": "parent"}),
    "installed_software": Resource(_INSTALLATION_FIELDS),
    "applications": Resource(_APPLICATION_FIELDS),
    "vulnerability_pages": Resource(
        _VULNERABILITY_PAGE_FIELDS, request=_ENDPOINT_REQUEST_FIELDS, keeps_pages=True
    ),
    "patch_pages": Resource(
        _PATCH_PAGE_FIELDS,
        request={**_ENDPOINT_REQUEST_FIELDS, "endpoint_name": "parent_name"},
        keeps_pages=True,
    ),
    "incident_events": Resource(_INCIDENT_EVENT_FIELDS),
    "task_events": Resource(_TASK_EVENT_FIELDS),
    "scanner_assets": Resource(
        {"asset_uuid": "id", **_passthrough_fields("scanner_assets")}, "assets"
    ),
    "scanner_findings": Resource(
        _passthrough_fields("scanner_findings"),
        "vulnerabilities",
        request={"asset_uuid": "parent"},
    ),
}
