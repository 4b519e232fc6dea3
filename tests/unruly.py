"""Generate fuzzed feeds that satisfy only the collector's data contract.

Values are drawn from small pools to force key collisions. Optional fields are sometimes null,
timestamps may be inconsistent with their keys or out of range, and rows arrive out of poll order.
"""

import json
from datetime import datetime
from random import Random

import pyarrow as pa

from fleetsift.functions.times import MS_PER_HOUR, MS_PER_MINUTE, NANOS_PER_MS
from tests.landing import LandingZone, arrow_schema, january, epoch_millis

ROW_COUNTS = {
    "agent_endpoints": 60,
    "attribute_pages": 25,
    "endpoint_groups": 40,
    "installed_software": 150,
    "applications": 40,
    "vulnerability_pages": 110,
    "patch_pages": 90,
    "incident_events": 1200,
    "task_events": 500,
    "scanner_assets": 70,
    "scanner_findings": 400,
    "score_lines": 200,
}
NON_NULL_COLUMNS = {
    "agent_endpoints": {"endpoint_id"},
    "endpoint_groups": {"group_id"},
    "applications": {"product_hash"},
    "vulnerability_pages": {"endpoint_hash"},
    "patch_pages": {"endpoint_hash"},
    "incident_events": {"created_ms", "created_nano", "updated_ms", "event_type"},
    "task_events": {"created_ms", "created_nano", "updated_ms", "updated_nano"},
    "scanner_findings": {"asset_uuid"},
    "score_lines": {"fetched_at", "file_name", "line_text"},
}
FEEDS_WITHOUT_DUPLICATES = {
    "attribute_pages",
    "vulnerability_pages",
    "patch_pages",
    "score_lines",
}

TEXTS = [
    "",
    " ",
    "a",
    "A",
    'x, "y"; z',
    "two\r\nlines\n",
    "back\\slash",
    "é'😀",
    "\ufffd",
    "a|b",
]
HOSTNAMES = [
    *(
        "korval-web1",
        "KORVAL-WEB1.corp.example",
        " Korval-Web1 ",
        "korval-web2",
        "korval-web11",
    ),
    *("vespik-meztin-1", "oldrun-diseño", "oldrun-diseno", "localhost", "10.0.0.7"),
    *("", ".x", "a|b"),
]
CVES = ["CVE-1", "CVE-1", "CVE-2", "CVE-3", "cve-1", "Error", "N/A", ""]
STATUSES = [
    "Waiting",
    "Succeeded",
    "Succeeded",
    "Failed",
    "PendingReboot",
    "waiting",
    "",
]
TIMESTAMP_STRINGS = [
    *(
        "2024-01-20T10:00:00Z",
        "2024-01-22T10:00:00.250-05:00",
        "2024-01-23T23:59:59+13:45",
    ),
    *(
        "2024-01-01T00:00:00Z",
        "2023-12-31T23:59:59.999Z",
        "2024-02-30T00:00:00Z",
        "2024-01-20",
    ),
    "2024-01-20T10:00:00Z\n",
]
BASE_TIMES = [datetime(2023, 5, 30), datetime(2023, 7, 31), datetime(2023, 8, 30)]
BASE_TIMES += [
    datetime(2023, 9, 3),
    datetime(2023, 10, 1),
    *map(january, (24, 25, 28, 31)),
]
TIME_OFFSETS_MS = [
    0,
    0,
    1,
    -1,
    30 * MS_PER_MINUTE,
    MS_PER_HOUR + 1,
    4 * MS_PER_HOUR,
    72 * MS_PER_HOUR,
]
EVENT_TIMES_MS = [
    epoch_millis(base) + offset for base in BASE_TIMES for offset in TIME_OFFSETS_MS
]
BUCKET_NODE_NAMES = [
    *(
        "sensitivityLevelRanks",
        "x.sensitivityLevelNames.raw",
        "patchDescriptions",
        "other",
    ),
    *(
        "patchReleaseDates",
        "externalReferenceIds",
        "patchIds",
        "externalReferenceSourceIds",
    ),
]
VALUES_BY_COLUMN = {
    "run_at": [
        january(22),
        january(24),
        january(28),
        january(28, hours=8),
        january(31),
    ],
    "fetched_at": [january(29), january(30), january(30)],
    "endpoint_id": [5_000_000_000 + number for number in range(9)],
    "endpoint_hash": ["", "h1", "h2", "h3", "H3", "h4"],
    "asset_uuid": ["", *(f"u{number}" for number in range(13))],
    "product_hash": [f"p{number}" for number in range(25)],
    **dict.fromkeys(("endpoint_name", "hostname", "fqdn"), HOSTNAMES),
    "ipv4": ["", "127.0.0.1", *(f"10.0.0.{number}" for number in range(40))],
    "cve": CVES,
    "scanner_findings.cve": [
        *CVES,
        "CVE-1,\tCVE-2 ,",
        '["CVE-1", "CVE-1"]',
        "[]",
        " CVE-1",
    ],
    "severity": ["Low", "High", "Critical", "critical", "Error", "Info", ""],
    "risk_level": [
        "Low",
        "Medium",
        "High",
        "High",
        "Very High",
        "low",
        "Low to Medium",
    ],
    "severity_default_id": [0, 1, 4, 4, 7],
    "vulnerability_state": ["OPEN", "OPEN", "open", "FIXED", "Patched", " fixed"],
    "event_type": [
        *["DetectedVulnerability", "MitigatedVulnerability", "DetectedVulnerability"]
        * 3,
        *(
            "ImpersonationAttempt",
            "ImpersonationAttempt",
            "NewEndpoint",
            "EndpointRemoved",
        ),
        *(
            "NewPublisherProduct",
            "NewPublisherOperatingSystem",
            "detectedvulnerability",
        ),
    ],
    "task_type": [
        "ApplyPublisherProductVersionsPatchs",
        "ApplyPublisherOperatingSystemVersionsPatchsLater",
        *("RunScript", "ActivateAgent", "ActivateAgentRunScript", "runscript", ""),
    ],
    **dict.fromkeys(("task_status", "status"), STATUSES),
    **dict.fromkeys(("name", "product_name", "os_name"), ["a", "a", "A", "b,c;", ""]),
    "group_name": ["All Assets", "Sales", "Sales", "", "é", "😀", "\ufffd"],
    **dict.fromkeys(("last_seen", "first_found", "last_found"), TIMESTAMP_STRINGS),
    **dict.fromkeys(
        ("created_ms", "updated_ms", "token_ms"),
        [*EVENT_TIMES_MS, -1, 0, 10**15, -(10**15)],
    ),
    "detected_ms": [*EVENT_TIMES_MS[:30], 0, -5],
    **dict.fromkeys(
        ("created_nano", "updated_nano"),
        [ms * NANOS_PER_MS + nanos for ms in EVENT_TIMES_MS for nanos in range(-3, 9)],
    ),
    "task_events.created_nano": [
        ms * NANOS_PER_MS + nanos for ms in EVENT_TIMES_MS for nanos in (0, 1)
    ],
    "release_date": [
        0,
        -3,
        1,
        1_700_000_000,
        10**10,
        10**10 + 1,
        1_700_000_000_000,
        10**17,
    ],
    "page_offset": [0, 0, 500, 1000],
    "total_count": [0, 1, 2, 3],
    "version_name": [
        "3.9",
        "3.10",
        "3,10,0",
        " 03.10.1 ",
        "3.1-beta",
        "1.2.3.4.5",
        "4\n",
        "",
        "٣",
    ],
    "hashtags": ["#has_patch", "#HAS_PATCH", "#has_patch_pending", "#other"],
    "impact_terms": [
        "HighVulnerabilityCVSS",
        "xHighVulnerabilityCVSS",
        "HighPredictedAttackSurface",
    ],
    "exploitability_notes": [
        "#has_patch",
        "a #has_patch_b",
        "#new_vulnerability_published",
        "",
    ],
    "patch_pages.name": BUCKET_NODE_NAMES,
    "patch_pages.id": [
        "7",
        "007",
        "1700000000000",
        "1700000000",
        "9" * 19,
        "-1",
        "7\n",
        "P-1",
        "",
    ],
    "file_name": [
        "s-2023-08-30.csv",
        "s-2024-01-25-2024-01-26",
        "2024-02-30 2024-01-01",
        "none",
    ],
    "line_text": [
        *(f"CVE-{cve},0.{score},1" for cve in (1, 2) for score in range(4)),
        *(
            " CVE-3\t, 5e-3 ,.5\r",
            "cve-1,1.,0",
            "Error,0,0",
            "#CVE-1,0,0",
            " #x,0,0",
            ",0,0",
            "",
        ),
        *(
            "CVE-4,1.1,0",
            "CVE-4,-0,0",
            "CVE-4,NaN,0",
            "CVE-4,0,0,",
            "CVE-4,1d,0",
            "CVE-4,1e999,0",
        ),
    ],
}
VALUES_BY_TYPE = {
    pa.string(): TEXTS,
    pa.int64(): [-1, 0, 1, 2, 3, 2**40],
    pa.float64(): [0.0, 3.9, 3.95, 6.9, 7.125, 8.9, 9.0, 10.0],
    pa.bool_(): [True, False],
}


def land_fuzzed_feeds(landing: LandingZone, seed: int) -> LandingZone:
    rng = Random(seed)
    for feed, row_count in ROW_COUNTS.items():
        rows = [_row(rng, feed) | {"seq": 3 * i} for i in range(row_count)]
        if feed not in FEEDS_WITHOUT_DUPLICATES:
            rows += rng.sample(rows, row_count // 10)
        rng.shuffle(rows)
        landing.land(feed, *rows[::2])
        landing.land(feed, *rows[1::2])
    return landing


def _row(rng: Random, feed: str) -> dict:
    def random_value(name: str, data_type: pa.DataType, nullable: bool = True):
        if nullable and rng.random() < 0.1:
            return None
        if pa.types.is_struct(data_type):
            return {
                field.name: random_value(field.name, field.type) for field in data_type
            }
        if pa.types.is_list(data_type):
            length = rng.choice((0, 1, 1, 2, 5))
            return [random_value(name, data_type.value_type) for _ in range(length)]
        if name == "body":
            return _random_attribute_page(rng)
        return rng.choice(
            VALUES_BY_COLUMN.get(f"{feed}.{name}")
            or VALUES_BY_COLUMN.get(name)
            or VALUES_BY_TYPE[data_type]
        )

    required_columns = {"run_at", "page_offset", *NON_NULL_COLUMNS.get(feed, ())}
    return {
        f.name: random_value(f.name, f.type, f.name not in required_columns)
        for f in arrow_schema(feed)
    }


def _random_attribute_page(rng: Random) -> str:
    def random_record() -> dict:
        return {
            "endpointAttributesEndpoint": {
                "endpointId": rng.choice(
                    [1, 1, 2, 2**40, -3, 1.5, "x", None, {"a": 1}, [1]]
                ),
                "endpointName": rng.choice([*HOSTNAMES, None]),
                "endpointHash": rng.choice(TEXTS),
            },
            "endpointAttributesAttribute": {
                "attributeExternalId": rng.choice([*TEXTS, None]),
                "attributeAttributeSource": {"attributeSourceName": rng.choice("ab")},
            },
        }

    records = [*(random_record() for _ in range(6)), None, 3, [random_record()], {}]
    rng.shuffle(records)
    page = {
        "serverResponseCount": rng.choice([9, "many"]),
        "serverResponseObject": records,
    }
    body = json.dumps(page, indent=rng.choice([None, 1]))
    malformed_bodies = [
        body[:-1],
        body[:200],
        f"{body} x",
        f"[{body}]",
        '{"serverResponseObject": {}}',
        "",
    ]
    return body if rng.random() < 0.6 else rng.choice(malformed_bodies)
