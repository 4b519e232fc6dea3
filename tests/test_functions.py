from datetime import date, datetime
from functools import partial

import pytest

from fleetsift import Settings
from fleetsift.functions import hosts, severity, text, times
from fleetsift.functions.json import parse_object
from tests.frames import evaluate_column_function

MOMENT = datetime(2023, 11, 14, 22, 13, 20)

# This local time falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2023, 9, 3, 0, 30)

CASES = {
    "host_key": (
        hosts.host_key,
        "string",
        {None: "UNKNOWN", "": "UNKNOWN"}
        | {"web1.corp": "WEB1", "10.0.0.1": "10", ".x": "", " é": " É"},
    ),
    "business_group": (
        partial(hosts.business_group, settings=Settings(group_keywords=("AA", "BB"))),
        "string",
        {"BB-AA": "AA", "X-BB": "BB", "aa": "OTROS", None: "OTROS"},
    ),
    "severity_band": (
        severity.severity_band,
        "double",
        {3.9: "Low", 3.95: "Medium", 6.9: "Medium", 8.9: "High", 9.0: "Critical"}
        | {None: "Critical", float("nan"): "Critical"},
    ),
    "severity_name": (
        severity.severity_name,
        "string",
        {"0": "Info", "7": "7", None: None},
    ),
    "severity_rank": (
        severity.severity_rank,
        "string",
        {"Critical": 4, "low": 0, None: 0},
    ),
    "is_resolved": (
        partial(severity.is_resolved, settings=Settings()),
        "string",
        {"FIXED": True, " fixed": False, "MitigatedVulnerability": False, None: False},
    ),
    "split_cves": (
        text.split_cves,
        "string",
        {
            "A,\tB ": ["A", "B"],
            "A,": ["A", ""],
            '["A", "B"]': ["A", "B"],
            "": [""],
            None: None,
        },
    ),
    "scrub": (
        partial(text.scrub, replacements=text.VULNERABILITY_SUMMARY_REPLACEMENTS),
        "string",
        {"a,b;'c'\r\n\"d\"\\": "abc>>d\\", "x," * 20_000: "x" * 20_000, None: None},
    ),
    "flag_text": (text.flag_text, "boolean", {True: "True", False: "False", None: ""}),
    "from_epoch_ms": (
        times.from_epoch_ms,
        "bigint",
        {
            -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
            -62_135_596_800_000: datetime.min,
            -62_135_596_800_001: None,
            253_402_300_800_000: None,
            2**63 - 1: None,
        },
    ),
    "from_epoch_by_size": (
        times.from_epoch_by_size,
        "bigint",
        {1_700_000_000: MOMENT, 1_700_000_000_000: MOMENT, -(2**63): None, None: None},
    ),
    "from_epoch_by_digits": (
        times.from_epoch_by_digits,
        "bigint",
        {1_700_000_000 * 1000**power: MOMENT for power in range(4)}
        | {17_000_000_000: None},
    ),
    "parse_instant": (
        times.parse_instant,
        "string",
        {
            "2023-11-14T22:13:20Z": MOMENT,
            "2023-11-14T17:13:20.000-05:00": MOMENT,
            "2023-11-14T22:13:20": None,
            "2023-11-14T22:13:20Z\n": None,
            "2023-02-30T00:00:00Z": None,
            "2023-11-14T24:00:00Z": None,
        },
    ),
    "time_text": (
        times.time_text,
        "timestamp_ntz",
        {
            DST_GAP_TIMESTAMP: "2023-09-03 00:30:00.000",
            MOMENT.replace(microsecond=120_999): "2023-11-14 22:13:20.120",
        },
    ),
    "ms_between": (
        lambda end: times.ms_between(times.time_literal(datetime(2023, 9, 2)), end),
        "timestamp_ntz",
        {datetime(2023, 9, 4): 2 * times.MS_PER_DAY, None: None},
    ),
    "days_until": (
        partial(times.days_until, date(2024, 1, 31)),
        "timestamp_ntz",
        {datetime(2024, 1, 30, 23, 59): 1, datetime(2024, 2, 1): -1, None: None},
    ),
    "floor_div": (
        partial(times.floor_div, divisor=10),
        "bigint",
        {-1: -1, -10: -1, 9: 0, 2**62 + 11: (2**62 + 11) // 10},
    ),
    # The malformed responses are synthetic test data.
    "parse_object": (
        lambda body: parse_object(body, {"a": "int"})["a"],
        "string",
        {' {"b": [],\n "a": 1} ': 1}
        | dict.fromkeys(
            ['{"a": 1', '{"a": 1} x', '{"a": 1}]', '[{"a": 1}]', "{'a': 1}", "", None]
        ),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function(spark, name):
    function, data_type, expected = CASES[name]
    assert evaluate_column_function(spark, function, data_type, expected) == list(
        expected.values()
    )


def test_subtract_months_clamps_to_month_end():
    assert times.subtract_months(datetime(2024, 3, 31, 5), 1) == datetime(
        2024, 2, 29, 5
    )
    assert times.subtract_months(datetime(2024, 1, 31), 6) == datetime(2023, 7, 31)


@pytest.mark.parametrize(
    "text", ["20240131", "2024-1-31", "2024-01-31T00:00", "2024-02-30", ""]
)
def test_parse_day_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        times.parse_day(text)
