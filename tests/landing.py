"""A test landing zone and feed record factories. All hosts, people and CVEs are fictional."""

import os
import time
from datetime import datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsift.functions.times import NANOS_PER_MS, to_epoch_nanos
from fleetsift.normalize.events import DETECTED, IMPERSONATION_ATTEMPT, MITIGATED
from fleetsift.schema import to_ddl
from fleetsift.sources.schemas import FEED_SCHEMAS


@cache
def arrow_schema(feed: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(FEED_SCHEMAS[feed])))


def january(day: int, **later: float) -> datetime:
    return datetime(2024, 1, day) + timedelta(**later)


def epoch_millis(timestamp: datetime) -> int:
    return to_epoch_nanos(timestamp) // NANOS_PER_MS


class LandingZone:
    """A directory of initially empty feeds. Each call to ``land`` adds one Parquet file."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._seq = count(1)
        self._clock = count(int(time.time()))
        for feed in FEED_SCHEMAS:
            self.land(feed)

    def land(self, feed: str, *rows: dict, run_at: datetime = january(31)) -> Path:
        """Write the rows, in order, to a new feed file as part of the poll at ``run_at``."""
        records = [{"seq": next(self._seq), "run_at": run_at} | row for row in rows]
        landed_at = next(self._clock)
        file_path = Path(self.path, f"{feed}.parquet", f"{landed_at}.parquet")
        file_path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = file_path.with_name("_landing")
        pq.write_table(pa.Table.from_pylist(records, arrow_schema(feed)), staging_path)
        os.utime(staging_path, (landed_at, landed_at))
        return staging_path.rename(file_path)


def endpoint(number: int, **fields) -> dict:
    identity = {"endpoint_name": f"host-{number}", "endpoint_hash": f"hash-{number}"}
    return {"endpoint_id": number} | identity | fields


def make_event(event_type: str, at: datetime, number: int = 1, **fields) -> dict:
    timestamps = {
        "created_nano": to_epoch_nanos(at),
        "created_ms": epoch_millis(at),
        "updated_ms": epoch_millis(at),
    }
    return endpoint(number) | timestamps | {"event_type": event_type} | fields


def make_detection(
    at: datetime, cve: str | None = "CVE-1", severity: str = "High", **fields
) -> dict:
    return make_event(
        DETECTED, at, vulnerability={"cve": cve, "severity": severity}, **fields
    )


def mitigation(
    at: datetime, cve: str | None = "CVE-1", severity: str = "High", **fields
) -> dict:
    return make_event(
        MITIGATED, at, vulnerability={"cve": cve, "severity": severity}, **fields
    )


def attempt(at: datetime, process: str = "tool.exe", **fields) -> dict:
    details = {
        "victim_product": "Mail",
        "parent_name": "shell",
        "name": process,
        "user_name": "u",
    }
    return make_event(IMPERSONATION_ATTEMPT, at, process=details, **fields)


def make_task_event(
    created: datetime, updated: datetime, status: str, number: int = 1, **fields
) -> dict:
    version = {
        "task_id": 1,
        "automation_id": 1,
        "created_nano": to_epoch_nanos(created),
        "updated_nano": to_epoch_nanos(updated),
        "created_ms": epoch_millis(created),
        "updated_ms": epoch_millis(updated),
        "task_type": "ApplyPublisherProductVersionsPatchs",
        "product_name": "Editor",
        "patch": {"name": "P-1"},
        "package": {"status": status, "message": ""},
    }
    return endpoint(number) | version | fields


def make_vulnerability_page(number: int, *cves: str | None, **fields) -> dict:
    records = [{"vulnerability": {"id": 1, "cve": cve}} for cve in cves]
    page = {"page_offset": 0, "total_count": len(cves), "records": records}
    return endpoint(number) | page | fields


def make_asset(uuid: str | None, name: str | None = None, **fields) -> dict:
    return {
        "asset_uuid": uuid,
        "hostname": [name],
        "last_seen": "2024-01-20T00:00:00Z",
    } | fields


def make_finding(uuid: str, cve: str | None = "CVE-1", **fields) -> dict:
    defaults = {"plugin_id": 1, "severity_default_id": 3, "vulnerability_state": "OPEN"}
    return {"asset_uuid": uuid, "cve": cve} | defaults | fields
