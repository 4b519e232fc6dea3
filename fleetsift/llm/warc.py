"""Write and read web pages as WARC 1.1 records in seekable Zstandard bundles.

Spark deduplicates the payloads and partitions the records; each task writes its own bundles.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetsift.llm.corpus import id_sort_key, text_or_empty
from fleetsift.llm.kernels.bundles import BundleReader, BundleWriter
from fleetsift.llm.kernels.ragged import BATCH_BYTES, split_batches_by_size
from fleetsift.operators.dedupe import first_per_key
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import exists, qualify_path

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 128 << 20

# A bundle's index is held in memory, so also roll over to a new bundle after this many records.
MAX_BUNDLE_RECORDS = 200_000

# Maps each record column to its WARC header.
_WARC_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "refers_to_id": "WARC-Refers-To",
    "stated_digest": "WARC-Payload-Digest",
    "page_id": "WARC-Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
_BLANK_LINE = b"\r\n\r\n"
_PRINTABLE_ASCII = bytes(range(0x21, 0x7F))

_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_WARC_HEADERS, pa.string()) | {"payload": pa.binary()}
)
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["bundle", "record_id"], pa.string())
    | dict.fromkeys(["frame", "offset", "length"], pa.int64())
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per row, with ``html`` as its payload, to a new archive on shared storage.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The row with the lowest ``page_id``
    (nulls last, ties broken by URL) becomes the ``response``. The others, including exact
    duplicates of that row, become ``revisit`` records that refer to it and have no payload.

    Null ``html`` is treated as empty, and the header for a null ID or URL is omitted. Characters
    not allowed in a URL are percent-encoded. Record IDs are derived from the content, so duplicate
    rows of the same record type share an ID. A record longer than ``frame_bytes`` gets its own
    frame, other columns are ignored, and empty input produces an archive with no bundles.

    Each task attempt writes bundles under unique names, and only those listed in the ``index``
    table belong to the archive. Spark commits that table, so retries after an executor loss do not
    duplicate records.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive")
    date = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write_partition = partial(
        _write_bundles, folder, f"{date:%Y-%m-%dT%H:%M:%SZ}", frame_bytes, bundle_bytes
    )
    index = _records(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``bundle, record_id, frame, offset, length`` for every record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``record_type, record_id, url, refers_to_id, stated_digest, page_id, payload``.

    Each bundle is read using its own footer. A corrupt bundle fails the job.
    """
    bundles = read_archive_index(spark, folder).select("bundle").distinct()
    # Each row is just a file name but expands to a large bundle, so use about one task per bundle.
    partitioned_bundles = bundles.repartition(max(bundles.count(), 1), "bundle")
    return _read_and_parse_records(
        partitioned_bundles, partial(_read_bundles, qualify_path(spark, folder))
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    locations = read_archive_index(spark, folder).join(
        record_ids.select("record_id").distinct(), "record_id"
    )
    sorted_locations = locations.repartition("bundle").sortWithinPartitions(
        "bundle", "frame"
    )
    return _read_and_parse_records(
        sorted_locations, partial(_read_records_at_offsets, qualify_path(spark, folder))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, adding that ``payload`` and its page ID as ``refers_to``.

    The ``payload`` column may hold any value derived from the original payload.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", "payload"
    )
    revisits = records.where(is_revisit).drop("payload")
    revisits = lookup(revisits, originals, ["refers_to_id"], "left")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    digest = F.concat(F.lit("sha256:"), F.sha2(payload, 256))
    rows = pages.select(
        "page_id", "url", digest.alias("stated_digest"), payload.alias("payload")
    )
    is_large = F.length("payload") >= min_revisit_bytes

    def deduplicate_by_digest(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["stated_digest"], id_sort_key("page_id"), "url")

    def with_type_and_id(
        df: DataFrame, record_type: str, *id_columns: str
    ) -> DataFrame:
        record_id = _build_record_id(record_type, *id_columns)
        return df.withColumns(
            {"record_type": F.lit(record_type), "record_id": record_id}
        )

    headers = rows.where(is_large).drop("payload")
    revisits = with_type_and_id(
        headers.exceptAll(deduplicate_by_digest(headers)), "revisit", *headers.columns
    )
    revisits = revisits.withColumn(
        "refers_to_id", _build_record_id("response", "stated_digest")
    )
    return (
        with_type_and_id(
            deduplicate_by_digest(rows.where(is_large)), "response", "stated_digest"
        )
        .unionByName(
            with_type_and_id(rows.where(~is_large), "response", *headers.columns).hint(
                "rebalance"
            )
        )
        .unionByName(revisits, allowMissingColumns=True)
        .select(*(F.col(name).cast("string") for name in _WARC_HEADERS), "payload")
    )


def _build_record_id(record_type: str, *columns: str) -> Column:
    """Build a name-based version 8 UUID in the URN format used by WARC headers."""
    hex_digest = F.sha2(
        F.concat(F.lit(record_type), F.to_json(F.struct(*columns))), 256
    )
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, r"<urn:uuid:$1-$2-8$3-8$4-$5>")


def _serialize_record(record: dict, date: str) -> bytes:
    block = _HTTP_RESPONSE_HEADER + (record["payload"] or b"")
    headers = {
        header: quote(record[column], safe=_PRINTABLE_ASCII)
        for column, header in _WARC_HEADERS.items()
        if record[column] is not None
    }
    headers["WARC-Date"] = date
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = _REVISIT_PROFILE
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(record: bytes) -> dict:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    fields = {column: headers.get(header) for column, header in _WARC_HEADERS.items()}
    return fields | {
        "payload": body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
    }


def _resolve_bundle_folder(folder: str) -> tuple[FileSystem, str]:
    """Convert an archive's Hadoop URI to the Arrow filesystem and path of its bundles."""
    scheme, _, location = folder.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(location, '/:@')}/bundles")


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_bundle_folder(folder)
    records = (
        row
        for batch in split_batches_by_size(batches, "payload")
        for row in batch.to_pylist()
    )
    for first_record in records:
        name = f"{uuid4().hex}.warc.zst"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None
        ) as stream:
            bundle = BundleWriter(stream, frame_bytes)
            for record in chain([first_record], records):
                bundle.add(record["record_id"], _serialize_record(record, date))
                if (
                    bundle.n_bytes >= bundle_bytes
                    or len(bundle.index) >= MAX_BUNDLE_RECORDS
                ):
                    break
            bundle.finish()
        yield pa.record_batch(
            [[name] * len(bundle.index), *zip(*bundle.index)], schema=_INDEX_SCHEMA
        )


def _read_bundles(folder: str, rows: Iterable[dict]) -> Iterator[bytes]:
    file_system, path = _resolve_bundle_folder(folder)
    for row in rows:
        with file_system.open_input_file(f"{path}/{row['bundle']}") as stream:
            bundle = BundleReader(stream)
            yield from (bundle.record(*location) for _, *location in bundle.index())


def _read_records_at_offsets(folder: str, rows: Iterable[dict]) -> Iterator[bytes]:
    file_system, path = _resolve_bundle_folder(folder)
    for name, locations in groupby(rows, key=lambda row: row["bundle"]):
        with file_system.open_input_file(f"{path}/{name}") as stream:
            bundle = BundleReader(stream)
            yield from (
                bundle.record(loc["frame"], loc["offset"], loc["length"])
                for loc in locations
            )


def _read_and_parse_records(
    rows: DataFrame, read_records: Callable[[Iterable[dict]], Iterator[bytes]]
) -> DataFrame:
    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed, n_bytes = [], 0
        for record in read_records(
            row for batch in batches for row in batch.to_pylist()
        ):
            parsed.append(_parse_record(record))
            n_bytes += len(record)
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(parsed, _RECORD_SCHEMA)
                parsed, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(parsed, _RECORD_SCHEMA)

    records = rows.mapInArrow(parse_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("page_id", F.col("page_id").cast("bigint"))
