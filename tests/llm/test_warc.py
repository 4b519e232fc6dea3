import io
import shutil
from datetime import datetime
from pathlib import Path

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsift.llm import warc
from fleetsift.llm.kernels.bundles import BundleReader, BundleWriter
from tests.compare import assert_same_rows, rows, values
from tests.llm.corpora import pages

CAPTURED_AT = datetime(2024, 1, 31)
LARGE = "é" * 50
SMALL = "s" * 99
LONG = "<p>long</p>" * 200_000

# Synthetic pages as (page_id, url, html, expected record_type, expected refers_to).
CASES = [
    (5, "http://a.example/5", LARGE, "revisit", 2),
    (2, "http://a.example/2", LARGE, "response", None),
    (2, "http://a.example/2", LARGE, "revisit", 2),
    (None, None, LARGE, "revisit", 2),
    (3, "http://a.example/3", SMALL, "response", None),
    (3, "http://a.example/3", SMALL, "response", None),
    (4, "", None, "response", None),
    (
        6,
        "http://a.example/\r\nWARC-Type: x é",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "response",
        None,
    ),
    (-7, "http://a.example/long", LONG, "response", None),
    *(
        (n, f"http://b.example/{n}", f"page {n} " * 40, "response", None)
        for n in range(10, 60)
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = pages(spark, [case[:3] for case in CASES])
    warc.write_archive(
        pages_df, str(archive_dir), CAPTURED_AT, frame_bytes=3000, bundle_bytes=2000
    )
    return archive_dir


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, archive):
    records_df = warc.read_archive(spark, str(archive))
    assert set(values(records_df.filter("record_type = 'revisit'"), "payload")) == {b""}
    assert values(records_df.filter("page_id = 6"), "url") == [
        "http://a.example/%0D%0AWARC-Type:%20x%20%C3%A9"
    ]
    actual = rows(
        warc.resolve_revisits(records_df),
        "page_id",
        "payload",
        "record_type",
        "refers_to",
    )
    assert_same_rows(
        actual, [(n, (html or "").encode(), *rest) for n, _, html, *rest in CASES]
    )


def test_standard_zstd_decompressor_yields_only_warc_records(archive):
    bundles = list((archive / "bundles").iterdir())
    assert len(bundles) > 2
    n_records = 0
    for bundle in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), 1 << 16, True
        )
        content = reader.read()
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        n_records += content.count(b"\r\nWARC-Date: 2024-01-31T00:00:00Z\r\n")
    assert n_records == len(CASES)


def test_fetch_records_by_id(spark, archive):
    requested_df = warc.read_archive(spark, str(archive)).filter(
        "page_id IN (11, 42, -7)"
    )
    assert rows(warc.fetch_records(requested_df, str(archive))) == rows(requested_df)


def test_read_archive_ignores_orphaned_bundles_from_failed_attempts(
    spark, archive, tmp_path
):
    copy_dir = Path(shutil.copytree(archive, tmp_path / "copy"))
    shutil.copy(
        next((copy_dir / "bundles").iterdir()),
        copy_dir / "bundles" / "left-behind.warc.zst",
    )
    assert warc.read_archive(spark, str(copy_dir)).count() == len(CASES)


def test_write_archive_raises_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_archive(pages(spark, []), str(archive), CAPTURED_AT)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(pages(spark, []), str(tmp_path), CAPTURED_AT)
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


@given(st.lists(st.tuples(st.text(), st.binary(min_size=1))), st.integers(1, 40))
@settings(deadline=None)
def test_bundle_supports_random_access(records, frame_bytes):
    stream = io.BytesIO()
    writer = BundleWriter(stream, frame_bytes)
    for record_id, record in records:
        writer.add(record_id, record)
    writer.finish()
    reader = BundleReader(stream)
    actual = [
        (key, reader.record(*location)) for key, *location in reversed(reader.index())
    ]
    assert actual == records[::-1]


def test_frames_are_independent_and_corruption_is_detected():
    stream = io.BytesIO()
    writer = BundleWriter(stream, frame_bytes=10)
    for record in ("first", "next", "a third record"):
        writer.add(record[0], record.encode())
    writer.finish()
    # Deliberately corrupt the first frame.
    reader = BundleReader(io.BytesIO(stream.getvalue().replace(b"first", b"wrong")))
    assert reader.index() == [["f", 0, 0, 5], ["n", 0, 5, 4], ["a", 1, 0, 14]]
    assert reader.record(1, 0, 14) == b"a third record"
    with pytest.raises(zstandard.ZstdError):
        reader.record(0, 5, 4)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(stream.getvalue()[:-1]))
