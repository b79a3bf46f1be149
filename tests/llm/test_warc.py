"""Round-trip tests for WARC archives via the index, per-bundle tables and a standard zstd decoder."""

import hashlib
import io
import random
from collections import Counter

import pytest
import zstandard
from pyspark.sql.functions import lit

from doorstep.llm import queries, warc
from doorstep.llm.bundles import BundleReader, BundleWriter
from tests.llm.corpus import random_text, read_stored_rows

SMALL_FILE_LAYOUT = warc.ArchiveLayout(frame_bytes=2000, bundle_bytes=3000)
# A synthetic payload that looks like the header of another WARC record.
NESTED_WARC_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0" * 5
PAGES = [
    *[
        (n, f"http://example.com/{n}", random_text(random.Random(n), 80))
        for n in range(100, 160)
    ],
    *[(n, "http://example.com/same", NESTED_WARC_TEXT) for n in (9, 3, 7, 7)],
    *[
        (10, "u", "x" * 99),
        (11, "u", "x" * 99),
        (12, "u", "é" * 50),
        (13, "u", "é" * 50),
    ],
    *[
        (14, None, None),
        (15, "", ""),
        (16, "http://example.com/a b\r\nWARC-Type: x", "y" * 3_000_000),
    ],
    (None, "http://example.com/anonymous", NESTED_WARC_TEXT),
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.withColumns(
        {name: lit("extra") for name in ("digest", "text", "first_id")}
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "crawl 100%"
    warc.write_archive(
        make_pages_df(spark, PAGES), str(archive_dir), layout=SMALL_FILE_LAYOUT
    )
    return archive_dir


def test_round_trip_preserves_all_payloads(spark, archive, at_any_size):
    records_df = warc.read_records(warc.read_index(spark, str(archive)), str(archive))
    actual = warc.resolve_revisits(records_df, "payload").collect()
    assert Counter((row.page_id, bytes(row.payload)) for row in actual) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    revisits = [
        (row.page_id, row.response_page_id)
        for row in actual
        if row.record_type == "revisit"
    ]
    assert sorted(revisits) == [(7, 3), (7, 3), (9, 3), (13, 12)]
    urls = {row.page_id: row.url for row in actual}
    assert (urls[14], urls[16]) == (
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20x",
    )


def test_bundles_are_readable_without_index(archive):
    bundle_paths = list(archive.glob("*.warc.zst"))
    assert len(bundle_paths) > 2
    for bundle_path in bundle_paths:
        with bundle_path.open("rb") as source:
            reader = BundleReader(source)
            records = {
                record_id: reader.read(location)
                for record_id, location in reader.places().items()
            }
        zstd_reader = zstandard.ZstdDecompressor().stream_reader(
            bundle_path.read_bytes(), read_across_frames=True
        )
        decompressed = zstd_reader.read()
        assert decompressed.startswith(b"WARC/1.1\r\n")
        for record_id, record in records.items():
            assert warc.parse_record(record)["record_id"] == record_id
            assert record in decompressed


def test_corruption_is_isolated_to_one_frame():
    sink = io.BytesIO()
    writer = BundleWriter(sink, frame_bytes=100, level=3)
    records = [random.Random(n).randbytes(60) for n in range(6)]
    locations = [writer.add(str(n), record) for n, record in enumerate(records)]
    writer.finish()
    assert [location[:2] for location in locations] == [
        (0, 0),
        (0, 60),
        (1, 0),
        (1, 60),
        (2, 0),
        (2, 60),
    ]
    # Deliberately corrupt one byte of the first frame.
    sink.getbuffer()[30] ^= 1
    assert [BundleReader(sink).read(location) for location in locations[2:]] == records[
        2:
    ]
    with pytest.raises(zstandard.ZstdError):
        BundleReader(sink).read(locations[0])
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(sink.getvalue()[:-3]))


def test_ignores_partial_files_and_refuses_to_overwrite_archive(spark, archive):
    (archive / "lost.partial").write_bytes(b"half a bundle")
    index_df = warc.read_index(spark, str(archive)).filter("page_id = 12")
    assert [
        row.payload for row in warc.read_records(index_df, str(archive)).collect()
    ] == ["é".encode() * 50]
    with pytest.raises(FileExistsError):
        warc.write_archive(make_pages_df(spark, PAGES), str(archive))


def test_handles_empty_table(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path))
    assert (
        warc.read_records(warc.read_index(spark, str(tmp_path)), str(tmp_path)).count()
        == 0
    )


def test_query_round_trips_sample_pages(spark, small_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(
        read_stored_rows(small_dir, "pages", "page_id", "html")
    ):
        payload = html.encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert (
        sorted(map(tuple, queries.warc_round_trip(spark, small_dir).collect()))
        == expected
    )
