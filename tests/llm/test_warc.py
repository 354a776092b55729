import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from rowcast.llm import warc
from rowcast.llm.queries import archive_round_trip
from tests.builders import table
from tests.comparisons import to_sorted_tuples
from tests.llm.corpora import generate_text, read_parquet_rows, add_extra_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_resource_record(
    target_uri: str, block: bytes, extra_headers: bytes = b""
) -> bytes:
    headers = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n %s\r\n"
        % target_uri.encode()
    )
    return (
        headers
        + extra_headers
        + b"content-length: %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


RECORDS = [
    build_resource_record("a", b""),
    build_resource_record("b", build_resource_record("inner", b"x")),
    build_resource_record("c", b"\xff" * 3_000_000),
]


@pytest.fixture
def round_trip(spark, path):
    def run(pages_df, **options):
        archives_df = warc.write_archives(pages_df, path("raw files"), **options)
        assert (
            warc.normalise_archives(archives_df, path("out"))
            .filter("error IS NOT NULL")
            .isEmpty()
        )
        return warc.read_records(warc.read_index(spark, path("out")), path("out"))

    return run


@pytest.fixture
def normalise(spark, tmp_path, path):
    def run(content: bytes):
        (tmp_path / "in put").mkdir()
        (tmp_path / "in put/crawl.warc.gz").write_bytes(content)
        archives_df = warc.list_archives(spark, path("in put"))
        return warc.normalise_archives(archives_df, path("out")).first()

    return run


def test_duplicate_payloads_become_revisit_records_of_max_page_id(
    spark, round_trip, either_join
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, large_html),
        (7, large_html),
        (7, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (4, None),
    ]
    pages_df = table(
        spark,
        [(page_id, "http://example.org/", html) for page_id, html in rows],
        PAGES_SCHEMA,
    )
    records_df = round_trip(
        add_extra_columns(pages_df, "digest payload refers_to original")
    )
    assert to_sorted_tuples(
        records_df.select("page_id", "record_type", "refers_to", "payload_bytes")
    ) == [
        (None, "revisit", 7, 1000),
        (1, "revisit", 7, 1000),
        (2, "response", None, 999),
        (3, "response", None, 999),
        (4, "response", None, 0),
        (7, "response", None, 1000),
        (7, "response", None, 1000),
    ]
    revisit = records_df.filter("page_id = 1").first()
    assert revisit.payload is None
    assert revisit.payload_digest == hashlib.sha1(large_html.encode()).hexdigest()


def test_round_trip_preserves_edge_case_payloads(spark, round_trip, path):
    rows = [
        (1, None, ""),
        (
            2,
            "http://example.org/ü b\r\nContent-Length: 0",
            "\r\n\r\nWARC/1.1\r\n\r\n\x00",
        ),
        (3, "http://example.org/?a=%20", generate_text(400_000, 1)),
    ]
    noon = datetime(2025, 3, 3, 12, tzinfo=UTC)
    records_df = round_trip(
        table(spark, rows, PAGES_SCHEMA).coalesce(1), archive_bytes=1, captured_at=noon
    )
    assert to_sorted_tuples(records_df.select("page_id", "payload")) == [
        (page_id, html.encode()) for page_id, _, html in rows
    ]
    assert [
        url for _, url in to_sorted_tuples(records_df.select("page_id", "url"))
    ] == [
        "about:invalid",
        "http://example.org/%C3%BC%20b%0D%0AContent-Length:%200",
        "http://example.org/?a=%20",
    ]
    assert records_df.first().date == "2025-03-03T12:00:00Z"
    assert len(list(Path(path("raw files")).glob("*.warc.gz"))) == 3


def test_empty_table_produces_no_records(spark, round_trip):
    assert round_trip(table(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("packing", ["one stream", "members across records", "plain"])
def test_each_record_is_one_gzip_member_at_its_indexed_offset(
    spark, normalise, path, packing
):
    uncompressed = b"".join(RECORDS)
    content_by_packing = {
        "one stream": gzip.compress(uncompressed),
        "members across records": gzip.compress(uncompressed[:30])
        + gzip.compress(uncompressed[30:]),
        "plain": uncompressed,
    }
    report = normalise(content_by_packing[packing])
    assert (report.n_records, report.error) == (3, None)
    index_df = warc.read_index(spark, path("out"))
    entries = index_df.orderBy("offset").collect()
    archive = Path(path("out"), entries[0].archive).read_bytes()
    assert gzip.decompress(archive) == uncompressed
    for entry, record in zip(entries, RECORDS, strict=True):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(archive[entry.offset :][: entry.length]) == record
        )
        assert decompressor.eof and not decompressor.unused_data
    (matched_record,) = warc.read_records(
        index_df.filter("url = 'b'"), path("out")
    ).collect()
    assert matched_record.payload == build_resource_record("inner", b"x")


# These archives are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(b"".join(RECORDS))[:-500],
        gzip.compress(b"".join(RECORDS)[:-500]),
        gzip.compress(b"".join([*RECORDS[:2], b"junk\r\n"])),
        gzip.compress(
            b"".join([*RECORDS[:2], b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"])
        ),
        gzip.compress(
            b"".join([*RECORDS[:2], b"WARC/1.0\r\nContent-Length: 1\r\n\r\nab\r\n\r\n"])
        ),
    ],
    ids=["cut stream", "cut record", "junk", "bad length", "short length"],
)
def test_reports_corruption_and_keeps_preceding_records(
    spark, normalise, path, content
):
    report = normalise(content)
    assert report.n_records == 2 and report.error
    records_df = warc.read_records(warc.read_index(spark, path("out")), path("out"))
    assert to_sorted_tuples(records_df.select("url")) == [("a",), ("b",)]


def test_recovers_valid_records_after_corrupt_records(spark, normalise, path):
    # These records are deliberately corrupted for the test.
    corrupt_records = [
        b"junk\r\nWARC/ is not a version\r\n",
        b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: %s\r\n\r\n" % (b"9" * 5000),
        b"WARC/1.0\r\nContent-Length: 1\r\n\r\nab\r\n\r\n",
    ]
    content = b"".join(
        corrupt_record + build_resource_record(uri, b"x")
        for corrupt_record, uri in zip(corrupt_records, "bcde")
    )
    report = normalise(gzip.compress(RECORDS[0] + content))
    assert (report.n_records, report.n_damaged) == (
        5,
        4,
    ) and "start with" in report.error
    records_df = warc.read_records(warc.read_index(spark, path("out")), path("out"))
    assert to_sorted_tuples(records_df.select("url")) == [(uri,) for uri in "abcde"]


def test_invalid_page_ids_are_read_as_null(spark, normalise, path):
    normalise(
        build_resource_record(
            "a", b"x", b"Page-ID: home\r\nRefers-To-Page-ID: %d\r\n" % 2**63
        )
    )
    (record,) = warc.read_records(
        warc.read_index(spark, path("out")), path("out")
    ).collect()
    assert (record.page_id, record.refers_to, record.payload) == (None, None, b"x")


def test_read_raises_on_payload_digest_mismatch(spark, normalise, path):
    normalise(
        build_resource_record(
            "a", b"changed", b"WARC-Payload-Digest: sha1:%s\r\n" % (b"A" * 32)
        )
    )
    with pytest.raises(Exception, match="fails its digest"):
        warc.read_records(warc.read_index(spark, path("out")), path("out")).collect()


def test_write_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_round_trip_query_returns_size_and_digest_of_every_page(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_parquet_rows(sample_dir, "pages")
    }
    expected = [
        (page_id, len(html), hashlib.sha1(html).hexdigest())
        for page_id, html in payloads.items()
    ]
    actual_df = archive_round_trip(spark, sample_dir).drop("record_type", "refers_to")
    assert to_sorted_tuples(actual_df) == sorted(expected)
