"""Tests for converting ARC v1 and v2 files to valid WARC files. All captures and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import shutil
import uuid
import zlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gradeloom.llm.arc_to_warc import (
    convert_arc_to_warc,
    name_based_uuid,
    resolve_revisits,
)
from gradeloom.llm.archive_formats import arc_records, iter_records, warc_records
from gradeloom.llm.archives import format_iso_timestamp, read_arc, read_warc, write_arc
from gradeloom.llm.frames import stage
from tests.llm.support import table, add_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, sql_settings

CAPTURE_SCHEMA = "url string, ip_address string, captured_at timestamp_ntz, content_type string, block binary"
HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
ARC_V1_HEADER = b"filedesc://a.arc 0.0.0.0 19960923142103 text/plain 9\n1 0 Test\n\n"
ARC_V2_HEADER = b"filedesc://b.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 b.arc 9\n2 0 Test\n\n"
HEADER_LIKE_PAYLOAD = b"\nhttp://inner.example/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def build_arc_record(header, block):
    return b"%s %d\n%s\n" % (header, len(block), block)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("old crawl")
    v1_records = [
        build_arc_record(
            b"http://a.example/late copy 10.0.0.1 20010203040506 text/html",
            HTTP_RESPONSE_HEADER + b"same",
        ),
        build_arc_record(
            b"ftp://a.example/file 0.0.0.0 199701020304 no-type", HEADER_LIKE_PAYLOAD
        ),
        b"not a header\nnor this\n",
        build_arc_record(
            b"http://a.example/empty 10.0.0.1 19980101000000 text/html; charset=x",
            HTTP_RESPONSE_HEADER,
        ),
    ]
    v2_records = [
        build_arc_record(
            b"http://b.example/ 10.0.0.2 20000101000000 text/html 200 abc - 77 b.arc",
            b"HTTP/1.1 200\n\nsame",
        ),
        build_arc_record(
            b"http://b.example/moved 10.0.0.2 20000101000001 text/html 302 - http://c/ 200 b.arc",
            HTTP_RESPONSE_HEADER,
        ),
    ]
    (crawl_dir / "a.arc").write_bytes(b"".join([ARC_V1_HEADER, *v1_records]))
    (crawl_dir / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [ARC_V2_HEADER, *v2_records]))
    )
    return crawl_dir


@pytest.fixture(scope="module")
def converted(spark, crawl, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("new") / "warc"
    errors_df = convert_arc_to_warc(spark, str(crawl), str(output_dir))
    offset = (crawl / "a.arc").read_bytes().index(b"not a header")
    assert_same_rows(errors_df.select("offset", "error"), [(offset, "bad_header")])
    return output_dir


def test_conversion_derives_record_types_timestamps_digests_and_revisits(
    spark, converted
):
    records_df = resolve_revisits(
        stage(read_warc(spark, str(converted))), "url"
    ).filter("record_type != 'warcinfo'")
    actual_df = records_df.select(
        "url",
        "record_type",
        "fields.warc-date",
        "payload",
        "fields.warc-payload-digest",
        "original.url",
    )
    expected = [
        (
            "http://a.example/late%20copy",
            "revisit",
            "2001-02-03T04:05:06Z",
            b"",
            b"same",
            "http://b.example/",
        ),
        (
            "ftp://a.example/file",
            "resource",
            "1997-01-02T03:04:00Z",
            HEADER_LIKE_PAYLOAD,
            HEADER_LIKE_PAYLOAD,
            None,
        ),
        ("http://a.example/empty", "response", "1998-01-01T00:00:00Z", b"", b"", None),
        (
            "http://b.example/",
            "response",
            "2000-01-01T00:00:00Z",
            b"same",
            b"same",
            None,
        ),
        (
            "http://b.example/moved",
            "revisit",
            "2000-01-01T00:00:01Z",
            b"",
            b"",
            "http://a.example/empty",
        ),
    ]
    assert sorted(actual_df.collect()) == sorted(
        (*row[:4], f"sha1:{digest(row[4])}", row[5]) for row in expected
    )


def test_each_record_is_a_gzip_member_with_correct_content_length(converted):
    files = list(converted.glob("*.warc.gz"))
    assert files
    for path in files:
        members = list(read_gzip_members(path))
        assert members[0].startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for header, _, body in (member.partition(b"\r\n\r\n") for member in members):
            assert header.endswith(
                b"Content-Length: %d" % (len(body) - 4)
            ) and body.endswith(b"\r\n\r\n")


def test_record_ids_ignore_input_directory_and_small_payloads_skip_deduplication(
    spark, crawl, converted, tmp_path
):
    copied_crawl_dir = shutil.copytree(crawl, tmp_path / "moved")
    convert_arc_to_warc(
        spark, str(copied_crawl_dir), str(tmp_path / "warc"), min_revisit_bytes=1
    )
    original_df, rerun_df = (
        read_warc(spark, str(warc_dir)).filter("url IS NOT NULL")
        for warc_dir in (converted, tmp_path / "warc")
    )
    assert collect_sorted_rows(
        rerun_df.select("url", "record_id")
    ) == collect_sorted_rows(original_df.select("url", "record_id"))
    assert rerun_df.filter("record_type = 'revisit'").count() == 1


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplicates_skewed_payloads(spark, tmp_path):
    rows = [
        (
            f"http://a/{n % 250:03d}",
            None,
            None,
            None,
            HTTP_RESPONSE_HEADER + b"%d" % (n % 3 and n),
        )
        for n in range(300)
    ]
    write_arc(table(spark, rows, CAPTURE_SCHEMA), str(tmp_path / "arc"))
    convert_arc_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc"), precedence=F.col("url")
    )
    records_df = resolve_revisits(
        stage(read_warc(spark, str(tmp_path / "warc")).filter("url IS NOT NULL")), "url"
    )
    counts_df = records_df.groupBy("record_type", "original.url").agg(
        F.count_distinct("record_id")
    )
    assert_same_rows(
        counts_df, [("response", None, 201), ("revisit", "http://a/000", 99)]
    )


@pytest.mark.parametrize("version", [1, 2])
def test_arc_round_trip_handles_edge_case_rows(spark, tmp_path, version):
    captured_at = datetime(1999, 12, 31, 23, 59, 59)
    large_block = b"\n" * (17 << 20)
    rows = [
        (None, None, None, None, None),
        ("a b\n", "", captured_at, "x/y; z", b""),
        *[("é", "::1", captured_at, "x/y", b"\xff\r")] * 2,
    ]
    write_arc(
        add_conflicting_columns(
            table(
                spark,
                [("big", None, captured_at, None, large_block), *rows],
                CAPTURE_SCHEMA,
            ),
            "record",
        ),
        str(tmp_path / "arc"),
        version,
    )
    records_df = read_arc(spark, str(tmp_path / "arc")).filter(
        F.col("version") == version
    )
    expected = [
        ("-", None, datetime(1970, 1, 1), None, b""),
        ("a%20b%0A", None, captured_at, "x/y;%20z", b""),
        *rows[2:],
    ]
    actual_df = records_df.select(
        "url", "ip_address", "captured_at", "content_type", "payload_digest"
    )
    assert_same_rows(
        actual_df,
        [
            (*row[:4], digest(row[4]))
            for row in [*expected, ("big", None, captured_at, None, large_block)]
        ],
    )


def test_empty_crawl_produces_no_records(spark, tmp_path):
    write_arc(table(spark, [], CAPTURE_SCHEMA), str(tmp_path / "arc"))
    assert convert_arc_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()


VALID_ARC_RECORD = build_arc_record(
    b"http://a/ 1.1.1.1 20000101000000 text/html", b"block"
)


@pytest.mark.parametrize(
    ("content", "errors"),
    [
        (ARC_V1_HEADER + VALID_ARC_RECORD + VALID_ARC_RECORD[:-3], [None, "truncated"]),
        (
            ARC_V1_HEADER + VALID_ARC_RECORD.replace(b" 5\n", b" 999999999999999\n"),
            ["truncated"],
        ),
        (
            ARC_V1_HEADER
            + VALID_ARC_RECORD.replace(b" 5\n", b" 3\n")
            + VALID_ARC_RECORD,
            ["wrong_length", None],
        ),
        (
            ARC_V1_HEADER
            + VALID_ARC_RECORD.replace(b"200001", b"200013")
            + VALID_ARC_RECORD,
            ["bad_header", None],
        ),
        (
            ARC_V2_HEADER + VALID_ARC_RECORD + ARC_V1_HEADER + VALID_ARC_RECORD,
            ["bad_header", None],
        ),
        (VALID_ARC_RECORD, ["unknown_version"]),
        (
            gzip.compress(ARC_V1_HEADER + VALID_ARC_RECORD)
            + gzip.compress(VALID_ARC_RECORD)[:20],
            [None, "broken_compression"],
        ),
    ],
    ids=[
        "cut off",
        "too long",
        "too short",
        "bad date",
        "other version",
        "no file header",
        "bad gzip",
    ],
)
def test_reader_reports_corrupt_records_and_resumes(content, errors):
    assert [
        record.get("error") for record in iter_records(content, arc_records)
    ] == errors


def test_warc_reader_unfolds_headers_and_validates_block_digests():
    record_template = b"WARC/1.0\r\nNote: one\r\n two\r\nWARC-Block-Digest: sha1:%s\r\ncontent-length: 2\r\n\r\n%s\r\n\r\n"
    valid_record, corrupt_record = iter_records(
        b"".join(
            record_template % (digest(b"ok").encode(), block)
            for block in (b"ok", b"no")
        ),
        warc_records,
    )
    assert (
        valid_record["fields"]["note"],
        valid_record["payload"],
        corrupt_record["error"],
    ) == ("one two", b"ok", "wrong_digest")


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    with sql_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        timestamps_df = spark.range(1).select(
            format_iso_timestamp(F.expr("TIMESTAMP_NTZ '2001-03-25 02:30:00.5'"))
        )
        assert_same_rows(timestamps_df, [("2001-03-25T02:30:00Z",)])


def test_name_based_uuid_matches_uuid5(spark):
    names = [f"name {number}" for number in range(40)]
    actual_df = table(spark, zip(names), "name string").select(
        "name", name_based_uuid(F.col("name"))
    )
    assert_same_rows(
        actual_df, [(name, str(uuid.uuid5(uuid.NAMESPACE_URL, name))) for name in names]
    )
