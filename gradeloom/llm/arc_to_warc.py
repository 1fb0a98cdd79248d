"""Convert legacy ARC crawls to WARC, deduplicating payloads.

ARC has no record IDs, record types or digests, and stores timestamps as plain digit strings. The
converter derives all of these from the ARC contents, so the output records are deterministic.
The first pass reads only digests to identify duplicate captures; the second streams the
payloads from the ARC files to the WARC files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.files import HadoopPath
from gradeloom.llm.archives import (
    format_iso_timestamp,
    percent_encode_whitespace,
    read_arc,
    write_gzip_members,
)
from gradeloom.llm.frames import SideTable, join_lookup, stage
from gradeloom.runtime import frees_scratch

# Standard WARC profile URI for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
WARCINFO_BLOCK = b"software: gradeloom\r\nformat: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"


@frees_scratch
def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC captures at or under ``source`` to WARC files in the new directory ``target``.

    HTTP responses become ``response`` records and other captures become ``resource`` records. Identical
    payloads of at least ``min_revisit_bytes`` are stored once; the duplicates become ``revisit`` records
    that keep their own headers. The original is the first capture in ascending order of ``precedence``
    (nulls last), file and offset. ``precedence`` is an expression over any ``read_arc`` columns except
    the payload, and defaults to the capture time. Empty payloads count as identical, duplicate captures
    remain separate records, and payloads are copied in full regardless of size.

    Returns the ``archive``, ``offset`` and ``error`` of each corrupt region that could not be converted.
    """
    index_df = _with_record_ids(read_arc(spark, source, payloads=False), source)
    rank = F.col("captured_at") if precedence is None else precedence
    index_cols = (
        "archive",
        "offset",
        "error",
        "record_id",
        "url",
        "date",
        "payload_digest",
        "payload_bytes",
    )
    index_df = stage(index_df.select(*index_cols, rank.alias("rank")))
    revisits = _find_revisits(
        index_df.filter(
            F.col("error").isNull() & (F.col("payload_bytes") >= min_revisit_bytes)
        )
    )

    captures_df = _with_record_ids(read_arc(spark, source), source).filter(
        "error IS NULL"
    )
    captures_df = captures_df.join(revisits.joinable, "record_id", "left")
    write_gzip_members(
        captures_df,
        _build_warcinfo_record(),
        _build_capture_record(),
        target,
        ".warc.gz",
    )
    return index_df.filter("error IS NOT NULL").select("archive", "offset", "error")


def resolve_revisits(records_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add an ``original`` struct to staged WARC records: the record a revisit refers to, otherwise null.

    The struct contains that record's ``payload_bytes``, ``payload_digest`` and any ``extra_cols``.
    """
    referenced_ids_df = (
        records_df.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = records_df.join(referenced_ids_df, "record_id", "left_semi")
    originals = SideTable.of(
        originals.select(
            F.col("record_id").alias("key"),
            "payload_bytes",
            "payload_digest",
            *extra_cols,
        ).distinct()
    )
    return join_lookup(
        records_df.drop("original"),
        F.col("refers_to"),
        originals,
        "original",
        F.col("record_id"),
    )


def name_based_uuid(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` in the URL namespace (RFC 4122)."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_hex = F.overlay(F.overlay(digest, F.lit("5"), 13), variant, 17)
    return F.regexp_replace(
        uuid_hex, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def _record_id(name: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), name_based_uuid(name), F.lit(">"))


def _with_record_ids(captures_df: DataFrame, source: str) -> DataFrame:
    """Derive record IDs from content and location relative to ``source``, independent of the mount point."""
    root = HadoopPath(captures_df.sparkSession, source).qualified()
    date = format_iso_timestamp(F.col("captured_at"))
    name = F.concat_ws(
        " ", F.replace("archive", F.lit(root)), "offset", "url", date, "block_digest"
    )
    return captures_df.withColumns(
        {
            "record_id": _record_id(name),
            "date": date,
            "url": percent_encode_whitespace(F.col("url")),
        }
    )


def _find_revisits(index_df: DataFrame) -> SideTable:
    """Map the ``record_id`` of each capture with a duplicate payload to its ``original`` record."""
    sort_key = F.struct(
        F.col("rank").isNull().alias("unranked"), "rank", "archive", "offset"
    )
    original = F.min_by(F.struct("record_id", "url", "date"), sort_key).alias(
        "original"
    )
    duplicates = index_df.groupBy(F.col("payload_digest").alias("key")).agg(
        original, F.count("*").alias("copies")
    )
    duplicates = SideTable.of(duplicates.filter("copies > 1"))
    matched_df = join_lookup(
        index_df,
        F.col("payload_digest"),
        duplicates,
        "payload",
        F.col("record_id"),
        "inner",
    )
    return SideTable.of(
        matched_df.filter("record_id != payload.original.record_id").select(
            "record_id", "payload.original"
        )
    )


def _build_capture_record() -> Column:
    is_revisit = F.col("original").isNotNull()
    is_http = F.col("http_headers").isNotNull()
    headers = F.coalesce("http_headers", F.lit(b""))
    declared_type = F.regexp_replace(
        F.nullif("content_type", F.lit("no-type")), r"\p{Cntrl}", " "
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit")
        .when(is_http, "response")
        .otherwise("resource"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.nullif("ip_address", F.lit("0.0.0.0")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": F.when(
            ~is_revisit, F.concat(F.lit("sha1:"), "block_digest")
        ),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.when(is_revisit & is_http, "length"),
        "Content-Type": F.when(is_http, "application/http; msgtype=response").otherwise(
            declared_type
        ),
    }
    return _build_warc_record(
        fields, F.when(is_revisit, headers).otherwise(F.concat(headers, "payload"))
    )


def _build_warcinfo_record() -> Column:
    fields = {
        "WARC-Type": F.lit("warcinfo"),
        "WARC-Record-ID": _record_id(F.col("record_id")),
        "WARC-Date": F.col("date"),
        "Content-Type": F.lit("application/warc-fields"),
    }
    return _build_warc_record(fields, F.lit(WARCINFO_BLOCK))


def _build_warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null header fields."""
    fields = {**fields, "Content-Length": F.length(block).cast("string")}
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    blank_line = F.lit(b"\r\n\r\n")
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary"),
        blank_line,
        block,
        blank_line,
    )
