"""Spark sources and sinks for ARC and WARC files.

Files are read with Spark's ``binaryFile`` source and written with its text writer, so any file system
Spark supports works and failed tasks leave no partial files. Each task holds one compressed file in
memory at a time, which Spark limits to 2 GB; crawlers rotate their files at 0.1 to 1 GB.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gradeloom.files import HadoopPath
from gradeloom.llm.archive_formats import (
    Record,
    arc_records,
    iter_records,
    warc_records,
)
from gradeloom.llm.batches import slices_by_bytes

BATCH_BYTES = 4 << 20
COMPRESSION_LEVEL = 3
CONTENT_COLUMNS = "http_headers binary, payload binary, payload_bytes long, payload_digest string, block_digest string"
ARC_COLUMNS = (
    "version int, url string, ip_address string, captured_at timestamp_ntz, content_type string,"
    " result_code string, checksum string, location string"
)
# Field definition line of the ARC file header, by version.
ARC_FIELD_DEFINITIONS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read plain or gzipped ARC files (version 1 or 2) at or under ``path``, with one row per capture.

    Columns: ``archive``, ``offset`` (uncompressed), the header fields (null for ``-``, timestamps in UTC),
    ``http_headers``, ``payload`` with its length and digests, and ``error``. Each corrupt region produces
    one row with an ``error``, and parsing resumes at the next valid header. Set ``payloads=False`` to
    omit the ``payload`` column and avoid transferring it to Spark.
    """
    return _read(spark, path, arc_records, ARC_COLUMNS, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read one row per WARC record at or under ``path``, like ``read_arc`` but with a ``fields`` map.

    Common fields are also exposed as columns: ``record_type``, ``record_id``, ``url`` and ``refers_to``.
    Payload columns describe the record's own payload, which is empty for a revisit.
    """
    column_to_field = {
        "record_type": "type",
        "record_id": "record-id",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    df = _read(spark, path, warc_records, "fields map<string, string>", payloads)
    return df.withColumns(
        {
            column: F.col("fields")[f"warc-{field}"]
            for column, field in column_to_field.items()
        }
    )


def write_arc(captures_df: DataFrame, output_dir: str, version: int = 1) -> None:
    """Write ``url``, ``ip_address``, ``captured_at``, ``content_type`` and ``block`` as gzipped ARC files.

    Null or empty fields are written as ``-``, null timestamps as the Unix epoch and null blocks as empty.
    Whitespace in fields is percent-encoded. Version 2 derives its result code and checksum from the block.
    """

    def build_header_line(
        url: Column, ip: Column, timestamp: Column, content_type: Column, block: Column
    ) -> Column:
        date = F.coalesce(
            F.translate(format_iso_timestamp(timestamp), "-T:Z", ""),
            F.lit("19700101000000"),
        )
        status = F.regexp_extract(
            F.substring(block, 1, 16).cast("string"), r"^HTTP/\S+ (\d{3})", 1
        )
        v2_fields = (
            [status, F.md5(block), F.lit(""), F.lit(""), F.lit("")]
            if version == 2
            else []
        )
        fields = [
            F.coalesce(F.nullif(percent_encode_whitespace(f), F.lit("")), F.lit("-"))
            for f in (url, ip, date, content_type, *v2_fields)
        ]
        return F.concat(F.concat_ws(" ", *fields, F.length(block)), F.lit("\n")).cast(
            "binary"
        )

    def build_record(*fields: Column) -> Column:
        return F.concat(build_header_line(*fields), fields[-1], F.lit(b"\n"))

    version_block = F.lit(
        f"{version} 0 gradeloom\n{ARC_FIELD_DEFINITIONS[version]}\n".encode()
    )
    file_header = build_record(
        F.lit("filedesc://captures.arc"),
        F.lit("0.0.0.0"),
        F.col("captured_at"),
        F.lit("text/plain"),
        version_block,
    )
    fields = map(F.col, ("url", "ip_address", "captured_at", "content_type"))
    write_gzip_members(
        captures_df,
        file_header,
        build_record(*fields, F.coalesce("block", F.lit(b""))),
        output_dir,
        ".arc.gz",
    )


def write_gzip_members(
    df: DataFrame, file_header: Column, record: Column, output_dir: str, suffix: str
) -> None:
    """Write one file per partition to a new directory: the first row's ``file_header``, then every ``record``.

    Each is compressed as a separate gzip member, which replay tools require for seeking.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(filter(len, batches)):
            if batch_index == 0:
                yield pa.record_batch(
                    {"member": [_compress_gzip_member(batch["opening"][0].as_py())]}
                )
            for chunk in slices_by_bytes(batch["record"], BATCH_BYTES):
                yield pa.record_batch(
                    {
                        "member": [
                            _compress_gzip_member(data)
                            for data in batch["record"][chunk].to_pylist()
                        ]
                    }
                )

    members_df = df.select(
        file_header.alias("opening"), record.alias("record")
    ).mapInArrow(compress, "member binary")
    members_df.select(F.col("member").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    output_path = HadoopPath(df.sparkSession, output_dir)
    for name in output_path.names():
        (output_path / name).publish_as(
            output_path / f"{name.removesuffix('.txt')}{suffix}"
        )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a naive UTC timestamp to the second. Casting avoids shifting times in the session zone's DST gaps."""
    return F.concat(
        F.translate(F.substring(timestamp.cast("string"), 1, 19), " ", "T"), F.lit("Z")
    )


def percent_encode_whitespace(value: Column) -> Column:
    """Percent-encode whitespace that would otherwise terminate a header field or line."""
    for character in " \t\n\v\f\r":
        value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return value


def _compress_gzip_member(data: bytes) -> bytes:
    """Compress to a gzip member, omitting the final zero byte that the text writer adds as its line separator.

    That byte is the most significant byte of the uncompressed size. At 16 MiB and above it is nonzero,
    so an empty member is appended.
    """
    member = gzip.compress(data, COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _read(
    spark: SparkSession,
    path: str,
    parser: Callable[[BinaryIO], Iterator[Record]],
    header_ddl: str,
    payloads: bool,
) -> DataFrame:
    full_schema = StructType.fromDDL(
        f"archive string, offset long, {header_ddl}, {CONTENT_COLUMNS}, error string"
    )
    schema = StructType(
        [field for field in full_schema if payloads or field.name != "payload"]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for archive, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in iter_records(content.as_py(), parser):
                    records.append({"archive": archive, **record})
                    buffered_bytes += record.get("payload_bytes", 0) + 1024
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select("path", "content").mapInArrow(parse_archives, schema)
