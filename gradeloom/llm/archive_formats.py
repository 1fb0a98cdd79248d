"""Parsers for web archive formats: ARC versions 1 and 2, and WARC (ISO 28500).

Both formats are sequences of records, each with a text header declaring its content block's length.
Blocks are delimited by length only, since they may contain arbitrary bytes, including header-like text.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import Any, BinaryIO

Record = dict[str, Any]

# Ordered fields of an ARC header line, by version.
ARC_FIELDS = {
    1: ("url", "ip_address", "archive_date", "content_type", "length"),
    2: (
        *("url", "ip_address", "archive_date", "content_type", "result_code"),
        *("checksum", "location", "declared_offset", "filename", "length"),
    ),
}
# Legacy crawlers left spaces in URLs and content types, so anchor on the date and the trailing fields.
ARC_HEADERS = {
    1: re.compile(rb"(\S.*?) (\S+) (\d{8,14}) (.*?) ?(\d{1,15})\s*"),
    2: re.compile(
        rb"(\S.*?) (\S+) (\d{8,14}) (.*?) (\d{1,3}|-) (\S+) (\S+) (\d+|-) (\S+) (\d{1,15})\s*"
    ),
}
ARC_FILE_HEADER = b"filedesc://"
HTTP_HEADERS = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
GZIP_MAGIC = b"\x1f\x8b"
READ_CHUNK_BYTES = 1 << 24


def iter_records(
    content: bytes, parser: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    """Yield records from a plain or gzipped file. Corrupt records have only ``offset`` and ``error``."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from parser(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": stream.tell(), "error": "broken_compression"}


def arc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield captures from one or more concatenated ARC files; each file header resets the version."""
    version, in_corrupt_region = None, False
    for offset, line in _iter_nonblank_lines(stream):
        if line.startswith(ARC_FILE_HEADER):
            version = 2 if ARC_HEADERS[2].fullmatch(line) else 1
        header = _parse_arc_header(line, version) if version else None
        if header is None:
            if not in_corrupt_region:
                yield {
                    "offset": offset,
                    "error": "bad_header" if version else "unknown_version",
                }
            in_corrupt_region = True
            continue
        in_corrupt_region = False
        block = _read_block(stream, int(header["length"]))
        if block is None:
            yield {"offset": offset, "error": "truncated"}
        elif line.startswith(ARC_FILE_HEADER):
            version = {b"1": 1, b"2": 2}.get(block.partition(b" ")[0])
        elif stream.readline().strip(b"\r\n"):
            in_corrupt_region = True
            yield {"offset": offset, "error": "wrong_length"}
        else:
            is_http = header["url"].lower().startswith(("http:", "https:"))
            yield {
                "offset": offset,
                "version": version,
                **header,
                **_parse_content_block(block, is_http),
            }


def warc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a WARC file, lowercasing field names and validating block digests."""
    in_corrupt_region = False
    for offset, line in _iter_nonblank_lines(stream):
        fields = _parse_warc_fields(stream) if line.startswith(b"WARC/") else {}
        if not re.fullmatch(r"[0-9]{1,15}", fields.get("content-length", "")):
            if not in_corrupt_region:
                yield {"offset": offset, "error": "bad_header"}
            in_corrupt_region = True
            continue
        in_corrupt_region = False
        block = _read_block(stream, int(fields["content-length"]))
        if block is None:
            yield {"offset": offset, "error": "truncated"}
            continue
        content = _parse_content_block(
            block, fields.get("content-type", "").startswith("application/http")
        )
        digest_match = re.fullmatch(
            r"sha1:([A-Z2-7]{32})", fields.get("warc-block-digest", "")
        )
        if digest_match and digest_match[1] != content["block_digest"]:
            yield {"offset": offset, "error": "wrong_digest"}
        else:
            yield {"offset": offset, "fields": fields, **content}


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _iter_nonblank_lines(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    while line := stream.readline():
        if line.strip():
            yield stream.tell() - len(line), line


def _read_block(stream: BinaryIO, length: int) -> bytes | None:
    """Read ``length`` bytes, or return None on early EOF. Chunking avoids over-allocating on a corrupt length."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)


def _parse_arc_header(line: bytes, version: int) -> Record | None:
    match = ARC_HEADERS[version].fullmatch(line)
    if match is None:
        return None
    header: Record = dict(
        zip(ARC_FIELDS[version], map(_decode_text, match.groups()), strict=True)
    )
    timestamp = header["archive_date"].ljust(14, "0")
    try:
        header["captured_at"] = datetime.fromisoformat(
            f"{timestamp[:8]}T{timestamp[8:]}"
        )
    except ValueError:
        return None
    return {
        name: None if value in ("-", "") and name != "url" else value
        for name, value in header.items()
    }


def _parse_warc_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line, unfolding continuation lines and joining repeated fields."""
    fields, name = {}, ""
    while line := _decode_text(stream.readline().rstrip(b"\r\n")):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")


def _parse_content_block(block: bytes, is_http: bool) -> Record:
    header_match = HTTP_HEADERS.match(block) if is_http else None
    payload = block[header_match.end() :] if header_match else block
    return {
        "http_headers": header_match and header_match[0],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
        "block_digest": sha1_base32(block),
    }
