"""Read and write document sets as UTF-8 JSON Lines, preserving field order, nulls and unescaped non-ASCII text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.records import KEEP_NULL_FIELDS
from gradeloom.sources.schemas import Fields, ddl
from gradeloom.sources.versioned import VersionedTable

JSON_OPTIONS = {**KEEP_NULL_FIELDS, "mode": "FAILFAST"}
# Field names repeat on every line. Lower levels miss these long matches; higher ones are slower for little gain.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FIVE"}


def open_document_set(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> VersionedTable:
    """Open a document set partitioned by the given columns, using the first as the slice key."""
    options = JSON_OPTIONS | GZIP_OPTIONS if compressed else JSON_OPTIONS
    return VersionedTable(
        spark,
        path,
        partition_by,
        F.col(partition_by[0]) if partition_by else None,
        "json",
        options,
    )


def write_jsonl(documents_df: DataFrame, path: str) -> VersionedTable:
    """Atomically replace the document set at ``path``. Readers see the previous version until the write commits."""
    table = open_document_set(documents_df.sparkSession, path)
    table.replace(documents_df)
    return table


def scan_documents(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read a document set with its declared schema, failing on any malformed record.

    ``path`` may hold a set written by ``write_jsonl`` or plain JSON Lines files from an external source.
    """
    return open_document_set(spark, path).read_any(ddl(fields)).select(*fields)
