"""Streaming jobs that write to document collections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators.dedup import dedup_last
from gradeloom.plans.documents import (
    build_flat_documents,
    grade_records,
    list_length,
    record_count,
    get_unmatched_rows,
)
from gradeloom.plans.raw_documents import (
    STUDENT_LINES,
    get_accepted_documents,
    parse_lines,
    get_rejected_lines,
    reparse_oversized_lines,
)
from gradeloom.runtime import materialized, run_concurrently, repartition_small_scan
from gradeloom.sources.jsonl import JSON_OPTIONS
from gradeloom.sources.schemas import GRADE_DOCUMENT, RAW_LINE, STUDENT_DOCUMENT, UPDATE
from gradeloom.sources.warehouse import Source
from gradeloom.streaming.consumer import (
    Consumer,
    MicroBatch,
    PostingConsumer,
    append_once,
    merge_once,
)

POSTED_DOCUMENT = {"update_id": "bigint", **GRADE_DOCUMENT}
IMPORTED_STUDENT = {**STUDENT_DOCUMENT, "line_id": "bigint", "versions": "bigint"}

# Ranges of 2**10 consecutive IDs share a slice, because an exported file contains adjacent student IDs.
STUDENT_RANGE_BITS = 10
STUDENT_SLICES = 1024


class GradeDocuments(PostingConsumer):
    """Append grade documents to a JSON Lines dataset, one directory per micro-batch."""

    def open_tables(self) -> None:
        self.documents = self.table(
            "posted_grades", POSTED_DOCUMENT, file_format="json", options=JSON_OPTIONS
        )
        self.quarantine = self.table("quarantine", {**UPDATE, "reason": "string"})

    def store(self, batch: MicroBatch) -> None:
        documents = build_flat_documents(
            grade_records(batch.postings, self.warehouse), self.warehouse, "update_id"
        )
        unmatched_df = get_unmatched_rows(batch.postings, self.warehouse)
        run_concurrently(
            self.spark,
            [
                partial(
                    append_once,
                    self.documents,
                    documents.select(*POSTED_DOCUMENT),
                    batch.number,
                ),
                partial(append_once, self.quarantine, unmatched_df, batch.number),
            ],
        )

    def result(self) -> DataFrame:
        return self.documents.read()


class DocumentImport(Consumer):
    """Upsert the latest document per student; a micro-batch rewrites only the affected ID ranges."""

    feed = STUDENT_LINES.table
    arrival_no = "line_id"

    def open_tables(self) -> None:
        slice_expr = F.pmod(
            F.shiftright("student_id", STUDENT_RANGE_BITS), F.lit(STUDENT_SLICES)
        )
        self.collection = self.table(
            STUDENT_LINES.collection, IMPORTED_STUDENT, slice_by=slice_expr
        )
        self.quarantine = self.table("quarantine", {**RAW_LINE, "reason": "string"})

    def consume(self, batch_df: DataFrame, piece_no: int) -> None:
        with materialized(
            parse_lines(repartition_small_scan(batch_df, "line_id"), STUDENT_LINES)
        ) as parsed_df:
            self._store(reparse_oversized_lines(parsed_df, STUDENT_LINES), piece_no)

    def _store(self, parsed_df: DataFrame, piece_no: int) -> None:
        incoming_df = get_accepted_documents(parsed_df).withColumn("versions", F.lit(1))

        def merge(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(incoming_df)
            return dedup_last(
                combined_df, STUDENT_LINES.key, ["line_id"], versions=F.sum("versions")
            )

        run_concurrently(
            self.spark,
            [
                lambda: merge_once(
                    self.collection,
                    self.collection.slices_of(incoming_df),
                    merge,
                    piece_no,
                ),
                partial(
                    append_once,
                    self.quarantine,
                    get_rejected_lines(parsed_df),
                    piece_no,
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.collection.read().select(
            "student_id",
            "line_id",
            "city",
            list_length("academic_histories").alias("histories"),
            record_count().alias("grade_records"),
            "versions",
        )


def stream_grade_documents(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Append one denormalized JSON document per posting, exactly once, and return the dataset.

    Corrections are written as separate documents. Postings with an unknown ID are quarantined.
    """
    return GradeDocuments(spark, source, output).run(landing)


def stream_document_import(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Ingest raw student documents incrementally, keep the latest per student, and return a summary.

    Lines are validated as in the batch import. Invalid lines are quarantined without failing the stream.
    """
    return DocumentImport(spark, source, output).run(landing)
