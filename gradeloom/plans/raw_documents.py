"""Parse raw JSON lines into typed documents and rejected lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeloom.functions import raw_json
from gradeloom.operators.dedup import dedup_last
from gradeloom.operators.json_paths import trim_json
from gradeloom.plans.documents import DOCUMENT_KEY
from gradeloom.runtime import materialize, repartition_small_scan
from gradeloom.sources.schemas import GRADE_DOCUMENT, STUDENT_DOCUMENT, Fields, ddl
from gradeloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RawFile:
    """A source table of raw lines, with its target collection, document schema and key."""

    table: str
    collection: str
    fields: Fields
    key: tuple[str, ...]


STUDENT_LINES = RawFile(
    "student_json_lines", "imported_students", STUDENT_DOCUMENT, ("student_id",)
)
GRADE_LINES = RawFile(
    "grade_json_lines", "imported_grades", GRADE_DOCUMENT, DOCUMENT_KEY
)
RAW_FILES = (STUDENT_LINES, GRADE_LINES)


def parse_lines(
    lines: DataFrame, file: RawFile, json_text: Column | None = None
) -> DataFrame:
    """Parse each line into a typed ``document``, or return its text with a rejection ``reason``.

    Materialize the result before filtering it, or predicate pushdown will repeat the parsing for
    every field the filter references. If given, ``json_text`` is parsed instead of the line text.
    """
    schema = StructType.fromDDL(ddl(file.fields))
    text = F.col("line_text")
    json = F.col("json")
    lenient_doc = F.col("loose")
    has_key = F.least(
        F.lit(True), *(raw_json.is_integer(lenient_doc[name]) for name in file.key)
    )
    reason = (
        F.when(raw_json.is_blank(text), "blank")
        .when(~raw_json.is_json_object(json), "not_object")
        .when(~has_key, "no_key")
        .when(raw_json.has_text_for_number(lenient_doc, schema), "bad_number")
    )
    return (
        lines.withColumn(
            "json", raw_json.nan_as_null(text) if json_text is None else json_text
        )
        .withColumn("loose", raw_json.parse_json_lenient(json, schema))
        .withColumn("reason", reason)
        .select(
            "line_id",
            "reason",
            F.when(F.isnotnull("reason"), text).alias("line_text"),
            F.when(
                F.isnull("reason"), raw_json.cast_to_declared_type(lenient_doc, schema)
            ).alias("document"),
        )
    )


def reparse_oversized_lines(parsed: DataFrame, file: RawFile) -> DataFrame:
    """Reparse lines that may have been rejected only for exceeding Spark's parser limits.

    ``parsed`` should be materialized. Only these lines go through Python, which trims them to the
    fields in the schema.
    """
    text = F.col("line_text")
    needs_reparse = F.col("reason").eqNullSafe(
        "not_object"
    ) & raw_json.may_exceed_parser_limits(text)
    if parsed.filter(needs_reparse).isEmpty():
        return parsed
    trimmed = F.coalesce(
        trim_json(text, StructType.fromDDL(ddl(file.fields))), F.lit("")
    )
    reparsed = parse_lines(
        parsed.filter(needs_reparse).select("line_id", text), file, trimmed
    )
    return parsed.filter(~needs_reparse).unionByName(materialize(reparsed))


def parse_file(warehouse: Warehouse, file: RawFile) -> DataFrame:
    lines = repartition_small_scan(warehouse.table(file.table), "line_id")
    return reparse_oversized_lines(materialize(parse_lines(lines, file)), file)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("reason")).select("line_id", "line_text", "reason")


def get_accepted_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnull("reason")).select("document.*", "line_id")


def get_latest_documents(parsed: DataFrame, file: RawFile) -> DataFrame:
    """Deduplicate accepted documents by key, keeping the last occurrence in the file."""
    latest = dedup_last(get_accepted_documents(parsed), file.key, ["line_id"])
    return latest.select(*file.fields, "line_id")
