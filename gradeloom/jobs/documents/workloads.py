"""Queries on document collections.

Queries on flat grade documents read the set in ``output``, exporting it first if it does not
exist. Filters apply after deduplication to the first attempt, so retakes never match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.grades import sum_or_zero
from gradeloom.jobs.documents.sets import GRADES, write_grades
from gradeloom.jobs.timing import WorkloadReport, time_statements
from gradeloom.plans.documents import list_length, record_count
from gradeloom.plans.raw_documents import (
    STUDENT_LINES,
    get_latest_documents,
    parse_file,
)
from gradeloom.runtime import output_folder
from gradeloom.sources.manifest import Manifest
from gradeloom.sources.warehouse import Source, open_warehouse

# Group and academic history ids used by the standard filter queries.
STANDARD_GROUP = 1298
STANDARD_HISTORIES = (113, 134)


def exported_grades(
    spark: SparkSession, source: Source, output: str | None
) -> Callable[..., DataFrame]:
    """Export the grades if needed and return a function that filters them by field, with partition pruning."""
    output = output_folder(spark, output)
    if not GRADES.is_exported(spark, output):
        write_grades(open_warehouse(spark, source), output)
        Manifest(spark, output).update([GRADES.name])
    return partial(GRADES.scan, spark, output)


def time_document_statements(scan: Callable[..., DataFrame]) -> WorkloadReport:
    """Time the standard filter queries on a collection of flat grade documents."""

    def summarize_matches(field: str, value: int) -> DataFrame:
        return scan(**{field: [value]}).agg(
            F.count("*").alias("documents"),
            F.count_distinct("student_id").alias("students"),
            sum_or_zero("grade").alias("grade_sum"),
        )

    statements = {
        f"group_{STANDARD_GROUP}": summarize_matches("group_id", STANDARD_GROUP)
    }
    for history_id in STANDARD_HISTORIES:
        statements[f"history_{history_id}"] = summarize_matches(
            "academic_history_id", history_id
        )
    return time_statements(statements)


def match_group(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    group_id: int = STANDARD_GROUP,
) -> DataFrame:
    """Return the full grade documents for a group id, across all courses."""
    return exported_grades(spark, source, output)(group_id=[group_id])


def match_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    history_ids: Sequence[int] = STANDARD_HISTORIES,
) -> DataFrame:
    """Return the full grade documents for the given academic histories, across all students."""
    return exported_grades(spark, source, output)(academic_history_id=history_ids)


def run_document_workloads(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the standard filter queries on the exported grades and log their timings.

    Return one row per query with its document count, distinct student count and grade sum, even if
    nothing matches.
    """
    return time_document_statements(exported_grades(spark, source, output)).results


def match_nested_grades(
    spark: SparkSession, source: Source, course_id: int = 10, status: str = "GRADUATED"
) -> DataFrame:
    """Find the imported students who failed a course within a history that has a given status.

    The conditions must match the same grade record and its parent history, not separate parts of the
    document. Nested arrays are filtered with higher-order functions, without exploding them.
    """

    def filter_failed_grades(history: Column) -> Column:
        failed_grades = F.filter(
            history["grades"], lambda g: (g["course_id"] == course_id) & ~g["approved"]
        )
        return F.when(history["status"] == status, failed_grades)

    students = get_latest_documents(
        parse_file(open_warehouse(spark, source), STUDENT_LINES), STUDENT_LINES
    )
    matches = F.flatten(
        F.array_compact(F.transform("academic_histories", filter_failed_grades))
    )
    return (
        students.withColumn("found", matches)
        .filter(list_length("found") > 0)
        .select(
            "student_id",
            "name",
            list_length("found").cast("long").alias("hits"),
            F.array_min("found.grade").alias("lowest_grade"),
            record_count().cast("long").alias("grade_records"),
        )
    )
