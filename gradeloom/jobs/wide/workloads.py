"""Standard query workloads, each run against the wide table keyed for its access pattern.

If ``namespace`` is already loaded, these jobs read only from it. Missing tables are built first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.functions.text import string_array_literal
from gradeloom.jobs.timing import WorkloadReport, time_statements
from gradeloom.jobs.wide.migrate import loaded_tables
from gradeloom.operators.cells import cell_totals, pack_cells, sparse_avg, unpivot_cells
from gradeloom.sources.warehouse import Source, open_warehouse
from gradeloom.sources.wide_tables import (
    BY_PROGRAM,
    BY_STUDENT,
    BY_TERM,
    WideTable,
    pin_to_same_load,
)

# Default students, terms and course columns for the standard queries.
STANDARD_STUDENTS = (2, 6, 8, 10, 15, 20, 25, 30, 55)
STANDARD_YEARS = (2008, 2010, 2021, 2022)
STANDARD_SEMESTER = 1
STANDARD_LABELS = ("grades_46_2025972", "grades_29_1000048_b", "grades_10_1000005_b")


def compute_student_averages(
    student_table: WideTable, labels: Sequence[str]
) -> DataFrame:
    enrolment_key = ["student_id", "academic_history_id", "program_id"]
    return sparse_avg(student_table.scan(), enrolment_key, labels).drop(
        "academic_history_id"
    )


def compute_term_averages(term_table: WideTable, labels: Sequence[str]) -> DataFrame:
    return sparse_avg(term_table.scan(), TERM, labels)


def time_wide_statements(
    student_table: WideTable, term_table: WideTable
) -> WorkloadReport:
    """Time the four standard queries, summing every value to force full evaluation."""

    def summarize(result_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return cell_totals(result_df, key_cols).select(
            F.col("row_count").alias("result_rows"), "value_sum"
        )

    student_table, term_table = pin_to_same_load([student_table, term_table])
    students_df = student_table.lookup(student_id=STANDARD_STUDENTS)
    terms_df = term_table.lookup(year=STANDARD_YEARS, semester=[STANDARD_SEMESTER])
    student_averages_df = compute_student_averages(student_table, STANDARD_LABELS)
    return time_statements(
        {
            "lookup_students": summarize(students_df, BY_STUDENT.columns),
            "lookup_terms": summarize(terms_df, BY_TERM.columns),
            "avg_by_student": summarize(
                student_averages_df, ["student_id", "program_id"]
            ),
            "avg_by_term": summarize(
                compute_term_averages(term_table, STANDARD_LABELS), TERM
            ),
        }
    )


def lookup_students(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    student_ids: Sequence[int] = STANDARD_STUDENTS,
) -> DataFrame:
    """Return all cells for the given students, reading only their buckets of the student table.

    The result has one row per non-null cell, identified by ``label``. A stored row with no grades
    appears once with an empty label, so ungraded terms are preserved.
    """
    [table] = loaded_tables(open_warehouse(spark, source), namespace, BY_STUDENT)
    return unpivot_cells(
        table.lookup(student_id=student_ids), BY_STUDENT.columns, "grade"
    )


def lookup_terms(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    years: Sequence[int] = STANDARD_YEARS,
    semester: int = STANDARD_SEMESTER,
) -> DataFrame:
    """Return all cells for one semester in the given years, reading only the matching partitions.

    As in ``lookup_students``, the result has one row per non-null cell and one per stored row with no grades.
    """
    [table] = loaded_tables(open_warehouse(spark, source), namespace, BY_TERM)
    return unpivot_cells(
        table.lookup(year=years, semester=[semester]), BY_TERM.columns, "grade"
    )


def avg_by_student(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    labels: Sequence[str] = STANDARD_LABELS,
) -> DataFrame:
    """Average the selected courses by student, academic history and program, using the student table.

    ``academic_history_id`` is dropped after grouping, so a student who enrolled twice in a program has
    two rows. As in a wide-column store, the average is 0 when there are no grades.
    """
    [table] = loaded_tables(open_warehouse(spark, source), namespace, BY_STUDENT)
    return compute_student_averages(table, labels)


def avg_by_term(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    labels: Sequence[str] = STANDARD_LABELS,
) -> DataFrame:
    """Average the selected courses by term using the term table, returning 0 when there are no grades.

    The table has a separate row for each group, so a student graded in two groups is counted twice.
    """
    [table] = loaded_tables(open_warehouse(spark, source), namespace, BY_TERM)
    return compute_term_averages(table, labels)


def avg_by_program(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Compute the average and fill rate (fraction of non-null rows) of each course column by program.

    Every column is listed for every program. The average is null if the program has no grades in it.
    """
    [table] = loaded_tables(open_warehouse(spark, source), namespace, BY_PROGRAM)
    wide_df = table.scan()
    stats_struct = F.struct(
        F.count("grade").alias("cell_count"), F.avg("grade").alias("avg_grade")
    )
    stats_df = (
        unpivot_cells(wide_df, BY_PROGRAM.columns, "grade")
        .groupBy("program_id", "label")
        .agg(stats_struct.alias("figures"))
    )
    course_stats = F.try_element_at("cells", "label")
    cell_count = F.coalesce(course_stats["cell_count"], F.lit(0))
    return (
        pack_cells(stats_df, ["program_id"], "figures")
        .join(wide_df.groupBy("program_id").count(), "program_id")
        .withColumn("label", F.explode(string_array_literal(table.labels())))
        .select(
            "program_id",
            "label",
            cell_count.alias("cell_count"),
            course_stats["avg_grade"].alias("avg_grade"),
            (cell_count / F.col("count")).alias("fill_rate"),
        )
    )


def run_wide_workloads(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Run the four standard queries on a namespace, log their timings and return their result sizes.

    The queries are the student and term lookups and averages. ``result_rows`` and ``value_sum`` cover
    each query's full result, so they also serve as checksums for comparing namespaces. The job fails
    if the student and term tables are from different loads.
    """
    tables = loaded_tables(
        open_warehouse(spark, source), namespace, BY_STUDENT, BY_TERM
    )
    return time_wide_statements(*tables).results
