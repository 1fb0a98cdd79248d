"""Examples of converting between long, wide and sparse formats. Nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.jobs.wide.workloads import STANDARD_LABELS
from gradeloom.operators.cells import (
    merge_by_key,
    pivot_wide,
    sparse_avg,
    wide_to_sparse,
)
from gradeloom.plans.star import with_term
from gradeloom.plans.wide_grades import fact_cells, wide_grades
from gradeloom.sources.schemas import WIDE_KEY
from gradeloom.sources.warehouse import Source, open_warehouse
from gradeloom.sources.wide_tables import BY_STUDENT


def attempts_by_semester(spark: SparkSession, source: Source) -> DataFrame:
    """Count attempts per student and year, using a strict pivot to get one column per semester."""
    warehouse = open_warehouse(spark, source)
    pivot_col = F.concat(F.lit("semester_"), "semester").alias("column")
    attempts = (
        with_term(warehouse.facts, warehouse)
        .groupBy("student_id", "year", pivot_col)
        .count()
    )
    return pivot_wide(
        attempts,
        ["student_id", "year"],
        "column",
        "count",
        ["semester_1", "semester_2"],
    )


def all_course_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Build wide rows with a column for every course in the catalogue, including ungraded courses."""
    return wide_grades(open_warehouse(spark, source), on_duplicate="max")


def filled_columns(spark: SparkSession, source: Source) -> DataFrame:
    """List the populated course columns that each wide row would write to a sparse store."""
    sparse_df = wide_to_sparse(all_course_columns(spark, source), list(WIDE_KEY))
    return sparse_df.select(
        *WIDE_KEY, F.array_join(F.map_keys("cells"), ",").alias("labels")
    )


def student_term_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge cells whose keys differ only by group, keeping the maximum value."""
    cells = fact_cells(open_warehouse(spark, source))
    return merge_by_key(cells, BY_STUDENT.key, "grade", BY_STUDENT.carried)


def program_year_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Average sparse columns per program and year with SQL semantics: null when there are no values."""
    wide_df = wide_grades(
        open_warehouse(spark, source), STANDARD_LABELS, on_duplicate="max"
    )
    return sparse_avg(wide_df, ["program_id", "year"], STANDARD_LABELS, empty=None)
