"""Wide-row variants: a subset of columns, a sparse map of cells, and a last-write-wins merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.jobs.wide.workloads import STANDARD_LABELS
from gradeloom.operators.cells import merge_by_key, pack_cells
from gradeloom.plans.wide_grades import fact_cells, get_raw_fact_cells, wide_grades
from gradeloom.runtime import output_folder
from gradeloom.sources.versioned import store_table
from gradeloom.sources.warehouse import Source, open_warehouse
from gradeloom.sources.wide_tables import BY_STUDENT


def pivot_selected_courses(
    spark: SparkSession, source: Source, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Pivot only the selected courses into columns, keeping rows that have no grades for them.

    This is equivalent to selecting ``labels`` from the full table, but avoids computing the other
    columns. A label that matches no course produces an all-null column.
    """
    return wide_grades(open_warehouse(spark, source), labels, on_duplicate="max")


def sparse_grade_rows(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Store the grades for each student and term as a map, so new courses need no schema change.

    Returns the stored rows with their cells formatted as ``label=hundredths``, sorted by label.
    """
    key_cols = BY_STUDENT.key
    carried_cols = BY_STUDENT.carried
    cells_df = merge_by_key(
        get_raw_fact_cells(open_warehouse(spark, source)),
        key_cols,
        "grade",
        carried_cols,
    )
    packed_df = pack_cells(cells_df, key_cols, "grade", group_id=F.max("group_id"))
    stored_df = store_table(
        packed_df, f"{output_folder(spark, namespace)}/sparse_student_terms"
    )

    def format_cell(cell: Column) -> Column:
        return F.format_string(
            "%s=%.0f", cell["key"], F.round(cell["value"].cast("double") * 100)
        )

    return stored_df.select(
        *BY_STUDENT.columns,
        F.size("cells").alias("cell_count"),
        F.array_join(F.transform(F.map_entries("cells"), format_cell), ",").alias(
            "cells"
        ),
    )


def merge_student_rows_last_write(spark: SparkSession, source: Source) -> DataFrame:
    """Merge wide rows by student key, resolving cell conflicts in favor of the highest ``group_id``.

    This matches a last-write-wins store when rows are written sequentially in key order.
    ``greatest_grade`` is the student table's value, so it differs from ``grade`` where the strategies disagree.
    """
    graded_cells_df = fact_cells(open_warehouse(spark, source)).filter(
        F.isnotnull("grade")
    )
    return merge_by_key(
        graded_cells_df,
        BY_STUDENT.key,
        "grade",
        BY_STUDENT.carried,
        on_conflict="last",
        writes=F.count("*"),
        greatest_grade=F.max("grade"),
    )
