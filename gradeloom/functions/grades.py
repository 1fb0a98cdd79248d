"""Grading scale constants and aggregate metrics shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_GRADE = 0.0
PASS_MARK = 3.0
MAX_GRADE = 5.0


def is_valid_grade(grade_col: str = "grade") -> Column:
    """Return whether a grade is within the valid range, or null if the grade is null."""
    return F.col(grade_col).between(MIN_GRADE, MAX_GRADE)


def outcome_sums() -> list[Column]:
    """Return additive aggregates of ``grade`` and ``approved``, to be rolled up by ``outcome_rates``."""
    return [
        F.count("*").alias("attempts"),
        F.count("grade").alias("graded"),
        F.sum("grade").alias("grade_sum"),
        F.count("approved").alias("judged"),
        F.count_if("approved").alias("passed"),
    ]


def outcome_rates() -> list[Column]:
    """Roll up ``outcome_sums`` rows into ``mean_grade`` and ``pass_rate``; null if there are no values."""
    return [
        F.try_divide(F.sum("grade_sum"), F.sum("graded")).alias("mean_grade"),
        F.try_divide(F.sum("passed"), F.sum("judged")).alias("pass_rate"),
    ]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
