"""Join facts or updates to the dimension tables. Unmatched rows are dropped by default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.dates import term_index
from gradeloom.functions.grades import is_valid_grade
from gradeloom.operators.relational import (
    drop_null_keys,
    join_composite,
    join_dimension,
    join_with_min_partitions,
)
from gradeloom.sources.schemas import LONG_GRADE
from gradeloom.sources.warehouse import GROUP_KEY, Warehouse


def with_term(rows: DataFrame, warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Add ``year`` and ``semester`` from the date dimension."""
    return join_dimension(rows, warehouse.dates, "grade_date_id", "date_id", how)


def with_group(rows: DataFrame, warehouse: Warehouse, *columns: str) -> DataFrame:
    """Add ``columns`` from the teaching group dimension, dropping unmatched rows."""
    return join_composite(
        rows, warehouse.groups.select(*GROUP_KEY, *columns), GROUP_KEY
    )


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    min_partitions: int | None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join facts or updates to teaching groups, using at least ``min_partitions`` partitions."""
    return join_with_min_partitions(
        rows, groups, GROUP_KEY, F.col("student_id"), min_partitions, keep_unmatched
    )


def with_term_and_group(
    rows: DataFrame, warehouse: Warehouse, *columns: str
) -> DataFrame:
    return with_group(with_term(rows, warehouse), warehouse, *columns)


def grades_long(warehouse: Warehouse) -> DataFrame:
    """Return one row per fact with its term and course code. ``program_id`` comes from the fact."""
    return with_term_and_group(warehouse.facts, warehouse, "sia_code").select(
        *LONG_GRADE
    )


def distinct_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts with exact duplicates removed."""
    return warehouse.facts.distinct()


def term_grades(warehouse: Warehouse) -> DataFrame:
    """Return the highest valid grade per student, course and ``term``."""
    keys = ("student_id", "course_id")
    valid_facts = drop_null_keys(warehouse.facts, keys).filter(is_valid_grade())
    return (
        with_term(valid_facts, warehouse)
        .groupBy(*keys, term_index().alias("term"))
        .agg(F.max("grade").alias("grade"))
    )
