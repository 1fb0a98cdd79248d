"""Examples of projections, joins, column functions and deduplication by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import date_to_string
from gradeloom.functions.text import course_label, sanitize_identifier
from gradeloom.operators.dedup import dedup_first
from gradeloom.operators.relational import (
    cast_keys,
    drop_null_keys,
    join_composite,
    join_dimension,
    project_rename,
)
from gradeloom.plans.documents import (
    ATTEMPT_ORDER,
    DOCUMENT_KEY,
    REQUIRED_STUDENT_FIELDS,
    get_course_headers,
)
from gradeloom.plans.star import grades_long
from gradeloom.plans.wide_grades import OWNER_IDS, distinct_courses
from gradeloom.sources.schemas import WIDE_KEY
from gradeloom.sources.warehouse import GROUP_KEY, Source, open_warehouse


def renamed_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Select and rename columns in one step."""
    column_mapping = {"academic_history_id": "history_id", "status": "history_status"}
    return project_rename(open_warehouse(spark, source).histories, column_mapping)


def grades_with_long_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Cast all key columns to ``bigint``, for stores that require a uniform key type."""
    valid_df = drop_null_keys(grades_long(open_warehouse(spark, source)), OWNER_IDS)
    return cast_keys(valid_df, dict.fromkeys(WIDE_KEY, "bigint"))


def complete_students(spark: SparkSession, source: Source) -> DataFrame:
    """Drop students with a null in any field required by the nested documents."""
    return drop_null_keys(
        open_warehouse(spark, source).students, REQUIRED_STUDENT_FIELDS
    )


def facts_with_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Join a dimension whose join key has a different name in the fact table."""
    warehouse = open_warehouse(spark, source)
    return join_dimension(warehouse.facts, warehouse.dates, "grade_date_id", "date_id")


def facts_with_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Join a dimension on a composite key."""
    warehouse = open_warehouse(spark, source)
    return join_composite(warehouse.facts, warehouse.groups, GROUP_KEY)


def long_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Return the long-format star join from which the wide tables are pivoted."""
    return grades_long(open_warehouse(spark, source))


def course_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct course id and course code pairs."""
    return distinct_courses(open_warehouse(spark, source))


def sanitized_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Sanitize each group's course code for use in a column name."""
    identifier = sanitize_identifier("sia_code").alias("identifier")
    return open_warehouse(spark, source).groups.select(*GROUP_KEY, identifier)


def group_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the wide-table column name for each group's grades."""
    return open_warehouse(spark, source).groups.select(
        *GROUP_KEY, course_label().alias("label")
    )


def birthdates_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Format birthdates as the ``yyyy-MM-dd`` strings used in documents."""
    students = open_warehouse(spark, source).students
    return students.select(
        F.col("student_id"), date_to_string("birthdate").alias("birthdate")
    )


def first_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest fact row, with all columns, per student, history and course."""
    facts = open_warehouse(spark, source).facts
    return dedup_first(facts, DOCUMENT_KEY, [*ATTEMPT_ORDER, "program_id"])


def course_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the course-level attributes from the first row of each course."""
    return get_course_headers(open_warehouse(spark, source))
