"""Examples of building structs, arrays and documents. Nothing is written; arrays are serialised as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.functions.records import make_record, record_to_json
from gradeloom.jobs.documents.sets import serialize_array_columns
from gradeloom.operators.nesting import Level, nest_children, nest_levels
from gradeloom.plans import documents
from gradeloom.plans.star import with_term
from gradeloom.sources.warehouse import GROUP_KEY, Source, open_warehouse


def group_records(spark: SparkSession, source: Source) -> DataFrame:
    """Build a struct by expanding another struct's fields and appending a nested struct."""
    groups = open_warehouse(spark, source).groups.withColumn(
        "key", make_record(*GROUP_KEY)
    )
    hours = make_record(
        am=F.col("hourly_intensity_am"), pm=F.col("hourly_intensity_pm")
    )
    return groups.select(
        record_to_json(make_record("key.*", hours=hours)).alias("record")
    )


def history_json(spark: SparkSession, source: Source) -> DataFrame:
    """Serialise each academic history row to JSON, including null fields."""
    histories = documents.format_date_columns(open_warehouse(spark, source).histories)
    return histories.select(
        record_to_json(make_record(*histories.columns)).alias("line")
    )


def terms_per_group(spark: SparkSession, source: Source) -> DataFrame:
    """Nest one level: collect the terms in which each group was graded."""
    terms = Level(GROUP_KEY, "terms", [*TERM, "attempts"], TERM)
    return serialize_array_columns(
        nest_children(_count_attempts_per_group_term(spark, source), terms)
    )


def years_per_group(spark: SparkSession, source: Source) -> DataFrame:
    """Nest two levels: years within each group and semesters within each year."""
    semesters = Level(
        [*GROUP_KEY, "year"], "semesters", ["semester", "attempts"], ["semester"]
    )
    years = Level(GROUP_KEY, "years", ["year", "semesters"], ["year"])
    return serialize_array_columns(
        nest_levels(_count_attempts_per_group_term(spark, source), [semesters, years])
    )


def nested_students(spark: SparkSession, source: Source) -> DataFrame:
    """Build student documents with nested histories and grades."""
    return serialize_array_columns(
        documents.build_student_documents(open_warehouse(spark, source))
    )


def nested_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Build course documents with nested groups."""
    return serialize_array_columns(
        documents.build_course_documents(open_warehouse(spark, source))
    )


def flat_professors(spark: SparkSession, source: Source) -> DataFrame:
    """Build flat professor documents with dates formatted as strings."""
    return documents.build_professor_documents(open_warehouse(spark, source))


def flat_programs(spark: SparkSession, source: Source) -> DataFrame:
    """Build flat program documents with their credit quotas."""
    return documents.build_program_documents(open_warehouse(spark, source))


def flat_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Build a flat document for each first attempt, with its student, history and group."""
    return documents.grade_documents(open_warehouse(spark, source))


def _count_attempts_per_group_term(spark: SparkSession, source: Source) -> DataFrame:
    warehouse = open_warehouse(spark, source)
    facts_with_term = with_term(warehouse.facts, warehouse)
    return facts_with_term.groupBy(*GROUP_KEY, *TERM).agg(
        F.count("*").alias("attempts")
    )
