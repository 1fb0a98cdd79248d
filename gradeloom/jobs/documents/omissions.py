"""Reports on data excluded from document exports: later attempts and students with missing attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators.numbering import number_rows
from gradeloom.plans.documents import (
    ATTEMPT_ORDER,
    DOCUMENT_KEY,
    OWNER_KEY,
    REQUIRED_STUDENT_FIELDS,
    Owners,
    build_flat_documents,
    grade_records,
)
from gradeloom.plans.star import with_group
from gradeloom.sources.warehouse import Source, open_warehouse


def grade_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalise every attempt, numbered per student, history and course.

    Exports keep only ``attempt_no`` 1 and drop the rest: retakes, additional grades and duplicates.
    """
    warehouse = open_warehouse(spark, source)
    owners = Owners(warehouse)
    records = owners.deal(grade_records(warehouse.facts, warehouse, owners.tasks))
    numbered = number_rows(
        records, DOCUMENT_KEY, ATTEMPT_ORDER, known_small=owners.are_small
    )
    attempts = numbered.withColumn("attempt_no", F.col("row_no").cast("int"))
    return build_flat_documents(
        attempts, warehouse, "grade_date_id", "attempt_no", owners=owners
    )


def incomplete_students(spark: SparkSession, source: Source) -> DataFrame:
    """List students excluded from the nested export because a required attribute is null.

    ``missing_fields`` names the attributes to fill in; ``histories`` and ``grade_records`` count the
    records omitted until then. A null birthdate or an empty string does not exclude a student.
    """
    warehouse = open_warehouse(spark, source)
    missing_fields = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in REQUIRED_STUDENT_FIELDS)
    )
    students = warehouse.students.select(
        "student_id", missing_fields.alias("missing_fields")
    )
    excluded_facts = warehouse.facts.join(
        students.filter(F.col("missing_fields") != ""), "student_id"
    )
    return (
        with_group(excluded_facts, warehouse)
        .join(warehouse.histories, "academic_history_id", "left_semi")
        .groupBy(*OWNER_KEY, "missing_fields")
        .agg(F.count_distinct("course_id").alias("courses"))
        .groupBy("student_id", "missing_fields")
        .agg(F.count("*").alias("histories"), F.sum("courses").alias("grade_records"))
    )
