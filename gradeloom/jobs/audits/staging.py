"""Build a small, consistent sample of the warehouse for testing a migration in staging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.ordering import hash_bucket
from gradeloom.runtime import output_folder, run_concurrently
from gradeloom.sources.schemas import TABLES
from gradeloom.sources.versioned import store_table
from gradeloom.sources.warehouse import GROUP_KEY, Source, open_warehouse

NUM_LOTS = 1_000_000


def sample_students_for_staging(
    spark: SparkSession, source: Source, output: str | None = None, share: float = 0.1
) -> DataFrame:
    """Write a sample of students with their facts and referenced dimensions, and return the students.

    Sampling hashes the student id, so it is deterministic and stable as students are added, and a larger
    sample is a superset of a smaller one. ``output`` can then be used as the source of either migration.
    """
    warehouse, output = open_warehouse(spark, source), output_folder(spark, output)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return store_table(df.select(*TABLES[name]), f"{output}/{name}.parquet")

    in_sample = hash_bucket("student_id", NUM_LOTS) < share * NUM_LOTS
    students = write_table("student", warehouse.students.filter(in_sample))
    facts = write_table(
        "grades_fact",
        warehouse.facts.filter(in_sample).join(students, "student_id", "left_semi"),
    )

    def write_referenced_rows(name: str, *key_cols: str) -> DataFrame:
        return write_table(
            name,
            warehouse.table(name).join(
                facts.select(*key_cols).distinct(), list(key_cols)
            ),
        )

    run_concurrently(
        spark,
        [
            partial(write_referenced_rows, "academic_history", "academic_history_id"),
            partial(write_referenced_rows, "course_group", *GROUP_KEY),
            partial(write_referenced_rows, "professor", "professor_id"),
            partial(write_table, "date_dim", warehouse.dates),
            partial(write_table, "study_program", warehouse.programs),
        ],
    )
    student_stats = facts.groupBy("student_id").agg(
        F.count("*").alias("fact_count"),
        F.count_distinct("academic_history_id").alias("histories"),
    )
    return (
        students.select("student_id", "country")
        .join(student_stats, "student_id", "left")
        .fillna(0)
    )
