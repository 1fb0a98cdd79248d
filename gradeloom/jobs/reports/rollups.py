"""Rollup and cube reports. Rows are pre-aggregated per student before grouping-set expansion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.grades import outcome_rates, outcome_sums
from gradeloom.functions.text import normalize_code
from gradeloom.plans.documents import first_records
from gradeloom.plans.star import distinct_facts, with_term
from gradeloom.sources.warehouse import Source, open_warehouse

UNITS = ("campus", "faculty", "department")
DEMOGRAPHICS = ("gender", "nationality")


def faculty_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yearly results at the university, campus, faculty and department levels.

    ``depth`` is the number of unit columns in the grouping set, which distinguishes a subtotal from a
    unit with a null name.
    """
    warehouse = open_warehouse(spark, source)
    grouping_sets = [["year", *UNITS[:depth]] for depth in range(len(UNITS) + 1)]
    return (
        with_term(distinct_facts(warehouse), warehouse)
        .groupBy("year", "program_id", "student_id")
        .agg(*outcome_sums())
        .join(warehouse.programs.select("program_id", *UNITS), "program_id")
        .groupingSets(grouping_sets, "year", *UNITS)
        .agg(
            (len(UNITS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("attempts").alias("attempts"),
            F.count_distinct("student_id").alias("students"),
            *outcome_rates(),
        )
        .select(
            "year", "depth", *UNITS, "attempts", "students", "mean_grade", "pass_rate"
        )
    )


def pass_rates_by_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate first-attempt outcomes by gender and nationality; ``all`` marks a subtotal.

    Values are upper-cased, so they cannot collide with the ``all`` and ``unknown`` placeholders.
    """

    def normalize_category(name: str) -> Column:
        return F.coalesce(
            F.nullif(normalize_code(name), F.lit("")), F.lit("unknown")
        ).alias(name)

    warehouse = open_warehouse(spark, source)
    return (
        first_records(warehouse)
        .join(warehouse.histories, "academic_history_id", "left_semi")
        .groupBy("student_id")
        .agg(*outcome_sums())
        .join(
            warehouse.students.select(
                "student_id", *map(normalize_category, DEMOGRAPHICS)
            ),
            "student_id",
        )
        .cube(*DEMOGRAPHICS)
        .agg(
            F.sum("attempts").alias("documents"),
            F.count("*").alias("students"),
            *outcome_rates(),
        )
        .fillna("all", list(DEMOGRAPHICS))
    )
