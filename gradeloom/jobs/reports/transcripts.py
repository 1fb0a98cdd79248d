"""Credit-weighted grade averages, student rankings and degree progress."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.functions.grades import is_valid_grade
from gradeloom.functions.ordering import fraction_sort_key
from gradeloom.operators.relational import drop_null_keys
from gradeloom.plans.documents import OWNER_KEY
from gradeloom.plans.star import with_group, with_term_and_group
from gradeloom.sources.schemas import CREDIT_QUOTAS
from gradeloom.sources.warehouse import Source, Warehouse, open_warehouse


def _compute_term_grade_points(
    facts: DataFrame, warehouse: Warehouse, keys: Sequence[str]
) -> DataFrame:
    """Compute ``term_credits`` and grade ``points`` by ``keys`` and term, using each course's best grade."""
    facts_with_credits = with_term_and_group(
        drop_null_keys(facts, [*keys, "grade"]), warehouse, "credits"
    )
    return (
        facts_with_credits.filter(F.col("credits") > 0)
        .groupBy(*keys, *TERM, "course_id")
        .agg(F.max(F.struct("grade", "credits")).alias("best"))
        .groupBy(*keys, *TERM)
        .agg(
            F.sum("best.credits").alias("term_credits"),
            F.sum(F.col("best.grade") * F.col("best.credits")).alias("points"),
        )
    )


def transcript_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-term and cumulative credit-weighted averages for each student and academic history.

    Failed courses are included, and a course retaken in a later term counts again.
    """
    warehouse = open_warehouse(spark, source)
    cumulative_window = Window.partitionBy(*OWNER_KEY).orderBy(*TERM)
    cumulative_credits = F.sum("term_credits").over(cumulative_window)
    return _compute_term_grade_points(warehouse.facts, warehouse, OWNER_KEY).select(
        *OWNER_KEY,
        *TERM,
        "term_credits",
        (F.col("points") / F.col("term_credits")).alias("term_average"),
        cumulative_credits.alias("cumulative_credits"),
        (F.sum("points").over(cumulative_window) / cumulative_credits).alias(
            "cumulative_average"
        ),
    )


def top_students_by_term(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top students by credit-weighted average per program and term; ties share a rank.

    Grades are scaled to integer hundredths and averages are compared as exact fractions, so
    floating-point error cannot affect ties. Each task keeps only its top-ranked rows before the shuffle.
    """
    warehouse = open_warehouse(spark, source)
    scaled_grade = (F.col("grade").try_cast("decimal(3,2)") * 100).cast("long")
    facts = warehouse.facts.filter(is_valid_grade())
    rank_window = Window.partitionBy("program_id", *TERM).orderBy(F.desc("standing"))
    return (
        _compute_term_grade_points(
            facts.withColumn("grade", scaled_grade),
            warehouse,
            ["program_id", "student_id"],
        )
        .withColumn("standing", fraction_sort_key("points", "term_credits"))
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= places)
        .withColumn("term_average", F.col("points") / (F.col("term_credits") * 100))
        .select(
            "program_id", *TERM, "student_id", "place", "term_credits", "term_average"
        )
    )


def degree_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each history's earned credits, counted once per course, with its program's requirements.

    ``progress`` is the ratio of earned to required credits and may exceed 1. It is null if the program is
    unknown or requires no credits. Histories with no passed courses are included with 0 credits.
    """
    warehouse = open_warehouse(spark, source)
    approved_facts = warehouse.facts.filter("approved")
    earned_credits = (
        with_group(approved_facts, warehouse, "credits")
        .groupBy("academic_history_id", "course_id")
        .agg(F.max(F.zeroifnull("credits")).alias("credits"))
        .groupBy("academic_history_id")
        .agg(
            F.count("*").alias("courses_passed"),
            F.sum("credits").alias("earned_credits"),
        )
    )
    quota_total = sum(F.zeroifnull(quota).cast("long") for quota in CREDIT_QUOTAS)
    required_credits = warehouse.programs.select(
        "program_id", quota_total.alias("required_credits")
    )
    return (
        warehouse.histories.join(earned_credits, "academic_history_id", "left")
        .join(required_credits, "program_id", "left")
        .fillna(0, ["courses_passed", "earned_credits"])
        .select(
            "academic_history_id",
            "program_id",
            "courses_passed",
            "earned_credits",
            "required_credits",
            F.try_divide("earned_credits", "required_credits").alias("progress"),
        )
    )
