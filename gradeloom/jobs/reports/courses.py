"""Grade and occupancy statistics for courses, course groups and professors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.functions.grades import is_valid_grade
from gradeloom.operators.median import exact_median
from gradeloom.operators.relational import drop_null_keys, join_group_aggregates
from gradeloom.plans.documents import DOCUMENT_KEY
from gradeloom.plans.star import distinct_facts, with_term, with_term_and_group
from gradeloom.runtime import materialize
from gradeloom.sources.warehouse import GROUP_KEY, Source, open_warehouse

COURSE_TERM = ["course_id", *TERM]


def course_term_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute grade statistics and pass rate per course and term, along with the course's previous mean.

    Identical facts are deduplicated, and out-of-range grades are included. The median is exact, and
    ``pass_rate`` is computed over attempts where ``approved`` is not null.
    """
    warehouse = open_warehouse(spark, source)
    joined_facts = with_term_and_group(distinct_facts(warehouse), warehouse)
    attempts = materialize(
        joined_facts.select(*COURSE_TERM, "student_id", "grade", "approved")
    )
    term_stats = attempts.groupBy(*COURSE_TERM).agg(
        F.count("*").alias("attempts"),
        F.count_distinct("student_id").alias("students"),
        F.avg("grade").alias("mean_grade"),
        F.stddev_samp("grade").alias("stddev_grade"),
        F.avg(F.col("approved").cast("int")).alias("pass_rate"),
    )
    previous_mean = F.lag("mean_grade").over(
        Window.partitionBy("course_id").orderBy(*TERM)
    )
    return term_stats.join(
        exact_median(attempts, COURSE_TERM, "grade"), COURSE_TERM, "left"
    ).select(
        *COURSE_TERM,
        "attempts",
        "students",
        "mean_grade",
        "median_grade",
        "stddev_grade",
        "pass_rate",
        previous_mean.alias("previous_mean"),
    )


def retake_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate outcomes by course and attempt number, counting each term as one attempt.

    An attempt takes the term's highest grade and passes if any of its facts is approved. ``improved``
    counts the attempts with a higher grade than the previous attempt.
    """
    warehouse = open_warehouse(spark, source)
    facts = drop_null_keys(warehouse.facts, DOCUMENT_KEY)
    term_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(*TERM)
    return (
        with_term(facts, warehouse)
        .groupBy(*DOCUMENT_KEY, *TERM)
        .agg(F.max("grade").alias("grade"), F.bool_or("approved").alias("approved"))
        .withColumns(
            {
                "try_no": F.row_number().over(term_window),
                "before": F.lag("grade").over(term_window),
            }
        )
        .groupBy("course_id", "try_no")
        .agg(
            F.count("*").alias("tries"),
            F.count_if("approved").alias("passed"),
            F.avg("grade").alias("mean_grade"),
            F.count_if(F.col("grade") > F.col("before")).alias("improved"),
        )
    )


def group_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each group's enrolment per term with its capacity to find overbooked and unused groups.

    Enrolment is the number of distinct students with a fact, graded or not. ``peak_occupancy`` and
    ``overbooked_terms`` are null for a group without seats.
    """
    warehouse = open_warehouse(spark, source)
    facts = warehouse.facts.filter(F.isnotnull("student_id"))
    enrolments = (
        with_term(facts, warehouse)
        .groupBy(*GROUP_KEY, *TERM)
        .agg(F.count_distinct("student_id").alias("students"))
    )
    seats = F.col("seats")
    peak_students = F.coalesce(F.max("students"), F.lit(0))
    return (
        warehouse.groups.join(enrolments, list(GROUP_KEY), "left")
        .groupBy(*GROUP_KEY, "seats")
        .agg(
            F.count("students").alias("terms_used"),
            peak_students.alias("peak_students"),
            F.when(seats > 0, F.try_divide(peak_students, seats)).alias(
                "peak_occupancy"
            ),
            F.when(seats > 0, F.count_if(F.col("students") > seats)).alias(
                "overbooked_terms"
            ),
        )
    )


def professor_grading_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each professor's mean grade with the peer mean for the same courses and terms.

    The peer mean subtracts the professor's totals from the course-term totals, which avoids a
    pairwise self-join.
    """
    warehouse = open_warehouse(spark, source)
    professors = warehouse.professors.select("professor_id", "name")
    professor_totals = (
        with_term(
            distinct_facts(warehouse).filter(
                is_valid_grade() & F.isnotnull("course_id")
            ),
            warehouse,
        )
        .groupBy(*COURSE_TERM, "professor_id")
        .agg(F.count("*").alias("own_count"), F.sum("grade").alias("own_sum"))
        .join(professors, "professor_id", "left_semi")
    )
    course_totals = professor_totals.groupBy(*COURSE_TERM).agg(
        F.sum("own_count").alias("all_count"), F.sum("own_sum").alias("all_sum")
    )
    peer_mean = (F.col("all_sum") - F.col("own_sum")) / (
        F.col("all_count") - F.col("own_count")
    )
    grading_stats = (
        join_group_aggregates(professor_totals, course_totals, COURSE_TERM)
        .filter("all_count > own_count")
        .groupBy("professor_id")
        .agg(
            F.sum("own_count").alias("grade_count"),
            F.count("*").alias("course_terms"),
            (F.sum("own_sum") / F.sum("own_count")).alias("own_mean"),
            (F.sum(peer_mean * F.col("own_count")) / F.sum("own_count")).alias(
                "peer_mean"
            ),
        )
    )
    return professors.join(grading_stats, "professor_id")
