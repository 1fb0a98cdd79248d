"""Reports on cohort retention, enrolment spells and program transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM, term_index
from gradeloom.functions.text import normalize_code
from gradeloom.operators.numbering import with_lead_columns
from gradeloom.operators.relational import drop_null_keys
from gradeloom.plans.documents import OWNER_KEY
from gradeloom.plans.star import with_term
from gradeloom.runtime import materialize
from gradeloom.sources.warehouse import Source, open_warehouse


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention by term for each cohort of academic histories.

    A cohort is the histories of one program with the same first graded term. ``retention`` is the share
    of the cohort with a fact ``terms_since`` terms later, including histories that resume after a gap.
    """
    warehouse = open_warehouse(spark, source)
    histories = drop_null_keys(warehouse.histories, ["program_id"])
    term_window = Window.partitionBy("academic_history_id").orderBy(*TERM)
    cohort_key = ["program_id", "cohort_year", "cohort_semester"]
    return (
        with_term(warehouse.facts, warehouse)
        .select("academic_history_id", *TERM)
        .distinct()
        .join(
            histories.select("academic_history_id", "program_id"), "academic_history_id"
        )
        .select(
            "program_id",
            F.first("year").over(term_window).alias("cohort_year"),
            F.first("semester").over(term_window).alias("cohort_semester"),
            (term_index() - F.first(term_index()).over(term_window))
            .cast("int")
            .alias("terms_since"),
        )
        .groupBy(*cohort_key, "terms_since")
        .agg(F.count("*").alias("active_histories"))
        .withColumn(
            "cohort_size",
            F.max("active_histories").over(Window.partitionBy(*cohort_key)),
        )
        .withColumn("retention", F.col("active_histories") / F.col("cohort_size"))
    )


def enrolment_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Group each student's consecutive terms into spells (gaps and islands), with the gap before each.

    Facts are deduplicated to one row per student and term before the window functions are applied.
    """
    warehouse = open_warehouse(spark, source)
    facts = with_term(drop_null_keys(warehouse.facts, ["student_id"]), warehouse)
    term_window = Window.partitionBy("student_id").orderBy(*TERM)
    term_gap = term_index() - F.lag(term_index()).over(term_window) - 1
    student_terms = materialize(
        facts.select("student_id", *TERM)
        .distinct()
        .withColumn("pause", term_gap.cast("int"))
        .withColumn(
            "spell_no",
            (F.count_if(F.col("pause") > 0).over(term_window) + 1).cast("int"),
        )
    )
    spell_key = ["student_id", "spell_no"]
    spells = student_terms.groupBy(*spell_key).agg(
        F.min("year").alias("first_year"),
        F.min_by("semester", term_index()).alias("first_semester"),
        F.count("*").cast("int").alias("term_count"),
        F.min_by("pause", term_index()).alias("pause_before"),
    )
    course_counts = (
        facts.join(student_terms, ["student_id", *TERM])
        .groupBy(*spell_key)
        .agg(F.count_distinct("course_id").alias("courses"))
    )
    return spells.join(course_counts, spell_key).select(
        *spell_key,
        "first_year",
        "first_semester",
        "term_count",
        "courses",
        "pause_before",
    )


def program_transfer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count program-to-program transitions between each student's consecutive academic histories.

    Histories are linked to students through the fact table and ordered by start date. A transition is
    ``overlapping`` if the earlier history had not ended when the later one began.
    """
    warehouse = open_warehouse(spark, source)
    histories = drop_null_keys(warehouse.histories, ["program_id", "start_date"])
    student_histories = (
        drop_null_keys(warehouse.facts, OWNER_KEY).select(*OWNER_KEY).distinct()
    )
    enrolments = materialize(student_histories.join(histories, "academic_history_id"))
    lead_columns = {"program_id": "to_program", "start_date": "next_start"}
    is_overlapping = F.isnull("end_date") | (F.col("end_date") > F.col("next_start"))
    return (
        with_lead_columns(
            enrolments,
            ["student_id"],
            ["start_date", "academic_history_id"],
            lead_columns,
        )
        .filter(F.isnotnull("to_program"))
        .groupBy(F.col("program_id").alias("from_program"), "to_program")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("student_id").alias("students"),
            F.count_if(normalize_code("status") == "GRADUATED").alias(
                "after_graduation"
            ),
            F.count_if(is_overlapping).alias("overlapping"),
        )
    )
