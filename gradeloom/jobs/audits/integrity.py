"""Star schema integrity checks for issues that a migration would otherwise silently ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.grades import is_valid_grade, sum_or_zero
from gradeloom.operators.relational import drop_null_keys, union_all
from gradeloom.sources.schemas import COURSE_ATTRIBUTES, FACT
from gradeloom.sources.warehouse import GROUP_KEY, Source, Warehouse, open_warehouse

# Maps each dimension to the foreign key columns that reference it in facts and updates.
FOREIGN_KEYS = {
    "student": ["student_id"],
    "academic_history": ["academic_history_id"],
    "course_group": list(GROUP_KEY),
    "date_dim": ["grade_date_id"],
    "professor": ["professor_id"],
    "study_program": ["program_id"],
}


def warehouse_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned foreign keys, duplicate facts and inconsistent values, with one row per check.

    Facts are aggregated by key before each dimension join to avoid skew from hot keys.
    """
    warehouse = open_warehouse(spark, source)
    facts = warehouse.facts
    histories = warehouse.histories
    fact_count = F.col("count")
    found_flag = F.lit(True).alias("found")

    def check_foreign_key(check_name: str, dimension: str) -> DataFrame:
        keys = _get_dimension_keys(warehouse, dimension)
        joined = (
            facts.groupBy(*keys.columns)
            .count()
            .join(keys.select("*", found_flag), keys.columns, "left")
        )
        return _summarize_violations(
            joined, fact_count, **{check_name: F.when(F.isnull("found"), fact_count)}
        )

    history_programs = histories.select(
        "academic_history_id", F.col("program_id").alias("enrolled_in"), found_flag
    )
    history_usage = facts.groupBy("academic_history_id").agg(
        (F.min("student_id") != F.max("student_id")).alias("shared"), found_flag
    )
    return union_all(
        [
            check_foreign_key("no_student", "student"),
            check_foreign_key("no_group", "course_group"),
            check_foreign_key("no_date", "date_dim"),
            check_foreign_key("no_professor", "professor"),
            check_foreign_key("no_program", "study_program"),
            _summarize_violations(
                facts.groupBy("academic_history_id", "program_id")
                .count()
                .join(history_programs, "academic_history_id", "left"),
                fact_count,
                no_history=F.when(F.isnull("found"), fact_count),
                program_mismatch=F.when(
                    F.col("program_id") != F.col("enrolled_in"), fact_count
                ),
            ),
            _summarize_violations(
                facts.groupBy(*FACT).count(),
                fact_count,
                grade_range=F.when(~is_valid_grade(), fact_count),
                repeated_fact=fact_count - 1,
            ),
            _summarize_violations(
                histories.join(history_usage, "academic_history_id", "left"),
                F.lit(1),
                shared_history=F.when(F.col("shared"), 1),
                unused_history=F.when(F.isnull("found"), 1),
                end_before_start=F.when(F.col("end_date") < F.col("start_date"), 1),
            ),
        ]
    )


def missing_dimension_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List keys missing from a dimension, with the number of facts and updates that reference each.

    Adding these keys to the dimensions allows the quarantined grades to be recovered. Group keys are
    formatted as ``course/group``. Null keys are excluded, since no dimension row could match them.
    """
    warehouse = open_warehouse(spark, source)
    facts_and_updates = warehouse.facts.unionByName(
        warehouse.updates, allowMissingColumns=True
    )

    def find_missing_keys(dimension: str, key_cols: list[str]) -> DataFrame:
        return (
            drop_null_keys(facts_and_updates, key_cols)
            .groupBy(*key_cols)
            .agg(
                F.count_if(F.isnull("update_id")).alias("facts"),
                F.count("update_id").alias("updates"),
            )
            .join(_get_dimension_keys(warehouse, dimension), key_cols, "left_anti")
            .withColumns(
                {
                    "dimension": F.lit(dimension),
                    "missing_key": F.concat_ws("/", *key_cols),
                }
            )
            .select("dimension", "missing_key", "facts", "updates")
        )

    return union_all(
        find_missing_keys(dimension, key_cols)
        for dimension, key_cols in FOREIGN_KEYS.items()
    )


def _get_dimension_keys(warehouse: Warehouse, dimension: str) -> DataFrame:
    dimension_df = warehouse.table(dimension).withColumnRenamed(
        "date_id", "grade_date_id"
    )
    return dimension_df.select(FOREIGN_KEYS[dimension])


def _summarize_violations(
    df: DataFrame, row_count: Column, **violations: Column
) -> DataFrame:
    """Return one report row per check, summing the source row and violation counts over ``df``."""
    violation_sums = [
        sum_or_zero(count).alias(check_name) for check_name, count in violations.items()
    ]
    return (
        df.agg(sum_or_zero(row_count).alias("rows_checked"), *violation_sums)
        .unpivot("rows_checked", list(violations), "check_name", "violations")
        .select("check_name", "violations", "rows_checked")
    )


def course_attribute_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find attributes that differ between groups of the same course, treating null as a distinct value.

    ``header_value`` is the value used in the course document, taken from the lowest ``group_id``.
    """
    string_casts = {name: F.col(name).cast("string") for name in COURSE_ATTRIBUTES}
    return (
        open_warehouse(spark, source)
        .groups.withColumns(string_casts)
        .unpivot(list(GROUP_KEY), list(string_casts), "attribute", "value")
        .groupBy("course_id", "attribute", "value")
        .agg(F.count("*").alias("groups"), F.min("group_id").alias("first_group"))
        .groupBy("course_id", "attribute")
        .agg(
            F.count("*").alias("variants"),
            F.min_by("value", "first_group").alias("header_value"),
            (F.sum("groups") - F.min_by("groups", "first_group")).alias(
                "differing_groups"
            ),
        )
        .filter(F.col("variants") > 1)
    )
