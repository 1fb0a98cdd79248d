"""Reconciliation of the wide tables and documents built from the same fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.functions.ordering import nulls_last_key
from gradeloom.plans.documents import (
    ATTEMPT_ORDER,
    DOCUMENT_KEY,
    first_records,
    get_matched_attempts,
    of_known_owners,
)
from gradeloom.plans.wide_grades import get_loadable_rows
from gradeloom.sources.warehouse import Source, open_warehouse


def reconcile_documents_with_wide(spark: SparkSession, source: Source) -> DataFrame:
    """List the (student, history, course) keys with mismatches between documents and wide tables.

    The two migrations validate different ids, so a key may be missing from either. For keys in both,
    the document's first-attempt grade is compared with the highest grade in the wide rows.
    """
    warehouse = open_warehouse(spark, source)
    documents_df = of_known_owners(first_records(warehouse), warehouse).select(
        *DOCUMENT_KEY,
        F.col("grade").alias("document_grade"),
        F.lit(True).alias("has_document"),
    )
    wide_df = (
        get_loadable_rows(warehouse.facts, warehouse)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("grade").alias("wide_grade"),
            F.count_distinct(*TERM).alias("wide_terms"),
        )
    )
    mismatch_type = (
        F.when(F.isnull("has_document"), "only_wide")
        .when(F.isnull("wide_terms"), "only_document")
        .when(~F.col("document_grade").eqNullSafe(F.col("wide_grade")), "grade_differs")
    )
    return (
        documents_df.join(wide_df, list(DOCUMENT_KEY), "full")
        .select(
            *DOCUMENT_KEY,
            mismatch_type.alias("problem"),
            "document_grade",
            "wide_grade",
            "wide_terms",
        )
        .filter(F.isnotnull("problem"))
        .fillna(0, ["wide_terms"])
    )


def attempt_choice_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report the per-course impact of keeping the first attempt in documents instead of the last or best.

    ``repeated`` counts documents with multiple attempts. ``passed_later`` counts those where the first
    attempt is not marked as passed but another attempt is.
    """
    warehouse = open_warehouse(spark, source)
    sort_key = nulls_last_key(ATTEMPT_ORDER)
    outcome = F.struct("grade", "approved")
    attempt_summary = (
        get_matched_attempts(warehouse)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.min_by(outcome, sort_key).alias("first"),
            F.max_by(outcome, sort_key).alias("last"),
            F.struct(
                F.max("grade").alias("grade"), F.max("approved").alias("approved")
            ).alias("best"),
        )
    )

    def is_passing(strategy: str) -> Column:
        return F.col(f"{strategy}.approved").eqNullSafe(True)

    return attempt_summary.groupBy("course_id").agg(
        F.count("*").alias("documents"),
        F.count_if(F.col("attempts") > 1).alias("repeated"),
        F.count_if(is_passing("best") & ~is_passing("first")).alias("passed_later"),
        *(
            F.avg(f"{strategy}.grade").alias(f"mean_{strategy}")
            for strategy in ("first", "last", "best")
        ),
    )
