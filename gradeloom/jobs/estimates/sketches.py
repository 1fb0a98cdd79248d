"""Approximate distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.grades import is_valid_grade
from gradeloom.functions.text import string_array_literal
from gradeloom.operators.relational import drop_null_keys
from gradeloom.plans.documents import DOCUMENT_KEY, get_matched_attempts
from gradeloom.plans.star import distinct_facts, with_term
from gradeloom.runtime import materialize, output_folder
from gradeloom.sources.schemas import FACT
from gradeloom.sources.versioned import store_table
from gradeloom.sources.warehouse import Source, open_warehouse

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# KLL sketch size, giving a rank error of about 0.03%.
BOUNDARY_SKETCH_SIZE = 10_000
# Counters per column for each potential hot key; keeps the count error below 5% of the hot key threshold.
COUNTERS_PER_HOT_VALUE = 50
# Table-wide sketches are merged in two stages, so no single task receives a sketch from every partition.
NUM_MERGE_TASKS = 256

# Aggregation levels of the course and year cube, indexed by grouping id.
SCOPES = ("course_year", "course", "year", "all")


def approx_distinct_students(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct students per course and year, per course, per year and overall.

    One sketch per course and year is stored in ``student_sketches``. All totals are computed by merging
    these sketches, which also support other rollups later without rescanning the fact table.
    """
    warehouse = open_warehouse(spark, source)
    sketches = (
        with_term(
            drop_null_keys(warehouse.facts, ["student_id", "course_id"]), warehouse
        )
        .groupBy("course_id", "year")
        .agg(
            F.count("*").alias("facts"),
            F.hll_sketch_agg("student_id", DISTINCT_SKETCH_BITS).alias("students"),
        )
    )
    return (
        store_table(sketches, f"{output_folder(spark, output)}/student_sketches")
        .cube("course_id", "year")
        .agg(
            F.get(string_array_literal(SCOPES), F.grouping_id().cast("int")).alias(
                "scope"
            ),
            F.sum("facts").alias("fact_count"),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("approx_students"),
        )
        .select("scope", "course_id", "year", "fact_count", "approx_students")
    )


def approx_grade_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate each program's percentiles of mean grade per history, for honours and probation cutoffs.

    Invalid grades and exact duplicates are dropped. Each ``cutoff`` is the mean of an actual
    history, whose rank is within 0.05% of the target rank.
    """
    warehouse = open_warehouse(spark, source)
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        distinct_facts(warehouse)
        .filter(is_valid_grade())
        .groupBy("academic_history_id")
        .agg(F.avg("grade").alias("mean_grade"))
        .join(
            drop_null_keys(warehouse.histories, ["program_id"]), "academic_history_id"
        )
        .groupBy("program_id")
        .agg(
            F.count("*").alias("histories"),
            F.percentile_approx("mean_grade", probabilities, QUANTILE_ACCURACY).alias(
                "cutoff"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "program_id", "histories", F.inline(F.arrays_zip("percentile", "cutoff"))
        )
        .select("program_id", "percentile", "histories", "cutoff")
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, hot_share: float = 0.005
) -> DataFrame:
    """Find the values of each id column that occur in at least ``hot_share`` of fact rows, in one pass.

    The reporting threshold is 90% of ``hot_share``, so sketch error cannot cause false negatives.
    """
    report_threshold = 0.9 * hot_share
    max_hot_keys = math.ceil(1 / report_threshold)
    id_cols = [name for name in FACT if name.endswith("_id")]
    num_counters = max_hot_keys * COUNTERS_PER_HOT_VALUE
    sketch_exprs = (
        F.expr(f"approx_top_k_accumulate({name}, {num_counters})").alias(name)
        for name in id_cols
    )
    top_k_exprs = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {num_counters}), {2 * max_hot_keys})"
        ).alias(name)
        for name in id_cols
    )
    return (
        _aggregate_sketches(
            open_warehouse(spark, source).facts, sketch_exprs, top_k_exprs
        )
        .unpivot("rows", id_cols, "column_name", "frequent")
        .select(
            "rows",
            "column_name",
            F.inline("frequent").alias("key_value", "approx_rows"),
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= F.col("rows") * report_threshold)
        )
        .drop("rows")
    )


def approx_shard_boundaries(
    spark: SparkSession, source: Source, chunks: int = 30
) -> DataFrame:
    """Estimate the student id boundaries that split the flat grade documents into nearly equal shards.

    The sketch stores ids as 64-bit integers, so every boundary is an existing id. Its sampling is
    nondeterministic, so the result is materialized to give every consumer the same boundaries.
    """
    documents = (
        get_matched_attempts(open_warehouse(spark, source))
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    probabilities = F.lit([i / chunks for i in range(1, chunks)]).cast("array<double>")
    sketch = F.kll_sketch_agg_bigint("student_id", BOUNDARY_SKETCH_SIZE)
    merged_sketch = F.kll_merge_agg_bigint("ids", BOUNDARY_SKETCH_SIZE)
    boundaries = F.kll_sketch_get_quantile_bigint("ids", probabilities)
    return materialize(
        _aggregate_sketches(
            documents, [sketch.alias("ids")], [merged_sketch.alias("ids")]
        )
        .select(
            F.posexplode(boundaries).alias("boundary_no", "upper_student_id"), "rows"
        )
        .withColumn("boundary_no", F.col("boundary_no") + 1)
        .withColumnRenamed("rows", "total_documents")
    )


def _aggregate_sketches(
    df: DataFrame, sketch_exprs: Iterable[Column], merge_exprs: Iterable[Column]
) -> DataFrame:
    """Return one row with the row count (``rows``) and the merged sketches, or no rows if ``df`` is empty."""
    return (
        df.withColumn("merger", F.spark_partition_id() % NUM_MERGE_TASKS)
        .groupBy("merger")
        .agg(F.count("*").alias("rows"), *sketch_exprs)
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), *merge_exprs)
    )
