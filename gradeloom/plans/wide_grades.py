"""Pivot the star schema to wide format: one row per wide key and one float cell per course label."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.text import course_label
from gradeloom.operators.cells import merge_by_key, pivot_wide
from gradeloom.operators.dedup import dedup_last
from gradeloom.operators.relational import drop_null_keys
from gradeloom.plans.star import join_groups, with_term
from gradeloom.runtime import (
    collect_distinct_values,
    repartition_by_key_range,
    materialize,
    estimate_task_count,
)
from gradeloom.sources.schemas import FACT, WIDE_KEY
from gradeloom.sources.warehouse import GROUP_KEY, POSTING_ORDER, Warehouse

CELL_KEY = (*WIDE_KEY, "label")
OWNER_IDS = ("program_id", "student_id", "academic_history_id")
MAX_LABEL_COLUMNS = 10_000
REPEATS_PER_RUN = 1_000_000
# Sentinel load number that sorts the facts before all update batches.
FACTS_BATCH = -(2**32)


def distinct_courses(warehouse: Warehouse) -> DataFrame:
    """Return the distinct (``course_id``, ``sia_code``) pairs in the teaching groups."""
    return warehouse.groups.select("course_id", "sia_code").distinct()


def collect_labels(df: DataFrame) -> list[str]:
    """Collect the distinct ``label`` values in code point order, for use as pivot columns."""
    return collect_distinct_values(
        df.select("label"),
        MAX_LABEL_COLUMNS,
        "course labels; store sparse rows instead",
    )


def course_labels(warehouse: Warehouse) -> list[str]:
    """Return the wide tables' course columns: one per course label, including courses with no grades."""
    return collect_labels(_labelled_groups(warehouse))


def get_loadable_rows(
    rows: DataFrame, warehouse: Warehouse, min_partitions: int | None = None
) -> DataFrame:
    """Return facts or updates that have a complete wide key, with their term and ``label``."""
    rows_with_term = with_term(drop_null_keys(rows, OWNER_IDS), warehouse)
    return join_groups(rows_with_term, _labelled_groups(warehouse), min_partitions)


def get_loadable_facts(warehouse: Warehouse) -> DataFrame:
    return get_loadable_rows(
        warehouse.facts, warehouse, estimate_task_count(warehouse.facts)
    )


def with_rejection_reason(
    rows: DataFrame, warehouse: Warehouse, min_partitions: int | None = None
) -> DataFrame:
    """Add the term and ``label`` where available, and a rejection ``reason`` for rows that cannot be loaded."""
    groups = warehouse.groups.select(
        *GROUP_KEY, course_label().alias("label"), F.lit(True).alias("is_known")
    )
    reason = (
        F.when(F.isnull("year"), "no_date")
        .when(F.isnull("is_known"), "no_group")
        .when(F.greatest(*map(F.isnull, OWNER_IDS)), "null_key")
        .when(F.isnull("label"), "null_code")
    )
    rows_with_term = with_term(rows, warehouse, "left")
    return join_groups(
        rows_with_term, groups, min_partitions, keep_unmatched=True
    ).withColumn("reason", reason)


def get_unloadable_rows(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the rows that ``get_loadable_rows`` excludes, unchanged, with the first applicable ``reason``."""
    return (
        with_rejection_reason(rows, warehouse)
        .select(*rows.columns, "reason")
        .filter(F.isnotnull("reason"))
    )


def cells_and_rejects(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the fact cells with their ``fact_count``, and the rejected facts, from one materialized join.

    Both go through the same aggregation, in which rejected facts are grouped by all their columns.
    The cells are sorted as in ``fact_cells``, and the rejected facts match ``get_unloadable_rows``.
    """
    non_key_columns = [name for name in FACT if name not in WIDE_KEY]
    rejected_struct = F.when(
        F.isnotnull("reason"), F.struct(*non_key_columns, "reason")
    ).alias("rejected")
    validated = with_rejection_reason(
        warehouse.facts, warehouse, estimate_task_count(warehouse.facts)
    )
    raw_cells = validated.select(
        *CELL_KEY, rejected_struct, F.col("grade").cast("float")
    )
    grouped = repartition_by_key_range(raw_cells, *WIDE_KEY).groupBy(
        *CELL_KEY, "rejected"
    )
    aggregated = grouped.agg(
        F.max("grade").alias("grade"), F.count("*").alias("fact_count")
    )
    staged = materialize(aggregated.sortWithinPartitions(*WIDE_KEY))
    # Restore duplicate rejected facts in chunks, so array size stays bounded for heavily duplicated facts.
    chunk_start = F.explode(F.sequence(F.lit(1), "fact_count", F.lit(REPEATS_PER_RUN)))
    duplicate_index = F.explode(
        F.sequence("run", F.least(F.col("run") + REPEATS_PER_RUN - 1, "fact_count"))
    )
    rejected_rows = (
        staged.filter(F.isnotnull("rejected.reason"))
        .withColumn("run", chunk_start)
        .withColumn("repeat", duplicate_index)
    )
    columns = [
        name if name in WIDE_KEY else f"rejected.{name}" for name in (*FACT, "reason")
    ]
    return staged.filter(F.isnull("rejected.reason")).drop(
        "rejected"
    ), rejected_rows.select(*columns)


def get_max_grade_cells(loadable_rows: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the maximum grade per wide key and label, and per ``load_no`` if that column is present."""
    load_keys = ["load_no"] if "load_no" in loadable_rows.columns else []
    cells = merge_by_key(
        loadable_rows, [*WIDE_KEY, *load_keys], "grade", **aggregations
    )
    return cells.withColumn("grade", F.col("grade").cast("float"))


def get_latest_cells(loadable_updates: DataFrame) -> DataFrame:
    """Return the latest update per wide key and label, with its posting timestamp and update ID."""
    grade = F.col("grade").cast("float").alias("grade")
    return dedup_last(
        loadable_updates.select(*CELL_KEY, grade, *POSTING_ORDER),
        CELL_KEY,
        POSTING_ORDER,
    )


def get_raw_fact_cells(warehouse: Warehouse) -> DataFrame:
    """Return loadable facts with float grades. Unlike ``fact_cells``, this does not deduplicate by cell key."""
    return get_loadable_facts(warehouse).withColumn(
        "grade", F.col("grade").cast("float")
    )


def fact_cells(warehouse: Warehouse, ordered: bool = False) -> DataFrame:
    """Aggregate the facts into cells, keeping the maximum grade.

    If ``ordered``, cells are sorted by wide key, making them smaller to store and shuffle and faster to sort.
    """
    if not ordered:
        return get_max_grade_cells(get_loadable_facts(warehouse))
    return get_max_grade_cells(
        repartition_by_key_range(get_raw_fact_cells(warehouse), *WIDE_KEY)
    ).sortWithinPartitions(*WIDE_KEY)


def build_batch_cells(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build the cells for each update batch, with the batch number as ``load_no``."""
    return get_max_grade_cells(
        get_loadable_rows(updates, warehouse).withColumnRenamed("batch_no", "load_no")
    )


def build_all_loads(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Union the fact cells, as load ``FACTS_BATCH``, with the cells from each batch of ``updates``."""
    facts = fact_cells(warehouse, ordered=True).withColumn(
        "load_no", F.lit(FACTS_BATCH)
    )
    return facts.unionByName(build_batch_cells(updates, warehouse))


def wide_grades(
    warehouse: Warehouse,
    labels: Sequence[str] | None = None,
    on_duplicate: Literal["error", "max"] = "error",
) -> DataFrame:
    """Pivot the facts into wide rows with one column per label. ``labels`` defaults to all courses."""
    labels = course_labels(warehouse) if labels is None else labels
    return pivot_wide(
        get_raw_fact_cells(warehouse),
        list(WIDE_KEY),
        "label",
        "grade",
        labels,
        on_duplicate,
    )


def _labelled_groups(warehouse: Warehouse) -> DataFrame:
    return warehouse.groups.filter(F.isnotnull("sia_code")).select(
        *GROUP_KEY, course_label().alias("label")
    )
