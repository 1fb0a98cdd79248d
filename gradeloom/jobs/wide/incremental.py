"""Apply incremental grade updates to the term table and track the resulting changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM, term_index
from gradeloom.functions.text import string_array_literal
from gradeloom.jobs.wide.migrate import loaded_tables
from gradeloom.operators.cells import cell_totals
from gradeloom.operators.dedup import dedup_last
from gradeloom.operators.numbering import with_lead_columns
from gradeloom.plans.wide_grades import (
    CELL_KEY,
    build_batch_cells,
    course_labels,
    fact_cells,
    get_max_grade_cells,
    collect_labels,
    get_latest_cells,
    get_loadable_facts,
    get_loadable_rows,
)
from gradeloom.runtime import materialize, output_folder, run_concurrently
from gradeloom.sources.warehouse import Source, open_warehouse
from gradeloom.sources.wide_tables import BY_TERM, WideTable


def reload_changed_terms(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Rewrite the term table partitions affected by updates and return a summary of every term.

    Each cell takes its latest update. Unlike a regular upsert, a null grade clears the stored value,
    though the row is kept. Files in all other partitions are left unchanged.
    """
    warehouse = open_warehouse(spark, source)
    [table], latest_updates, labels = run_concurrently(
        spark,
        [
            partial(loaded_tables, warehouse, namespace, BY_TERM),
            partial(
                materialize,
                get_latest_cells(get_loadable_rows(warehouse.updates, warehouse)),
            ),
            partial(course_labels, warehouse),
        ],
    )
    affected_terms = table.store.slices_of(latest_updates)
    cleared_counts = (
        table.cells(affected_terms)
        .join(latest_updates.filter(F.isnull("grade")), list(CELL_KEY), "left_semi")
        .groupBy(*TERM)
        .count()
    )
    table.upsert(latest_updates, labels, affected_terms, null_clears=True)
    return (
        cell_totals(table.scan(), BY_TERM.columns, *TERM)
        .join(cleared_counts, list(TERM), "left")
        .select(
            *TERM,
            term_index().isin(affected_terms).alias("reloaded"),
            "row_count",
            "cell_count",
            F.col("value_sum").alias("grade_sum"),
            F.coalesce("count", F.lit(0)).alias("cells_cleared"),
        )
    )


def widen_wide_table(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Upsert grade updates into the term table, evolving its schema to add columns for new courses.

    A table that was never loaded is initialised from the facts, with columns for their courses only.
    Partitions without updates keep their existing files and read the new columns as null. Returns each
    course column's non-null counts before and after the upsert, and its final null count.
    """
    warehouse = open_warehouse(spark, source)
    table = WideTable(spark, output_folder(spark, namespace), BY_TERM)
    if not table.is_loaded():
        table.truncate_reload(
            fact_cells(warehouse), collect_labels(get_loadable_facts(warehouse))
        )

    updates = materialize(
        get_max_grade_cells(get_loadable_rows(warehouse.updates, warehouse))
    )
    affected_terms = table.store.slices_of(updates)
    previous_labels = table.labels()
    affected_cells = table.cells(affected_terms)
    table.upsert(updates, collect_labels(updates), affected_terms)

    # Cells in unaffected partitions are read once and included in both the before and after counts.
    previous_cells = affected_cells.withColumns(
        {"before": F.lit(True), "after": F.lit(False)}
    )
    current_cells = table.cells().withColumns(
        {"before": ~term_index().isin(affected_terms), "after": F.lit(True)}
    )
    cell_counts = (
        previous_cells.unionByName(current_cells)
        .groupBy("label")
        .agg(
            F.count_if("before").alias("cells_before"),
            F.count_if("after").alias("cells_after"),
        )
    )
    return (
        spark.range(1)
        .select(F.explode(string_array_literal(table.labels())).alias("label"))
        .withColumn(
            "added",
            ~F.array_contains(string_array_literal(previous_labels), F.col("label")),
        )
        .join(cell_counts, "label", "left")
        .fillna(0)
        .withColumn("nulls_after", table.scan().count() - F.col("cells_after"))
    )


def wide_cell_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Build the wide table's change data feed, with one row per cell that a batch inserts or updates.

    Replaying the feed in batch order on the migrated facts reproduces the upserted table. Updates are
    deduplicated to one row per cell and batch before the window sort.
    """
    warehouse = open_warehouse(spark, source)
    batch_cells = build_batch_cells(
        warehouse.updates.filter(F.isnotnull("grade")), warehouse
    )
    baseline_cells = fact_cells(warehouse).join(
        batch_cells, list(CELL_KEY), "left_semi"
    )
    cell_versions = batch_cells.unionByName(baseline_cells, allowMissingColumns=True)
    version_window = Window.partitionBy(*CELL_KEY).orderBy(F.asc_nulls_first("load_no"))
    return (
        cell_versions.withColumn("old_grade", F.lag("grade").over(version_window))
        .filter(F.isnotnull("load_no") & ~F.col("grade").eqNullSafe(F.col("old_grade")))
        .select(
            F.col("load_no").alias("batch_no"),
            *CELL_KEY,
            F.when(F.isnull("old_grade"), "insert")
            .otherwise("update")
            .alias("change_type"),
            "old_grade",
            F.col("grade").alias("new_grade"),
        )
    )


def grade_validity_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build SCD Type 2 validity periods from each cell's grade updates, for as-of queries.

    Periods follow event time (``posted_at``), regardless of arrival order. Timestamp ties are resolved by
    keeping the last update to arrive. ``valid_to`` is exclusive, and null for the current grade.
    """
    warehouse = open_warehouse(spark, source)
    updates = get_loadable_rows(warehouse.updates, warehouse).select(
        *CELL_KEY,
        F.col("posted_at").alias("valid_from"),
        F.col("grade").cast("float"),
        "update_id",
    )
    versions = materialize(
        dedup_last(updates, [*CELL_KEY, "valid_from"], ["update_id"])
    )
    periods = with_lead_columns(
        versions, CELL_KEY, ["valid_from"], {"valid_from": "valid_to"}
    )
    return periods.select(*CELL_KEY, "valid_from", "valid_to", "grade", "update_id")
