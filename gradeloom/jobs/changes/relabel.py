"""Move stored grades to another column when their group's course code changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM, term_index
from gradeloom.functions.grades import sum_or_zero
from gradeloom.functions.text import LABEL_PREFIX, course_label
from gradeloom.jobs.wide.migrate import loaded_tables
from gradeloom.plans.wide_grades import collect_labels
from gradeloom.runtime import materialize, output_folder, run_concurrently
from gradeloom.sources.versioned import store_table
from gradeloom.sources.warehouse import GROUP_KEY, Source, open_warehouse
from gradeloom.sources.wide_tables import (
    BY_STUDENT,
    LAYOUTS,
    joint_load,
    pin_to_same_load,
    read_stored_cells,
)


def relabel_recoded_courses(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Move cells to the column for their group's new course code, and return before/after counts per column.

    Facts are read only to initialize tables that were never loaded. Cells are not moved if the new code
    is null, and emptied columns are kept. The student table does not track each cell's source group, so
    its cells for the affected courses are rebuilt from the term table, which may merge or split them.
    Only terms with a moved cell are rewritten, in a single load across all three tables. The relabelled
    groups are written to ``reports/relabelled_groups``.
    """
    warehouse = open_warehouse(spark, source)
    namespace = output_folder(spark, namespace)
    tables = pin_to_same_load(loaded_tables(warehouse, namespace, *LAYOUTS))
    _, term_table, student_table = tables
    group_changes = warehouse.latest_changes("course_group").filter(
        F.isnotnull("sia_code")
    )
    new_labels = materialize(
        group_changes.select(*GROUP_KEY, course_label().alias("new_label"))
    )
    label_changed = F.col("label") != F.col("new_label")

    student_course_key = [*BY_STUDENT.key, "course_id"]
    term_cells = materialize(
        _with_course_id(term_table.cells()).join(new_labels, list(GROUP_KEY), "left")
    )
    affected_keys = materialize(
        term_cells.filter(label_changed).select(*student_course_key).distinct()
    )
    terms = term_table.store.slices_of(affected_keys)
    labels = collect_labels(new_labels.withColumnRenamed("new_label", "label"))
    cells_to_rewrite = term_cells.filter(term_index().isin(terms))
    relabelled = cells_to_rewrite.withColumn(
        "label", F.coalesce("new_label", "label")
    ).drop("new_label")
    # Null out stale grades instead of dropping the cells, so that each row keeps its group.
    flagged_cells = _with_course_id(student_table.cells(terms)).join(
        affected_keys.withColumn("stale", F.lit(True)), student_course_key, "left"
    )
    student_cells = flagged_cells.withColumn(
        "grade", F.when(F.isnull("stale"), F.col("grade"))
    ).drop("stale")
    student_cells = student_cells.unionByName(
        relabelled.join(affected_keys, student_course_key)
    )

    with joint_load(tables) as targets:
        target_cells = zip(targets, (relabelled, relabelled, student_cells))
        run_concurrently(
            spark,
            [
                partial(table.replace_terms, cells, labels, terms)
                for table, cells in target_cells
            ],
        )
    groups = warehouse.groups.select(*GROUP_KEY, course_label().alias("label")).join(
        new_labels, list(GROUP_KEY)
    )
    store_table(
        groups.filter(label_changed).withColumnRenamed("label", "old_label"),
        f"{namespace}/reports/relabelled_groups",
    )

    previous_cells = read_stored_cells(tables).withColumnRenamed("grade", "earlier")
    return (
        read_stored_cells(targets)
        .unionByName(previous_cells, allowMissingColumns=True)
        .filter(F.isnotnull(F.coalesce("grade", "earlier")))
        .groupBy("table_name", *TERM, "label")
        .agg(
            F.count("earlier").alias("cells_before"),
            F.count("grade").alias("cells_after"),
            sum_or_zero("grade").alias("grade_sum_after"),
        )
    )


def _with_course_id(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "course_id",
        F.regexp_extract("label", rf"^{LABEL_PREFIX}(-?\d+)_", 1).try_cast("long"),
    )
