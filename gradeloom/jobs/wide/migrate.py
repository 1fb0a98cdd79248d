"""Load the three wide tables from the warehouse and publish them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.jobs.wide.preflight import (
    FACT_QUARANTINE,
    fail_on_duplicates,
    quarantine_updates,
)
from gradeloom.plans.wide_grades import (
    build_batch_cells,
    cells_and_rejects,
    course_labels,
    fact_cells,
    get_raw_fact_cells,
)
from gradeloom.runtime import materialize, output_folder, run_concurrently
from gradeloom.sources.quarantine import quarantine
from gradeloom.sources.sinks import (
    CassandraSink,
    Delivery,
    FolderSink,
    publish_together,
)
from gradeloom.sources.versioned import store_table
from gradeloom.sources.warehouse import Source, Warehouse, open_warehouse
from gradeloom.sources.wide_tables import (
    LAYOUTS,
    Layout,
    LoadMode,
    WideTable,
    pin_to_same_load,
    read_stored_cells,
    wide_tables,
    write_fanout,
)


def load_facts(
    warehouse: Warehouse,
    namespace: str,
    tables: list[WideTable],
    mode: LoadMode = "replace",
    strict: bool = False,
    buckets: int | None = None,
) -> None:
    """Join and aggregate the facts once, load the tables, quarantine rejects and report duplicates."""
    (cells, rejects), labels = run_concurrently(
        warehouse.spark,
        [partial(cells_and_rejects, warehouse), partial(course_labels, warehouse)],
    )
    duplicates = cells.filter(F.col("fact_count") > 1)
    if strict:
        fail_on_duplicates(duplicates)
    run_concurrently(
        warehouse.spark,
        [
            partial(write_fanout, tables, cells, labels, mode, buckets),
            partial(quarantine, rejects, f"{namespace}/{FACT_QUARANTINE}"),
            partial(store_table, duplicates, f"{namespace}/reports/duplicate_cells"),
        ],
    )


def loaded_tables(
    warehouse: Warehouse, namespace: str | None, *layouts: Layout
) -> list[WideTable]:
    """Return the namespace's tables for ``layouts``, initialising any unloaded ones from the facts."""
    tables = wide_tables(
        warehouse.spark, output_folder(warehouse.spark, namespace), layouts
    )
    missing = [table for table in tables if not table.is_loaded()]
    if missing:
        # A layout with a coarser key deduplicates cells itself, so passing raw cells saves a shuffle.
        skip_dedup = all(table.layout.carried for table in missing)
        cells = (
            get_raw_fact_cells(warehouse)
            if skip_dedup
            else fact_cells(warehouse, ordered=len(missing) > 1)
        )
        shared_cells = materialize(cells) if len(missing) > 1 else cells
        write_fanout(missing, shared_cells, course_labels(warehouse))
    return tables


def migrate_wide_tables(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    mode: LoadMode = "replace",
    strict: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Migrate the star schema into the three wide tables and return their stored cells.

    ``replace`` overwrites the tables; ``upsert`` merges the facts into them. If several facts map to the
    same cell, the highest grade is kept and the cell is listed in ``reports/duplicate_cells``; with
    ``strict``, the job instead fails before writing anything. Facts that cannot be loaded go to
    ``quarantine/grades_fact``. The student table is split into ``buckets`` directories, so a lookup reads
    one bucket per student. The load is atomic across all three tables; rerun the job if it is interrupted.
    """
    warehouse = open_warehouse(spark, source)
    namespace = output_folder(spark, namespace)
    tables = wide_tables(spark, namespace)
    load_facts(warehouse, namespace, tables, mode, strict, buckets)
    return read_stored_cells(tables)


def upsert_wide_tables(
    spark: SparkSession, source: Source, namespace: str | None = None
) -> DataFrame:
    """Upsert batches of grade updates into the three wide tables and return their cells.

    Tables that were never loaded are initialised from the facts. Batches apply in ascending order:
    non-null cells overwrite stored values and all other cells are preserved. Only the affected terms
    are rewritten, in a single pass for all batches.
    """
    warehouse = open_warehouse(spark, source)
    namespace = output_folder(spark, namespace)
    tables = wide_tables(spark, namespace)
    missing = [table for table in tables if not table.is_loaded()]
    setup_tasks = [
        partial(materialize, build_batch_cells(warehouse.updates, warehouse)),
        partial(course_labels, warehouse),
        partial(quarantine_updates, warehouse.updates, warehouse, namespace),
    ]
    if missing:
        setup_tasks.append(partial(load_facts, warehouse, namespace, missing))
    cells, labels, *_ = run_concurrently(spark, setup_tasks)
    write_fanout(tables, cells, labels, "upsert")
    return read_stored_cells(tables)


def publish_wide_tables(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    catalog: str | None = None,
    keyspace: str = "warehouse",
    replication_factor: int = 3,
) -> DataFrame:
    """Publish the three stored wide tables to a Cassandra keyspace and return a write summary for each.

    ``catalog`` is the cluster's Spark catalog; if omitted, the job does a dry run that writes gzipped
    files to ``published``. All three tables are pinned to the same load before any is written, and row
    counts are checked at the target, where the ``publication`` table tells readers whether the tables are
    consistent. The job fails unless all three are published, and is safe to rerun.
    """
    warehouse = open_warehouse(spark, source)
    namespace = output_folder(spark, namespace)
    if catalog:
        sink = CassandraSink(catalog, keyspace, replication_factor)
    else:
        sink = FolderSink(f"{namespace}/published", omit_nulls=True, compressed=True)
    tables = pin_to_same_load(loaded_tables(warehouse, namespace, *LAYOUTS))
    deliveries = [
        Delivery(layout.name, table.scan(), layout.partition_key, layout.clustering_key)
        for layout, table in zip(LAYOUTS, tables)
    ]
    return publish_together(sink, deliveries)
