"""Load a wide-column store in batches that keep its three tables in sync."""

from __future__ import annotations

from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators.cells import pack_cells
from gradeloom.operators.numbering import number_rows
from gradeloom.plans.wide_grades import course_labels, fact_cells
from gradeloom.runtime import materialize, output_folder
from gradeloom.sources.receivers import Receiver, RecordingReceiver, send_batches
from gradeloom.sources.schemas import WIDE_KEY
from gradeloom.sources.versioned import store_table
from gradeloom.sources.warehouse import Source, open_warehouse
from gradeloom.sources.wide_tables import LAYOUTS


def send_wide_insert_batches(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    receiver: str | Receiver | None = None,
    replication_factor: int = 3,
    truncate: bool = True,
    batch_size: int = 200,
) -> DataFrame:
    """Insert the wide rows into a store in batches that span all three tables, and return the receipts.

    Rows are batched in key order and include only their non-null cells. ``receiver`` is a ``Receiver``
    or the ``module:function`` path of a factory; if omitted, the job does a dry run against a
    ``RecordingReceiver``. A rejected batch fails the job. The receipts, one per batch and table, are
    written to ``sent_batches``; task retries do not duplicate them.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    warehouse = open_warehouse(spark, source)
    cells_df = fact_cells(warehouse, ordered=True)
    packed_df = materialize(
        pack_cells(cells_df, list(WIDE_KEY), "grade").withColumn("load", F.lit(0))
    )
    batches_df = (
        number_rows(packed_df, ["load"], list(WIDE_KEY))
        .groupBy(F.expr(f"(row_no - 1) DIV {batch_size:d} + 1").alias("batch_no"))
        .agg(
            F.collect_list(F.struct(F.struct(*WIDE_KEY).alias("key"), "cells")).alias(
                "rows"
            )
        )
    )

    sink = (
        resolve_name(receiver)()
        if isinstance(receiver, str)
        else receiver or RecordingReceiver()
    )
    column_types = {**WIDE_KEY, **dict.fromkeys(course_labels(warehouse), "float")}
    sink.create_namespace(f"warehouse_{replication_factor}", replication_factor)
    for layout in LAYOUTS:
        sink.create_table(
            layout.name, layout.partition_key, layout.clustering_key, column_types
        )
        if truncate:
            sink.truncate(layout.name)
    receipts_df = send_batches(batches_df, sink, [layout.name for layout in LAYOUTS])
    return store_table(receipts_df, f"{output_folder(spark, output)}/sent_batches")
