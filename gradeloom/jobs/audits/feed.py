"""Audit of duplicate and late-arriving records in the grade update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeloom.functions.dates import MICROS_PER_SECOND
from gradeloom.operators.relational import join_group_aggregates
from gradeloom.sources.warehouse import Source, open_warehouse


def update_feed_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure duplicates and lateness per batch, to help consumers choose a watermark delay.

    An update is late if an earlier batch contained an update with a later ``posted_at``.
    """
    updates = open_warehouse(spark, source).updates
    # This unpartitioned window only sorts one row per batch.
    earlier_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_watermarks = (
        updates.groupBy("batch_no")
        .agg(F.max("posted_at").alias("newest"))
        .select("batch_no", F.max("newest").over(earlier_batches).alias("mark"))
    )
    lateness_micros = F.greatest(
        F.unix_micros("mark") - F.unix_micros("posted_at"), F.lit(0)
    )
    delivery_counts = updates.groupBy("batch_no", "update_id", "posted_at").count()
    return (
        join_group_aggregates(delivery_counts, high_watermarks, ["batch_no"])
        .groupBy("batch_no")
        .agg(
            F.sum("count").alias("delivered"),
            F.count("*").alias("updates"),
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
            F.count_if(lateness_micros > 0).alias("late_updates"),
            F.call_function(
                "div", F.max(lateness_micros), F.lit(MICROS_PER_SECOND)
            ).alias("max_late_seconds"),
        )
    )
