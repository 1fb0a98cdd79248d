"""Merging of overlapping or nearby time intervals (sessionization)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.functions.dates import MICROS_PER_SECOND, period_index


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_seconds`` apart, summing the ``sums`` columns.

    An event is a zero-length interval, and merged intervals can be merged again with new ones.
    Intervals that start within the same period of ``gap_seconds`` always merge, so they are
    pre-aggregated before the shuffle: the window processes one row per period, even for a skewed key.
    """

    def merge_by_group(intervals: DataFrame, group_id: Column) -> DataFrame:
        bounds = [F.min(start).alias(start), F.max(end).alias(end)]
        return (
            intervals.withColumn("together", group_id)
            .groupBy(*keys, "together")
            .agg(*bounds, *(F.sum(name).alias(name) for name in sums))
            .drop("together")
        )

    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros(start) - F.unix_micros(previous_max_end)
    periods = merge_by_group(df, period_index(start, gap_seconds))
    flagged = periods.withColumn("opens", gap_micros > gap_seconds * MICROS_PER_SECOND)
    return merge_by_group(flagged, F.count_if("opens").over(window))
