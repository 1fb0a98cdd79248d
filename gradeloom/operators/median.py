"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.operators.numbering import LARGE_GROUP_ROWS, has_group_above, number_rows


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Compute ``median_<value>``, the mean of the one or two middle values, for each key with non-null values.

    Spark's ``median`` holds all distinct values of a group in one buffer. This builds a histogram, which
    is small for values on a discrete scale. If any histogram is large, rows are numbered in parallel instead.
    """
    values = df.filter(F.isnotnull(value)).select(*keys, value)
    histogram = values.groupBy(*keys, value).count()
    if has_group_above(histogram, keys, large_group_rows):
        ranked = number_rows(values, keys, [value], large_group_rows).withColumn(
            "count", F.lit(1)
        )
    else:
        window = Window.partitionBy(*keys)
        count_sum = F.sum("count")
        rank_cols = {
            "row_no": count_sum.over(window.orderBy(value)),
            "row_count": count_sum.over(window),
        }
        ranked = histogram.withColumns(rank_cols)
    # Each entry represents "count" rows, and "row_no" is the row number of the last one.
    middle_rows = ranked.filter(
        "2 * row_no >= row_count AND 2 * (row_no - count) <= row_count"
    )
    return middle_rows.groupBy(*keys).agg(F.avg(value).alias(f"median_{value}"))
