"""Deduplication to one row per key.

Each map task reduces a key to one candidate row before the shuffle, so a heavily skewed key costs
no more than any other. Spark applies this map-side reduction to aggregates and to windows that are
filtered to their first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` (ascending, nulls last)."""
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
    return (
        df.withColumn("turn", F.row_number().over(window))
        .filter(F.col("turn") == 1)
        .drop("turn")
    )


def group_header(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's first row (ascending, nulls last), even if they are null."""
    return dedup_first(df, keys, order_by).select(*keys, *columns)


def dedup_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` (ascending, nulls first).

    ``extra_aggs`` are aggregates over all of the key's rows; they replace columns of the same name.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(
            last_row.alias("last"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .select(*keys, "last.*", *extra_aggs)
    )
