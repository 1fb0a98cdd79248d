"""Row numbering for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.operators.relational import join_group_aggregates
from gradeloom.runtime import repartition_by_key_range, materialize

LARGE_GROUP_ROWS = 20_000


def has_group_above(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether any group of ``keys`` has more than ``max_rows`` rows."""
    return not df.groupBy(*keys).count().filter(F.col("count") > max_rows).isEmpty()


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    large_group_rows: int = LARGE_GROUP_ROWS,
    known_small: bool = False,
) -> DataFrame:
    """Add a 1-based ``row_no`` within each key (ascending, nulls last) and the key's ``row_count``.

    Small groups use a window, which sorts each group in a single task. Groups larger than
    ``large_group_rows`` are range partitioned and numbered in parallel, with the same result.
    Put the highest-cardinality key first, since counting by it alone often rules out large groups.
    Set ``known_small`` to skip that count if large groups have already been ruled out.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    if known_small or not has_group_above(df, keys[:1], large_group_rows):
        return _number_with_window(df, keys, sort_cols)
    group_key = F.struct(*keys)
    group_sizes = df.groupBy(*keys).count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > large_group_rows).select(
            group_key.alias("large")
        )
    )
    is_large = group_key == F.col("large")
    small_numbered = _number_with_window(
        df.join(large_groups, is_large, "left_anti"), keys, sort_cols
    )
    return small_numbered.unionByName(
        _number_range_partitioned(
            df.join(large_groups, is_large, "left_semi"), keys, sort_cols
        )
    )


def paginate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], page_size: int
) -> DataFrame:
    """Add a 1-based ``page_no`` and ``page_count``; only a key's last page may be partial."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    page_cols = {
        "page_no": F.expr(f"CAST((row_no - 1) DIV {page_size:d} + 1 AS int)"),
        "page_count": F.expr(f"CAST((row_count - 1) DIV {page_size:d} + 1 AS int)"),
    }
    return (
        number_rows(df, keys, order_by)
        .withColumns(page_cols)
        .drop("row_no", "row_count")
    )


def with_lead_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aliases: Mapping[str, str],
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add columns from the key's next row, renamed by ``aliases``; they are null in the key's last row.

    Equivalent to ``lead``, but uses a self-join on row number if any group is large.
    """
    if not has_group_above(df, keys, large_group_rows):
        window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
        return df.withColumns(
            {alias: F.lead(name).over(window) for name, alias in aliases.items()}
        )
    numbered = materialize(number_rows(df, keys, order_by, large_group_rows))
    lead_cols = (F.col(name).alias(alias) for name, alias in aliases.items())
    next_rows = numbered.select(
        *keys, (F.col("row_no") - 1).alias("row_no"), *lead_cols
    )
    return join_group_aggregates(numbered, next_rows, [*keys, "row_no"], "left").drop(
        "row_no", "row_count"
    )


def _number_with_window(
    df: DataFrame, keys: Sequence[str], sort_cols: list[Column]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "row_no": F.row_number().over(window.orderBy(*sort_cols)).cast("long"),
            "row_count": F.count("*").over(window),
        }
    )


def _number_range_partitioned(
    df: DataFrame, keys: Sequence[str], sort_cols: list[Column]
) -> DataFrame:
    # The tiebreaker lets rows with equal sort keys span partitions. Both it and the partition ID are
    # non-deterministic, so each is materialized before use.
    with_tiebreaker = materialize(
        df.withColumn("tiebreak", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is consecutive within a partition.
    position_cols = {
        "group": F.struct(*keys),
        "range_no": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    partitioned = materialize(
        repartition_by_key_range(with_tiebreaker, *keys, *sort_cols, "tiebreak")
        .drop("tiebreak")
        .sortWithinPartitions(*keys, *sort_cols)
        .withColumns(position_cols)
    )
    window = Window.partitionBy("group")
    preceding_row_count = F.sum("count").over(window.orderBy("range_no")) - F.col(
        "count"
    )
    offsets = (
        partitioned.groupBy("group", "range_no")
        .agg(F.count("*").alias("count"), F.min("place").alias("first_place"))
        .select(
            "group",
            "range_no",
            (preceding_row_count + 1 - F.col("first_place")).alias("place_offset"),
            F.sum("count").over(window).alias("row_count"),
        )
    )
    return partitioned.join(materialize(offsets), ["group", "range_no"]).select(
        *df.columns,
        (F.col("place") + F.col("place_offset")).alias("row_no"),
        "row_count",
    )
