"""Tests for key casting, deduplication, row numbering, medians, nesting and interval merging."""

import random
import statistics
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gradeloom.operators.dedup import dedup_first, dedup_last
from gradeloom.operators.intervals import merge_intervals
from gradeloom.operators.median import exact_median
from gradeloom.operators.nesting import Level, nest_levels, nest_pages, unnest_children
from gradeloom.operators.numbering import number_rows, paginate, with_lead_columns
from gradeloom.operators.relational import cast_keys, join_group_aggregates
from tests.support import assert_same_rows, collect_sorted_rows

NESTING_LEVELS = [
    Level(["parent", "child"], "leaves", ["leaf"], ["leaf"]),
    Level(["parent"], "children", ["child", "leaves"], ["child"]),
]


def test_cast_keys_truncates_fractions_and_rejects_nulls(spark):
    keys_df = spark.createDataFrame([(2.9,), (-2.9,), (None,)], "id double")
    assert_same_rows(cast_keys(keys_df.dropna(), {"id": "bigint"}), [(2,), (-2,)])
    with pytest.raises(PySparkException, match="key column id is null"):
        cast_keys(keys_df, {"id": "bigint"}).collect()


def test_join_group_aggregates_is_null_safe(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "key int")
    joined_df = join_group_aggregates(df, df.groupBy("key").count(), ["key"])
    assert_same_rows(joined_df, [(1, 1), (None, 2), (None, 2)])


def test_dedup_keeps_whole_rows_and_orders_nulls_last(spark):
    rows = [(1, None, "unknown"), (1, 2, None), (1, 3, "last"), (2, None, "only")]
    df = spark.createDataFrame(rows, "key int, turn_no int, text string")
    assert_same_rows(dedup_first(df, ["key"], ["turn_no"]), [rows[1], rows[3]])
    assert_same_rows(dedup_last(df, ["key"], ["turn_no"]), [rows[2], rows[3]])


def test_number_rows_matches_window_row_number_for_large_groups(spark):
    rng = random.Random(3)
    keys = [None] * 20 + [7] * 40 + list(range(40))
    values = [None, 1, 1, 1, 1, *range(9)]
    rows = [(rng.choice(keys), rng.choice(values)) for _ in range(900)]
    df = spark.createDataFrame(rows, "key int, value int")
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(F.asc_nulls_last("value")))
    expected = collect_sorted_rows(
        df.select(
            "*", row_number.alias("place"), F.count("*").over(window).alias("size")
        )
    )
    assert_same_rows(number_rows(df, ["key"], ["value"], large_group_rows=50), expected)


@pytest.mark.parametrize("large_group_rows", [5, 500])
def test_with_lead_columns_adds_next_value_per_key(spark, large_group_rows):
    df = spark.createDataFrame(
        [(None, step) for step in range(40)] + [(1, 7), (1, 3)], "key int, step int"
    )
    lead_df = with_lead_columns(
        df, ["key"], ["step"], {"step": "next_step"}, large_group_rows
    )
    boundary_rows = [(None, 39, None), (1, 3, 7), (1, 7, None)]
    assert_same_rows(
        lead_df, [(None, step, step + 1) for step in range(39)] + boundary_rows
    )


@pytest.mark.parametrize("large_group_rows", [5, 500])
def test_median_is_exact_regardless_of_cardinality(spark, large_group_rows):
    rng = random.Random(8)
    groups = {
        1: [rng.random() for _ in range(100)],
        2: [1.0, 1.0, 4.0, 9.0],
        None: [2.0, 3.0, 3.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(3, None)]
    df = spark.createDataFrame(rows, "key int, value double")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(exact_median(df, ["key"], "value", large_group_rows), expected)


def test_paginate_fills_all_pages_except_last(spark):
    pages_df = paginate(
        spark.range(7).withColumn("key", F.lit(0)), ["key"], ["id"], page_size=3
    )
    assert_same_rows(pages_df, [(i, 0, i // 3 + 1, 3) for i in range(7)])


def test_nesting_is_independent_of_row_order(spark):
    rows = [(1, 2, 9), (1, 1, 5), (2, 1, 1), (1, 2, 3), (1, 2, 3)]
    df = spark.createDataFrame(rows, "parent int, child int, leaf int").repartition(3)
    nested_df = nest_levels(df, NESTING_LEVELS).selectExpr(
        "parent", "transform(children, c -> c.leaves.leaf)"
    )
    assert_same_rows(nested_df, [(1, [[5], [3, 3, 9]]), (2, [[1]])])


def test_oversized_parent_is_paginated_or_reported_in_error(spark, monkeypatch):
    monkeypatch.setattr("gradeloom.operators.nesting.MAX_DOCUMENT_RECORDS", 10)
    rows = [(1, i // 4, i) for i in range(25)] + [(2, 0, 0)]
    df = spark.createDataFrame(rows[::-1], "parent int, child int, leaf int")
    pages_df = nest_pages(df, NESTING_LEVELS, 10).selectExpr(
        "parent", "page_no", "page_count", "flatten(children.leaves).leaf"
    )
    expected = [
        (1, 1, 3, [*range(10)]),
        (1, 2, 3, [*range(10, 20)]),
        (1, 3, 3, [*range(20, 25)]),
        (2, 1, 1, [0]),
    ]
    assert_same_rows(pages_df, expected)
    with pytest.raises(PySparkException, match='{"parent":1} has 25 records'):
        nest_levels(df, NESTING_LEVELS).collect()


def test_unnesting_keeps_parents_without_children(spark):
    rows = [(1, [(7,), (7,)]), (2, []), (3, None)]
    df = spark.createDataFrame(rows, "parent int, children array<struct<value: int>>")
    flat_df = unnest_children(df, "children", "position")
    assert_same_rows(flat_df, [(1, 1, 7), (1, 2, 7), (2, 0, None), (3, 0, None)])


def test_intervals_merge_when_contained_or_exactly_at_gap_threshold(spark):
    def make_interval(start, end, count=1):
        base_time = datetime(2023, 1, 1, tzinfo=UTC)
        return (
            1,
            base_time + timedelta(seconds=start),
            base_time + timedelta(seconds=end),
            count,
        )

    rows = [
        make_interval(0, 500),
        make_interval(100, 100),
        make_interval(300, 310),
        make_interval(560, 560),
        make_interval(621, 621),
    ]
    df = spark.createDataFrame(
        rows, "key int, start timestamp, end timestamp, events long"
    )
    merged_df = merge_intervals(
        df, ["key"], "start", "end", gap_seconds=60, sums=["events"]
    )
    assert_same_rows(merged_df, [make_interval(0, 560, 4), make_interval(621, 621)])
