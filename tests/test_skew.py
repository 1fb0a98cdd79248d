"""Tests that a hot key with a third of all rows is distributed across tasks, with auto-broadcast disabled."""

import pytest
from pyspark.sql import functions as F

from gradeloom.operators.cells import pivot_cells
from gradeloom.operators.dedup import dedup_first
from gradeloom.operators.nesting import (
    Level,
    nest_range_partitioned,
    collect_sorted_chunks,
)
from gradeloom.operators.relational import join_group_aggregates, salted_join
from gradeloom.plans.documents import first_records
from gradeloom.plans.wide_grades import fact_cells
from gradeloom.sources.warehouse import Warehouse
from tests.support import get_physical_plan, sql_settings

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Lower Spark's size thresholds so the test data is treated as a large dataset."""
    thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with sql_settings(spark, thresholds):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


@pytest.fixture
def mass_group(spark, typical):
    """Return the typical warehouse, skewed by assigning every third student to one teaching group."""
    base_warehouse = Warehouse.from_folder(spark, typical.folder)
    hot_key = {"course_id": 46, "group_id": 1298}
    skewed_columns = {
        name: F.expr(f"if(student_id % 3 = 0, {value}, {name})")
        for name, value in hot_key.items()
    }
    facts_df = base_warehouse.facts.repartition(8).withColumns(skewed_columns)
    return Warehouse(
        spark,
        lambda name: facts_df if name == "grades_fact" else base_warehouse.table(name),
    )


def get_max_rows_per_task(df):
    """Return the row count of the largest partition, collecting all columns to prevent column pruning."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_join_group_aggregates_distributes_hot_key_across_tasks(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_max_rows_per_task(skewed.join(counts_df, "key")) >= NUM_ROWS / 3
    assert (
        get_max_rows_per_task(join_group_aggregates(skewed, counts_df, ["key"]))
        < NUM_ROWS / 10
    )


def test_pivot_distributes_hot_partition_key_across_tasks(skewed):
    cells_df = skewed.withColumns({"label": F.lit("a"), "grade": F.lit(1.0)})
    pivoted_df = pivot_cells(
        cells_df, ["key", "id"], "grade", ["a"], sort_by=["key", "id"]
    )
    assert get_max_rows_per_task(pivoted_df) < NUM_ROWS / 10


def test_nesting_sorts_hot_key_across_tasks_into_single_array(skewed):
    level = Level(["key"], "items", ["id"], ["id"])
    assert (
        collect_sorted_chunks(skewed, level).agg(F.max(F.size("items"))).first()[0]
        < NUM_ROWS / 10
    )
    [hot_key_row] = (
        nest_range_partitioned(skewed, level)
        .filter(F.size("items") > 1)
        .select("items.id")
        .collect()
    )
    assert hot_key_row.id == list(range(0, NUM_ROWS, 3))


def test_salted_join_distributes_key_skewed_on_both_sides(skewed):
    subset_df = skewed.filter("id < 900")
    pairs_df = salted_join(
        subset_df, subset_df.toDF("key", "other"), ["key"], F.col("other"), block_rows=5
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 300**2 + 600
    assert get_max_rows_per_task(pairs_df) < 300**2 / 6


def test_dedup_first_applies_partial_window_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_physical_plan(
        dedup_first(skewed, ["key"], ["id"])
    )


@pytest.mark.parametrize("plan", [fact_cells, first_records])
def test_migrations_use_skew_join_without_python_udfs(mass_group, plan):
    result_df = plan(mass_group)
    result_df.toArrow()
    executed_plan = get_physical_plan(result_df)
    assert "skew=true" in executed_plan
    assert not any(
        operator in executed_plan for operator in ("Broadcast", "Python", "Cartesian")
    )
