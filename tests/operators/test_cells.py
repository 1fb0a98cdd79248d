"""Tests for pivoting, merging and upserting sparse cells."""

import random

import pytest
from pyspark.errors import PySparkException

from gradeloom.operators import cells as operators
from tests.support import assert_same_rows

CELL_SCHEMA = "row int, label string, value float"
CELL_LOAD_SCHEMA = f"{CELL_SCHEMA}, load_no long"


def test_strict_pivot_raises_on_duplicate_even_for_count(spark):
    long_df = spark.createDataFrame([(1, "a", 2.5), (1, "a", None)], CELL_SCHEMA)
    with pytest.raises(PySparkException, match="duplicate cell"):
        operators.pivot_wide(long_df, ["row"], "label", "value", ["a"]).count()


@pytest.mark.parametrize("unused", [0, operators.SMALL_LABEL_COUNT])
def test_pivot_keeps_max_value_and_all_row_keys(spark, unused):
    rows = [
        (1, "a.b", 2.5),
        (1, "a.b", 4.0),
        (1, "`", 1.0),
        (2, "other", 3.0),
        (None, "`", None),
    ]
    labels = ["a.b", "`", *(f"unused_{i}" for i in range(unused))]
    wide_df = operators.pivot_wide(
        spark.createDataFrame(rows, CELL_SCHEMA),
        ["row"],
        "label",
        "value",
        labels,
        "max",
    )
    assert wide_df.columns == ["row", *labels]
    expected = [(1, 4.0, 1.0), (2, None, None), (None, None, None)]
    assert_same_rows(wide_df, [row + (None,) * unused for row in expected])


def test_wide_pivot_round_trips_through_unpivot_and_wide_to_sparse(spark):
    rng = random.Random(1)
    labels = [f"course_{i}" for i in range(300)]
    values = [0.0, -1.5, 2.0**-149, 2.0**127, 3 + 2.0**-22, float("inf")]
    cells_by_row = {
        row: {label: rng.choice(values) for label in rng.sample(labels, row)}
        for row in range(30)
    }
    non_null_cells = [
        (row, *cell) for row, cells in cells_by_row.items() for cell in cells.items()
    ]
    cells = spark.createDataFrame([*non_null_cells, (0, labels[5], None)], CELL_SCHEMA)

    wide_df = operators.pivot_cells(cells, ["row"], "value", labels)
    assert_same_rows(
        operators.unpivot_cells(wide_df, ["row"], "value"),
        [*non_null_cells, (0, "", None)],
    )
    assert dict(operators.wide_to_sparse(wide_df, ["row"]).collect()) == cells_by_row


@pytest.mark.parametrize(("rule", "winner"), [("max", (4.0, 3)), ("last", (2.0, 2))])
def test_merge_resolves_conflicts_by_configured_rule(spark, rule, winner):
    cells = spark.createDataFrame(
        [(1, "a", 4.0, 1), (1, "a", 2.0, 2), (1, "a", None, 3)], f"{CELL_SCHEMA}, g int"
    )
    assert_same_rows(
        operators.merge_by_key(cells, ["row"], "value", ["g"], rule),
        [(1, "a", *winner)],
    )


@pytest.mark.parametrize(("null_clears", "addressed"), [(False, 1.0), (True, None)])
def test_upsert_overwrites_with_null_only_when_enabled(spark, null_clears, addressed):
    existing_df = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0)], CELL_SCHEMA)
    incoming_df = spark.createDataFrame([(1, "a", None, 1)], CELL_LOAD_SCHEMA)
    merged_df = operators.upsert_load(
        existing_df, incoming_df, ["row"], "value", null_clears=null_clears
    )
    assert_same_rows(merged_df.drop("load_no"), [(1, "a", addressed), (1, "b", 2.0)])


def test_batch_upsert_matches_sequential_upserts(spark):
    rng = random.Random(2)
    initial_state, *loads = (
        {
            (rng.randrange(12), rng.choice("abc")): rng.choice([None, 1.0, 2.5])
            for _ in range(12)
        }
        for _ in range(5)
    )

    def compute_totals(cells):
        values = [value for value in cells.values() if value is not None]
        return len({row for row, _ in cells}), len(values), sum(values)

    state, expected_stats = dict(initial_state), []
    for load_no, load in enumerate(loads):
        state |= {
            cell: state.get(cell) if value is None else value
            for cell, value in load.items()
        }
        expected_stats.append(
            (load_no, compute_totals(load)[0], *compute_totals(state))
        )

    existing_df = spark.createDataFrame(
        [(*cell, value) for cell, value in initial_state.items()], CELL_SCHEMA
    )
    incoming_rows = [
        (*cell, value, load_no)
        for load_no, load in enumerate(loads)
        for cell, value in load.items()
    ]
    args = (
        existing_df,
        spark.createDataFrame(incoming_rows, CELL_LOAD_SCHEMA),
        ["row"],
        "value",
    )
    merged_df = operators.upsert_load(*args).drop("load_no")
    assert_same_rows(merged_df, [(*cell, value) for cell, value in state.items()])
    deltas = operators.compute_load_deltas(*args).collect()
    for load_no, *expected in expected_stats:
        applied_deltas = [delta for delta in deltas if delta.load_no <= load_no]
        active_deltas = [
            delta
            for delta in applied_deltas
            if delta.replaced_in is None or delta.replaced_in > load_no
        ]
        assert expected == [
            sum(
                delta.rows_written
                for delta in applied_deltas
                if delta.load_no == load_no
            ),
            sum(delta.rows_added for delta in applied_deltas),
            sum(delta.cell_count for delta in active_deltas),
            sum(delta.value_sum for delta in active_deltas),
        ]


def test_wide_to_sparse_preserves_value_type(spark):
    wide_df = spark.createDataFrame(
        [(1, 16777217, None, "text")], "k int, a long, b long, c string"
    )
    assert operators.wide_to_sparse(wide_df.drop("c"), ["k"]).first().cells == {
        "a": 16777217
    }
    assert operators.wide_to_sparse(wide_df, ["k", "a", "b"]).first().cells == {
        "c": "text"
    }
    with pytest.raises(TypeError, match="bigint, string"):
        operators.wide_to_sparse(wide_df, ["k"])


@pytest.mark.parametrize("empty", [0.0, None])
def test_sparse_avg_ignores_nulls_per_column(spark, empty):
    wide_df = spark.createDataFrame(
        [(1, 2.0, None), (1, None, None), (1, 3.0, None)], "k int, a float, b float"
    )
    averages_df = operators.sparse_avg(wide_df, ["k"], ["a", "b", "absent"], empty)
    assert_same_rows(averages_df, [(1, 2.5, empty, empty)])
