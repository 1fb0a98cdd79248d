"""Three representations of sparse wide data, and conversions between them.

* *cells* (long format): the row key, ``label`` and a value. A null value does not write a cell, but
  records that the row exists.
* *sparse rows*: the row key and ``cells``, a map from label to non-null value.
* *wide rows*: the row key and one column per label.

Merges and shuffles operate on cells, whose size does not depend on the number of labels. Rows are
pivoted to wide format only in the final projection before they are written or returned.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Literal
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gradeloom.functions.text import quoted_name, string_array_literal
from gradeloom.runtime import repartition_by_key_range

NO_LABEL = ""
BASELINE_LOAD_NO = -(2**63)
# Up to this many labels, one aggregate per label is cheaper than collecting the cells into an array.
SMALL_LABEL_COUNT = 24


def merge_by_key(
    cells: DataFrame,
    key: Sequence[str],
    value: str,
    carry: Sequence[str] = (),
    on_conflict: Literal["max", "last"] = "max",
    **extra_aggs: Column,
) -> DataFrame:
    """Merge cells previously distinguished by the ``carry`` columns into one per ``key`` and label.

    ``max`` takes the maximum of the value and of each ``carry`` column independently. ``last`` takes
    them all from the non-null cell with the greatest ``carry``. ``extra_aggs`` are additional aggregates.
    """
    if on_conflict == "max":
        merged_cols = [F.max(name).alias(name) for name in (value, *carry)]
    elif on_conflict == "last":
        write_order = F.struct(F.isnotnull(value), *carry, value)
        merged_cols = [
            F.max_by(name, write_order).alias(name) for name in (value, *carry)
        ]
    else:
        raise ValueError(f"on_conflict must be 'max' or 'last', not {on_conflict!r}")
    extra_cols = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return cells.groupBy(*key, "label").agg(*merged_cols, *extra_cols)


def upsert_load(
    existing: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    value: str,
    carry: Sequence[str] = (),
    null_clears: bool = False,
) -> DataFrame:
    """Upsert incoming loads into the existing cells, if any, leaving unmatched cells unchanged.

    ``incoming`` has one cell per key, label and ``load_no``. A single aggregation applies any number
    of loads in ascending order. A null value leaves the cell unchanged unless ``null_clears`` is set.
    In the result, ``load_no`` is the latest load that included each cell.
    """
    write_order = (
        F.col("load_no")
        if null_clears
        else F.when(F.isnotnull(value), F.col("load_no"))
    )
    return (
        union_loads(existing, incoming)
        .groupBy(*key, "label")
        .agg(
            F.max_by(value, write_order).alias(value),
            *(F.max_by(name, "load_no").alias(name) for name in carry),
            F.max("load_no").alias("load_no"),
        )
    )


def compute_load_deltas(
    existing: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    value: str,
    *group_by: Column | str,
) -> DataFrame:
    """Compute partial aggregates that sum to the table's totals after each load of an ``upsert_load``.

    Returns ``cell_count`` and ``value_sum`` per ``group_by``, ``load_no`` and ``replaced_in`` (the next
    load to overwrite those cells, or null). Nothing is subtracted, so correcting a very large value
    loses no precision. A load's partial aggregates also sum to its ``rows_written`` and ``rows_added``.
    Existing cells are treated as load ``BASELINE_LOAD_NO``. Each key sends at most one cell per label
    and load to its task.
    """
    later_loads = (
        Window.partitionBy(*key, "label")
        .orderBy(F.desc("load_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_load = F.lag("load_no").over(Window.partitionBy(*key).orderBy("load_no"))
    return (
        repartition_by_key_range(union_loads(existing, incoming), *key)
        .withColumn(
            "replaced_in",
            F.min(F.when(F.isnotnull(value), F.col("load_no"))).over(later_loads),
        )
        .withColumn("previous_load", previous_load)
        .groupBy(*group_by, "load_no", "replaced_in")
        .agg(
            F.count_if(~F.col("load_no").eqNullSafe(F.col("previous_load"))).alias(
                "rows_written"
            ),
            F.count_if(F.isnull("previous_load")).alias("rows_added"),
            F.count(value).alias("cell_count"),
            F.coalesce(F.sum(value), F.lit(0.0)).alias("value_sum"),
        )
    )


def pack_cells(
    cells: DataFrame, key: Sequence[str], value: str, **extra_aggs: Column
) -> DataFrame:
    """Convert cells (one per key and label) to sparse rows; ``extra_aggs`` are additional per-row aggregates."""
    entry = F.when(F.isnotnull(value) & F.isnotnull("label"), F.struct("label", value))
    return cells.groupBy(*key).agg(
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("cells"),
    )


def pivot_cells(
    cells: DataFrame,
    key: Sequence[str],
    value: str,
    labels: Sequence[str],
    sort_by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Pivot cells (one per key and label) to wide rows with a column for each of ``labels``.

    Cells with other labels are dropped, but their rows are kept. ``extra_aggs`` are additional per-row
    aggregates. With ``sort_by``, a permutation of ``key``, the output is sorted and evenly range
    partitioned, so a skewed leading key spans many tasks. A single sort both groups and orders the rows.
    """
    encoded = encode_labels(cells, labels, into="position")
    if sort_by:
        encoded = encoded.repartitionByRange(*sort_by)
    return pivot_encoded_cells(encoded, key, value, labels, sort_by, **extra_aggs)


def encode_labels(
    cells: DataFrame, labels: Sequence[str], into: str = "label"
) -> DataFrame:
    """Write each label's 1-based index in ``labels`` (0 if absent) to column ``into`` to reduce shuffle size."""
    # Spark scans a map literal linearly, so hash the labels into many small buckets.
    buckets: list[dict[str, int]] = [{} for _ in range(len(labels) + 1)]
    for position, label in enumerate(labels, 1):
        buckets[crc32(label.encode()) % len(buckets)].setdefault(label, position)
    label_col = F.col("label").cast("string")
    bucket = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>")[
        F.crc32(label_col.cast("binary")) % len(buckets)
    ]
    return cells.withColumn(
        into, F.coalesce(F.try_element_at(bucket, label_col), F.lit(0))
    )


def pivot_encoded_cells(
    cells: DataFrame,
    key: Sequence[str],
    value: str,
    labels: Sequence[str],
    sort_by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Like ``pivot_cells``, for labels encoded in ``position``. Preserves range partitioning on ``sort_by``."""
    ordered_window = Window.partitionBy(*(sort_by or key)).orderBy("position")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry = F.when(
        F.isnotnull(value) & (F.col("position") > 0), F.struct("position", value)
    )
    rows = cells.select(
        *key,
        *(
            aggregate.over(unbounded_window).alias(name)
            for name, aggregate in extra_aggs.items()
        ),
        F.collect_list(entry).over(unbounded_window).alias("entries"),
        F.row_number().over(ordered_window).alias("cell_no"),
    ).filter(F.col("cell_no") == 1)
    if sort_by:
        rows = rows.sortWithinPartitions(*sort_by)

    # array_insert pads with nulls past the end, so the work scales with non-null cells rather than labels.
    empty_array = F.array().cast(ArrayType(cells.schema[value].dataType))
    values = F.aggregate(
        "entries",
        empty_array,
        lambda acc, cell: F.array_insert(acc, cell["position"], cell[value]),
    )
    columns = (f"get(values, {i})" for i in range(len(labels)))
    return (
        rows.withColumn("values", values)
        .selectExpr(*key, *extra_aggs, *columns)
        .toDF(*key, *extra_aggs, *labels)
    )


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    labels: Sequence[str],
    on_duplicate: Literal["error", "max"] = "error",
) -> DataFrame:
    """Pivot long rows to one row per ``index``, with a column for each of ``labels``.

    Duplicate cells fail the job unless ``on_duplicate="max"``, which keeps the maximum value.
    """
    if on_duplicate not in ("error", "max"):
        raise ValueError(f"on_duplicate must be 'error' or 'max', not {on_duplicate!r}")
    if on_duplicate == "max" and 0 < len(labels) <= SMALL_LABEL_COUNT:
        max_per_label = (
            F.max(F.when(F.col(column) == label, F.col(value))).alias(label)
            for label in labels
        )
        return df.groupBy(*index).agg(*max_per_label)
    long_rows = df.select(*index, F.col(column).alias("label"), value)
    cells = merge_by_key(long_rows, index, value, claims=F.count("*"))
    if on_duplicate == "error":
        # Assert in a filter, because Spark prunes an assertion in a projection if its column is unused.
        message = F.concat(
            F.lit("duplicate cell "), F.to_json(F.struct(*index, "label"))
        )
        cells = cells.filter(F.isnull(F.assert_true(F.col("claims") == 1, message)))
    return pivot_cells(cells, index, value, labels)


def wide_to_sparse(wide: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert wide rows to sparse rows. Non-key columns become labels and must share one type, which is preserved."""
    label_types = {name: dtype for name, dtype in wide.dtypes if name not in key}
    if len(set(label_types.values())) > 1:
        raise TypeError(
            f"cells must have one type, not {', '.join(sorted(set(label_types.values())))}"
        )
    values = (
        F.expr(f"array({_star_except(key)})")
        if label_types
        else F.array().cast("array<float>")
    )
    cells = F.map_filter(
        F.map_from_arrays(string_array_literal(list(label_types)), values),
        lambda _, value: F.isnotnull(value),
    )
    return wide.select(*key, cells.alias("cells"))


def unpivot_cells(wide: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Unpivot wide rows to their non-null cells; an all-null row appears once, with ``NO_LABEL``.

    This compiles to one short loop. Spark's ``unpivot`` generates code per column and is far slower.
    """
    labels = string_array_literal([name for name in wide.columns if name not in key])
    label = F.when(F.isnotnull(value), labels[F.col("position")]).otherwise(NO_LABEL)
    return (
        _values_as_array(wide, key)
        .withColumn("is_empty", F.isnull(F.array_max("values")))
        .select(*key, "is_empty", F.posexplode("values").alias("position", value))
        .filter(F.isnotnull(value) | (F.col("is_empty") & (F.col("position") == 0)))
        .select(*key, label.alias("label"), value)
    )


def sparse_avg(
    wide: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    empty: float | None = 0.0,
) -> DataFrame:
    """Compute ``avg_<label>`` per key: the mean of each label's non-null cells, or ``empty`` if there are none."""
    existing_columns = set(wide.columns)

    def average_label(label: str) -> Column:
        cell = (
            F.col(quoted_name(label))
            if label in existing_columns
            else F.lit(None).cast("double")
        )
        return F.coalesce(F.avg(cell), F.lit(empty)).alias(f"avg_{label}")

    return wide.groupBy(*keys).agg(*map(average_label, labels))


def cell_totals(
    wide: DataFrame, key: Sequence[str], *group_by: Column | str
) -> DataFrame:
    """Compute ``row_count``, ``cell_count`` and ``value_sum`` of wide rows, overall or per ``group_by``."""
    is_first_cell = F.col("position") == 0
    return (
        _values_as_array(wide, key)
        .select(*key, F.posexplode("values").alias("position", "value"))
        .filter(F.isnotnull("value") | is_first_cell)
        .groupBy(*group_by)
        .agg(
            F.count_if(is_first_cell).alias("row_count"),
            F.count("value").alias("cell_count"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
        )
    )


def union_loads(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Union the incoming loads with any existing cells, which are tagged as load ``BASELINE_LOAD_NO``."""
    if existing is None:
        return incoming
    baseline = existing.withColumn("load_no", F.lit(BASELINE_LOAD_NO))
    return baseline.unionByName(incoming.select(*baseline.columns))


def _star_except(key: Sequence[str]) -> str:
    return f"* EXCEPT ({', '.join(map(quoted_name, key))})"


def _values_as_array(wide: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the key and ``values``, an array of the other columns in order plus a null so it is never empty."""
    return wide.selectExpr(
        *key, f"array({_star_except(key)}, CAST(NULL AS float)) AS values"
    )
