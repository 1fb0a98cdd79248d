"""Range-partition rows into shards of equal byte size using histogram sort.

Follows Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Spark's range
partitioner samples rows, so its partitions are only approximately balanced, and by row count rather
than bytes. Here each round counts the exact bytes below a set of candidate boundaries (probes), and
the next round refines the probes wherever a boundary is still out of tolerance. Rounds scan only
keys and sizes; the full rows are shuffled once. Uses only built-in functions.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType

from gradeloom.llm.frames import literal_array, literal_table, stage, unique_column_name
from gradeloom.runtime import frees_scratch

# Maximum histogram buckets collected per round, or 18 per unresolved boundary if that is larger.
MAX_PROBES = 1 << 15
MAX_RANGES = 1 << 16


@frees_scratch
def shard_by_bytes(
    rows: DataFrame,
    keys: Sequence[Column | str],
    size: Column,
    shards: int,
    tolerance: float = 0.001,
    range_bytes: int = 128 << 20,
) -> DataFrame:
    """Add a zero-based ``shard`` in ``keys`` order and a contiguous zero-based ``slot`` within each shard.

    Each boundary is within ``tolerance`` times the target shard size of its target offset, or as
    close as the row at that offset allows. To avoid sorting a whole shard in one task, shards are
    split into ranges of about ``range_bytes``, and each range's first slot comes from the histograms.
    The result is partitioned by range and sorted, and is independent of the input partitioning and
    the cluster.

    Keys may be integers, strings or binary, and nulls sort first. Rows with the same leading keys
    are split only when needed to meet the tolerance. Rows that tie on all keys get consecutive slots
    in one shard, so use a unique last key as a tiebreaker. A null or negative size counts as 0. With
    fewer rows than shards, some shards are empty.
    """
    if not 1 <= shards <= MAX_RANGES or tolerance < 0 or range_bytes < 1:
        raise ValueError(
            f"shards must be from 1 to {MAX_RANGES}, tolerance at least 0 and range_bytes positive"
        )
    sort_key = _sortable_text(rows, keys)
    sizes_df = stage(
        rows.select(
            sort_key.alias("key"), F.greatest(size.cast("long"), F.lit(0)).alias("size")
        )
    )
    totals = _Interval(0, 0, *sizes_df.agg(*_interval_totals()).first())
    # Rows cannot be split, so having more ranges than rows would only create empty tasks.
    max_ranges = min(totals.rows, MAX_RANGES)
    ranges_per_shard = max(
        1, min(math.ceil(totals.bytes / shards / range_bytes), max_ranges // shards)
    )
    n_ranges = shards * ranges_per_shard
    boundaries = (
        _find_boundaries(
            sizes_df, totals, n_ranges, tolerance * totals.bytes / n_ranges
        )
        if totals.rows
        else []
    )

    range_column = unique_column_name(rows, "range")
    key_column = unique_column_name(rows, "sort_key")
    row_offsets = literal_array([0, *(b.rows for b in boundaries)], "long")
    shard = (F.col(range_column) / ranges_per_shard).cast("int")
    first_slot = F.get(row_offsets, F.col(range_column)) - F.get(
        row_offsets, shard * ranges_per_shard
    )
    slot = (
        first_slot
        + F.row_number().over(Window.partitionBy(range_column).orderBy(key_column))
        - 1
    )
    df = rows.withColumn(key_column, sort_key).withColumn(
        range_column, _rank(F.col(key_column), [b.key for b in boundaries])
    )
    return (
        df.repartitionById(n_ranges, range_column)
        .withColumns({"shard": shard, "slot": slot})
        .drop(range_column, key_column)
    )


@dataclass(frozen=True, order=True)
class _Boundary:
    """A range boundary, with the exact number of ``rows`` and ``bytes`` that sort before ``key``."""

    rows: int
    bytes: int
    key: str


@dataclass(frozen=True)
class _Interval:
    """The key range [``least``, ``greatest``] between two probes, with row and byte totals below and within it."""

    rows_below: int
    bytes_below: int
    rows: int
    bytes: int
    least: str
    greatest: str

    def end_nearest_to(self, target: float) -> _Boundary:
        lower = _Boundary(self.rows_below, self.bytes_below, self.least)
        # "!" sorts before every key character, so appending it gives a tight exclusive upper bound.
        upper = _Boundary(
            self.rows_below + self.rows,
            self.bytes_below + self.bytes,
            f"{self.greatest}!",
        )
        return min(lower, upper, key=lambda boundary: abs(boundary.bytes - target))


def _find_boundaries(
    sizes_df: DataFrame, full_interval: _Interval, n_ranges: int, slack: float
) -> list[_Boundary]:
    boundaries = []
    pending = [
        (full_interval.bytes * i / n_ranges, full_interval) for i in range(1, n_ranges)
    ]
    while pending:
        unresolved = []
        for target, interval in pending:
            boundary = interval.end_nearest_to(target)
            if (
                abs(boundary.bytes - target) <= slack
                or interval.least == interval.greatest
            ):
                boundaries.append(boundary)
            else:
                unresolved.append((target, interval))
        subintervals = (
            _histogram(sizes_df, {interval for _, interval in unresolved})
            if unresolved
            else {}
        )
        pending = [
            (target, _find_interval(target, subintervals[interval]))
            for target, interval in unresolved
        ]
    return sorted(boundaries)


def _find_interval(target: float, intervals: list[_Interval]) -> _Interval:
    return intervals[
        bisect_right(intervals, target, key=lambda interval: interval.bytes_below) - 1
    ]


def _histogram(
    sizes_df: DataFrame, intervals: set[_Interval]
) -> dict[_Interval, list[_Interval]]:
    """Split each interval at evenly spaced probes in one pass, bucketing by the digits after its common prefix."""
    parents = sorted(intervals, key=lambda interval: interval.least)
    n_digits = max(1, int(math.log(MAX_PROBES / len(parents), 18)))
    probes = [
        (i, p.greatest, len(commonprefix([p.least, p.greatest])) + n_digits)
        for i, p in enumerate(parents, 1)
    ]
    probes_df = F.broadcast(
        literal_table(
            sizes_df.sparkSession, probes, "number int, greatest string, depth int"
        )
    )
    indexed_df = sizes_df.withColumn(
        "number", _rank(F.col("key"), [interval.least for interval in parents])
    )
    in_range_df = indexed_df.join(probes_df, "number").filter("key <= greatest")
    histogram_df = in_range_df.groupBy("number", F.left("key", "depth")).agg(
        *_interval_totals()
    )

    subintervals: dict[_Interval, list[_Interval]] = {
        interval: [] for interval in parents
    }
    for parent_id, _, *totals in sorted(histogram_df.collect()):
        parent = parents[parent_id - 1]
        offsets = (parent.rows_below, parent.bytes_below)
        if subintervals[parent]:
            previous = subintervals[parent][-1]
            offsets = (
                previous.rows_below + previous.rows,
                previous.bytes_below + previous.bytes,
            )
        subintervals[parent].append(_Interval(*offsets, *totals))
    return subintervals


def _interval_totals() -> list[Column]:
    return [
        F.count("*"),
        F.coalesce(F.sum("size"), F.lit(0)),
        F.min("key"),
        F.max("key"),
    ]


def _rank(key: Column, boundaries: Sequence[str]) -> Column:
    """Count the sorted boundaries less than or equal to ``key`` using binary search."""
    if not boundaries:
        return F.lit(0)
    bounds = literal_array(boundaries, "string")
    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )


def _sortable_text(rows: DataFrame, keys: Sequence[Column | str]) -> Column:
    """Encode the keys as an order-preserving hex string, where "-" marks null and "." terminates a string."""
    columns = [F.col(key) if isinstance(key, str) else key for key in keys]
    encoded_keys = []
    for column, field in zip(columns, rows.select(*columns).schema, strict=True):
        if isinstance(field.dataType, IntegralType):
            encoded = F.lpad(F.hex(column.cast("long").bitwiseXOR(-(1 << 63))), 16, "0")
        elif isinstance(field.dataType, (StringType, BinaryType)):
            encoded = F.concat(F.hex(column), F.lit("."))
        else:
            raise TypeError(
                f"cannot shard by {field.name}: keys must be integers, strings or binary"
            )
        encoded_keys.append(F.coalesce(encoded, F.lit("-")))
    return F.concat(*encoded_keys)
