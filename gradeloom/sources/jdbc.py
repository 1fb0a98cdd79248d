"""Parallel reads from a SQL database."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.sources.schemas import Fields

FETCH_ROWS = 10_000
SLICE_MODULUS = 1009
PROBES_PER_RANGE = 32


@dataclass(frozen=True)
class SqlDatabase:
    """A JDBC URL and its Spark JDBC options, including credentials.

    Both fields are excluded from ``repr`` to avoid leaking passwords into logs.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def range_predicates(column: str, split_points: Sequence[int]) -> list[str]:
    """Build predicates that range-partition rows at ``split_points``; works best when ``column`` is indexed.

    Nulls and out-of-range values go to the first or last partition, so each row matches exactly one predicate.
    """
    bounds = sorted(set(split_points))
    if not bounds:
        return []
    inner_predicates = [
        f"{column} >= {low:d} AND {column} < {high:d}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"({column} < {bounds[0]:d} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {bounds[-1]:d}",
    ]


def find_range_boundaries(
    spark: SparkSession, database: SqlDatabase, table: str, column: str, count: int
) -> list[int]:
    """Find boundaries that split an integer column into about ``count`` ranges with similar row counts.

    The database counts rows between candidate split points, an index-only scan if the column is indexed.
    Oversized ranges are subdivided, so an outlier ID costs one extra query but causes no skew.
    """
    fields = {"least_id": "bigint", "greatest_id": "bigint", "row_total": "bigint"}
    split_points: list[int] = []
    while True:
        when_clauses = " ".join(
            f"WHEN {column} < {point:d} THEN {i}"
            for i, point in enumerate(split_points)
        )
        bucket = f"CASE {when_clauses} ELSE -1 END" if split_points else "0"
        histogram_query = (
            "SELECT MIN(id) AS least_id, MAX(id) AS greatest_id, COUNT(*) AS row_total FROM"
            f" (SELECT {column} AS id, {bucket} AS part FROM {table} WHERE {column} IS NOT NULL) probed GROUP BY part"
        )
        ranges = sorted(read_sql(spark, database, histogram_query, fields).collect())
        target_rows = sum(row_count for *_, row_count in ranges) / count
        oversized = [
            (low, high)
            for low, high, row_count in ranges
            if row_count > target_rows / 2 and low < high
        ]
        if not oversized:
            break
        new_points = (
            x
            for low, high in oversized
            for x in range(low, high + 1, (high - low) // PROBES_PER_RANGE + 1)
        )
        split_points = sorted({*split_points, *new_points})
    cumulative_rows = list(accumulate(row_count for *_, row_count in ranges))
    return sorted(
        {
            ranges[bisect_right(cumulative_rows, target_rows * i)].least_id
            for i in range(1, count)
            if ranges
        }
    )


def hash_predicates(columns: Sequence[str], num_partitions: int) -> list[str]:
    """Build predicates that hash-partition rows evenly by several integer columns; each row matches exactly one.

    Partitions stay balanced even if one column is skewed, but indexes cannot be used: each connection does a full scan.
    """
    if not 1 <= num_partitions <= SLICE_MODULUS:
        raise ValueError(f"the number of slices must be from 1 to {SLICE_MODULUS}")
    hash_expr = " + ".join(
        f"ABS(MOD(COALESCE({column}, 0), {SLICE_MODULUS}))" for column in columns
    )
    return [
        f"MOD({hash_expr}, {num_partitions}) = {partition_id}"
        for partition_id in range(num_partitions)
    ]


def read_sql(
    spark: SparkSession,
    database: SqlDatabase,
    query: str,
    fields: Fields,
    predicates: Sequence[str] = (),
) -> DataFrame:
    """Read a query using one JDBC connection per predicate and cast the result to the declared schema."""
    df = spark.read.jdbc(
        database.url,
        f"({query.strip().rstrip(';')}) source_rows",
        predicates=list(predicates) or None,
        properties={"fetchsize": str(FETCH_ROWS), **database.options},
    )
    return df.select(
        *(F.col(name).cast(data_type).alias(name) for name, data_type in fields.items())
    )


def count_sql(spark: SparkSession, database: SqlDatabase, query: str) -> int:
    """Return a query's row count, pushing the count down to the database."""
    count_query = (
        f"SELECT COUNT(*) AS row_total FROM ({query.strip().rstrip(';')}) counted_rows"
    )
    return (
        read_sql(spark, database, count_query, {"row_total": "bigint"})
        .first()
        .row_total
    )
