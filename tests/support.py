"""Test helpers for building small warehouses, comparing results and injecting failures."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gradeloom.sources.schemas import TABLES
from gradeloom.sources.versioned import VersionedTable

DATED_FACTS_SQL = "grades_fact JOIN date_dim ON date_id = grade_date_id"
DATED_GROUP_FACTS_SQL = (
    f"{DATED_FACTS_SQL} JOIN course_group USING (course_id, group_id)"
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to one Parquet file using the source table's schema; omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in TABLES[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


class Dataset:
    """A warehouse directory with its tables registered as DuckDB views."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for table_name in TABLES:
            self._database.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )

    @classmethod
    def of(cls, folder: Path, **tables: Iterable[Mapping]) -> Dataset:
        """Create a warehouse from the given rows; unspecified tables are empty."""
        for table_name in TABLES:
            write_table(
                folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
            )
        return cls(folder)

    def sql(self, query: str) -> pa.Table:
        return self._database.sql(query).to_arrow_table()

    def rows(self, query: str) -> list[tuple]:
        return collect_sorted_rows(self.sql(query))


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return in_order(
        zip(*(column.to_pylist() for column in to_arrow_table(result).columns))
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return True, round(value + math.pi, 6)
        return value is not None, (
            value if isinstance(value, (int, str)) else repr(value)
        )

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))


def group_values_by_key(rows: Iterable[tuple]) -> dict[tuple, set]:
    """Collect the distinct values of the last column, grouped by all preceding columns."""
    values_by_key = defaultdict(set)
    for *key, value in rows:
        values_by_key[tuple(key)].add(value)
    return values_by_key


def find_connected_components(groups: Iterable[Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its component; nodes that share a group are connected."""
    components: dict[int, set[int]] = {}
    for group in groups:
        merged = set().union(*(components.get(node, {node}) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
        return left == right

    actual_rows = collect_sorted_rows(actual)
    expected_rows = in_order(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(values_match, left, right))
        ), (left, right)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual_table = to_arrow_table(actual)
    assert get_dtypes(actual_table) == get_dtypes(expected), (
        get_dtypes(actual_table),
        get_dtypes(expected),
    )
    sort_keys = [(name, "ascending") for name in actual_table.column_names]
    if actual_table.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(actual_table, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which includes the final AQE plan after an action on ``df``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_files(df: DataFrame) -> int:
    """Count the files read after partition pruning. The query must have one scan and no shuffles."""
    scan_df = df.select("*")
    scan_df.collect()
    return (
        scan_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each data file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Outage(Exception):
    """Raised to simulate a machine crash."""


@contextmanager
def outage_while_writing(table_name: str) -> Iterator[None]:
    """Fail every write to the given table after its data files are written but before the commit."""
    original_write = VersionedTable._write

    def write_with_outage(table: VersionedTable, df: DataFrame) -> str:
        folder = original_write(table, df)
        if table.path.endswith(f"/{table_name}"):
            raise Outage(table_name)
        return folder

    with patch.object(VersionedTable, "_write", write_with_outage):
        yield
