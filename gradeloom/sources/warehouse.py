"""Access the grades warehouse tables as DataFrames with declared schemas, regardless of storage backend."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from gradeloom.files import HadoopPath
from gradeloom.operators.dedup import dedup_last
from gradeloom.runtime import materialize
from gradeloom.sources.jdbc import (
    SqlDatabase,
    find_range_boundaries,
    range_predicates,
    read_sql,
)
from gradeloom.sources.schemas import TABLES, ddl
from gradeloom.sources.versioned import VersionedTable

GROUP_KEY = ("course_id", "group_id")
POSTING_ORDER = ("posted_at", "update_id")
# Key columns of each dimension that has a change feed.
CHANGING_KEYS = {
    "student": ("student_id",),
    "academic_history": ("academic_history_id",),
    "course_group": GROUP_KEY,
}


class Warehouse:
    """Loads tables lazily, so a job requires only the tables it reads."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in TABLES}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open a warehouse of plain or versioned Parquet tables stored at ``<folder>/<table>.parquet``.

        A table missing a declared column raises an error. Otherwise Spark would read the column as null,
        and a load would reject every row and overwrite its target with an empty result.
        """

        def read_table(name: str) -> DataFrame:
            table = VersionedTable(spark, f"{folder}/{name}.parquet")
            df = table.read_any(ddl(TABLES[name]))
            if first_file := min(df.inputFiles(), default=None):
                actual_columns = {
                    column.lower()
                    for column in HadoopPath(
                        spark, unquote(first_file)
                    ).parquet_columns()
                }
                actual_columns.update(
                    part.partition("=")[0].lower()
                    for part in first_file.split("/")
                    if "=" in part
                )
                if missing_columns := [
                    column for column in TABLES[name] if column not in actual_columns
                ]:
                    raise ValueError(
                        f"{table.path} lacks the columns {', '.join(missing_columns)}"
                    )
            return df

        return cls(spark, read_table)

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        database: SqlDatabase,
        table_names: Mapping[str, str] | None = None,
        connections: int = 8,
        snapshot: bool = True,
    ) -> Warehouse:
        """Open a warehouse backed by a SQL database; ``table_names`` overrides the source table names.

        Each table is read once, range-partitioned by its first ID column, and materialized to scratch storage,
        so every job step and retried task sees the same rows.
        A static database, such as a restored backup, needs no ``snapshot``: each step then
        queries only the columns and rows it uses.
        """

        def extract_table(name: str) -> DataFrame:
            fields = TABLES[name]
            table = (table_names or {}).get(name, name)
            id_col = next(iter(fields))
            predicates = range_predicates(
                id_col,
                find_range_boundaries(spark, database, table, id_col, connections),
            )
            df = read_sql(spark, database, f"SELECT * FROM {table}", fields, predicates)
            return materialize(df) if snapshot else df

        return cls(spark, extract_table)

    def table(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._tables:
                self._tables[name] = self._open_table(name)
            return self._tables[name]

    def latest_changes(self, dimension: str) -> DataFrame:
        """Return the latest full record for each key inserted or updated by the dimension's change feed."""
        changes_df = self.table(f"{dimension}_changes")
        return dedup_last(
            changes_df, CHANGING_KEYS[dimension], ["posted_at", "change_id"]
        ).select(*TABLES[dimension])

    def with_changes(self) -> Warehouse:
        """Return a warehouse with the change feeds upserted into its dimensions."""

        def apply_changes(name: str) -> DataFrame:
            if name not in CHANGING_KEYS:
                return self.table(name)
            latest_df = self.latest_changes(name)
            return materialize(
                self.table(name)
                .join(latest_df, list(CHANGING_KEYS[name]), "left_anti")
                .unionByName(latest_df)
            )

        return Warehouse(self.spark, apply_changes)

    def of_histories(self, predicate: Column) -> Warehouse:
        """Return a warehouse with histories and facts filtered by a predicate on ``academic_history_id``."""

        def filter_table(name: str) -> DataFrame:
            df = self.table(name)
            return (
                df.filter(predicate)
                if name in ("grades_fact", "academic_history")
                else df
            )

        return Warehouse(self.spark, filter_table)

    @property
    def facts(self) -> DataFrame:
        return self.table("grades_fact")

    @property
    def updates(self) -> DataFrame:
        return self.table("grade_updates")

    @property
    def students(self) -> DataFrame:
        return self.table("student")

    @property
    def histories(self) -> DataFrame:
        return self.table("academic_history")

    @property
    def groups(self) -> DataFrame:
        return self.table("course_group")

    @property
    def dates(self) -> DataFrame:
        return self.table("date_dim")

    @property
    def professors(self) -> DataFrame:
        return self.table("professor")

    @property
    def programs(self) -> DataFrame:
        return self.table("study_program")


Source = Warehouse | str


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Resolve a job's source, either a warehouse or its folder path, to a ``Warehouse``."""
    return (
        source
        if isinstance(source, Warehouse)
        else Warehouse.from_folder(spark, str(source))
    )
