"""Wide table storage: the same grades under three primary keys, one per query pattern.

A namespace is a directory with one table per layout. Each table is stored as Parquet with one float
column per course label, partitioned by partition key and sorted by clustering key. A load commits
atomically across its tables and records its name and number in each table's metadata.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StructType

from gradeloom.functions.dates import TERM, term_index
from gradeloom.functions.ordering import hash_bucket
from gradeloom.operators.cells import (
    compute_load_deltas,
    merge_by_key,
    encode_labels,
    union_loads,
    unpivot_cells,
    upsert_load,
    pivot_encoded_cells,
)
from gradeloom.operators.relational import cast_keys, union_all
from gradeloom.runtime import repartition_by_key_range, materialized, run_concurrently
from gradeloom.sources.schemas import WIDE_KEY, ddl
from gradeloom.sources.versioned import CommitBarrier, Notes, Version, VersionedTable

LoadMode = Literal["replace", "upsert"]

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64
# Metadata keys that a write inherits from the previous version unless it overrides them.
PERSISTENT_NOTE_KEYS = ("buckets", "load", "load_no")
# Disable size statistics: Parquet would count every null cell in a histogram that Spark never reads.
SPARSE_PARQUET = {"parquet.size.statistics.enabled": "false"}


@dataclass(frozen=True)
class Layout:
    """A table's primary key, split into partition and clustering keys.

    Set ``hashed`` for a high-cardinality partition key to partition by hash bucket instead of by value.
    """

    name: str
    partition_key: tuple[str, ...]
    clustering_key: tuple[str, ...]
    hashed: bool = False

    @property
    def key(self) -> tuple[str, ...]:
        return self.partition_key + self.clustering_key

    @property
    def carried(self) -> tuple[str, ...]:
        """Wide key columns outside this primary key; rows that differ only in these are merged."""
        return tuple(name for name in WIDE_KEY if name not in self.key)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns preceding the label columns, in storage order."""
        return self.key + self.carried if self.carried else tuple(WIDE_KEY)


BY_PROGRAM = Layout(
    "grades_fact_v1",
    ("program_id",),
    ("student_id", "academic_history_id", *TERM, "group_id"),
)
BY_TERM = Layout(
    "grades_fact_v2",
    TERM,
    ("program_id", "student_id", "academic_history_id", "group_id"),
)
BY_STUDENT = Layout(
    "grades_fact_student",
    ("student_id",),
    ("academic_history_id", "program_id", *TERM),
    hashed=True,
)
LAYOUTS = (BY_PROGRAM, BY_TERM, BY_STUDENT)


class WideTable:
    """The wide table for one layout in a namespace.

    Loads are passed in long format, one row per cell: the wide key, ``label`` and a float ``grade``.
    Multiple loads are applied in ``load_no`` order in a single write.

    Every layout's key includes the term, and incremental loads affect few terms, so an upsert
    rewrites only the affected terms. Terms are passed as ``term_index`` values.
    """

    def __init__(self, spark: SparkSession, namespace: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._bucket = (BUCKET,) if layout.hashed else ()
        partition_cols = self._bucket or layout.partition_key
        path = f"{namespace}/{layout.name}"
        self.store = VersionedTable(
            spark, path, partition_cols, term_index(), options=SPARSE_PARQUET
        )
        self.namespace = str(namespace)
        self._marks: Notes = {}
        self._staged: tuple[Version | None, Sequence[int] | None, DataFrame] | None = (
            None
        )

    def pinned(
        self, barrier: CommitBarrier | None = None, **metadata: Any
    ) -> WideTable:
        """Return a snapshot whose writes record ``metadata``; see ``VersionedTable.pinned``."""
        table = copy.copy(self)
        table.store, table._marks = self.store.pinned(barrier), {
            **self._marks,
            **metadata,
        }
        return table

    def load(self) -> tuple[int, str | None]:
        """Return the current load's number and name; the number is -1 before the first load."""
        metadata = self.store.notes()
        return metadata.get("load_no", -1), metadata.get("load")

    def labels(self) -> list[str]:
        version = self.store.current()
        names = StructType.fromJson(version.schema).names if version else []
        return [name for name in names if name not in WIDE_KEY and name != BUCKET]

    def is_loaded(self) -> bool:
        """Return whether a load has completed; false for a missing or newly created table."""
        return bool(self.store.folders())

    def scan(self, terms: Sequence[int] | None = None) -> DataFrame:
        """Read the stored rows, with all columns in schema order."""
        return self.store.read(terms).drop(BUCKET)

    def cells(self, terms: Sequence[int] | None = None) -> DataFrame:
        """Unpivot the stored rows to non-null cells; a row with none appears once, with an empty label."""
        if self._staged:
            version, staged_terms, cells = self._staged
            if (version, staged_terms) == (self.store.current(), terms):
                return cells
        return unpivot_cells(self.scan(terms), self.layout.columns, "grade")

    @contextmanager
    def staged(self, terms: Sequence[int] | None = None) -> Iterator[WideTable]:
        """Yield the table with the ``cells`` of ``terms`` materialized until the next write or context exit.

        Wide rows are far more expensive to read than their cells, and range partitioning scans its input twice.
        """
        if self._staged and self._staged[:2] == (self.store.current(), terms):
            yield self
            return
        table = copy.copy(self) if self.store.is_pinned else self.pinned()
        with materialized(table.cells(terms)) as cells:
            table._staged = table.store.current(), terms, cells
            try:
                yield table
            finally:
                table._staged = None

    def lookup(self, **filters: Sequence[int]) -> DataFrame:
        """Return rows that match an allowed value in every filtered column, using partition pruning."""
        store = self.store.pinned()
        df = store.read()
        for name, values in filters.items():
            df = df.filter(F.col(name).isin(list(values)))
            if self.layout.hashed and (name,) == self.layout.partition_key:
                num_buckets = store.notes()["buckets"]
                buckets = [
                    hash_bucket(F.lit(value).cast(WIDE_KEY[name]), num_buckets)
                    for value in values
                ]
                df = df.filter(F.col(BUCKET).isin(buckets))
        return df.drop(BUCKET)

    def create(self, labels: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> None:
        """Create the namespace and an empty table if they do not exist."""
        schema = StructType.fromDDL(
            ddl({name: WIDE_KEY[name] for name in self.layout.columns})
        )
        for label in labels:
            schema.add(label, FloatType())
        for name in self._bucket:
            schema.add(name, IntegerType())
        self.store.create(schema, buckets=buckets)

    def truncate_reload(
        self,
        cells: DataFrame,
        labels: Sequence[str],
        buckets: int | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite the data and schema. For hashed layouts, ``buckets`` defaults to the current count.

        ``validate`` is called on the written rows before they are committed.
        """
        metadata = self._notes(
            {**metadata, "buckets": buckets} if buckets else metadata
        )
        validate_written = validate and (
            lambda written_df: validate(written_df.drop(BUCKET))
        )
        self.store.replace(
            self._rows(cells, labels, metadata["buckets"]), validate_written, **metadata
        )

    def upsert(
        self,
        cells: DataFrame,
        labels: Sequence[str],
        terms: Sequence[int] | None = None,
        null_clears: bool = False,
        **metadata: Any,
    ) -> None:
        """Upsert cells into the table, adding rows and columns as needed.

        Pass ``terms``, if known, to avoid an extra scan of ``cells``.
        """
        table = self._for_merging(labels)
        terms = table.store.slices_of(cells) if terms is None else terms
        with table.staged(terms) as table:
            table._write_terms(
                union_loads(table.cells(terms), _ensure_load_no(cells)),
                labels,
                terms,
                null_clears,
                **metadata,
            )

    def add_to_load(
        self, cells: DataFrame, labels: Sequence[str], terms: Sequence[int]
    ) -> None:
        """Merge new and stored cells as a single load, keeping the higher grade on conflict."""
        table = self._for_merging(labels)
        existing_df = table.cells(terms)
        combined_df = existing_df.unionByName(cells.select(*existing_df.columns))
        table._write_terms(
            merge_by_key(combined_df, self.layout.key, "grade", self.layout.carried),
            labels,
            terms,
        )

    def preview(
        self, cells: DataFrame, labels: Sequence[str], terms: Sequence[int]
    ) -> DataFrame:
        """Dry-run an upsert into ``terms`` and return its deltas per ``term``; see ``compute_load_deltas``."""
        labels = sorted({*self.labels(), *labels})
        existing_df = encode_labels(self.cells(terms), labels)
        loads = self._on_own_key(
            encode_labels(_ensure_load_no(cells), labels), self.layout.key
        )
        return compute_load_deltas(
            existing_df, loads, self.layout.key, "grade", term_index().alias("term")
        )

    def replace_terms(
        self, cells: DataFrame, labels: Sequence[str], terms: Sequence[int]
    ) -> None:
        """Overwrite all data in ``terms`` with ``cells``."""
        self._for_merging(labels)._write_terms(cells, labels, terms)

    def compact(self) -> None:
        """Compact the table into one sorted directory, committing only if the cell count and checksum match."""

        def validate_compaction(written_df: DataFrame) -> None:
            checksum = F.sum(F.xxhash64(*cells.columns).cast("decimal(38,0)"))
            compacted_df = unpivot_cells(
                written_df.drop(BUCKET), self.layout.columns, "grade"
            )
            if (
                compacted_df.agg(F.count("*"), checksum).first()
                != cells.agg(F.count("*"), checksum).first()
            ):
                raise RuntimeError(
                    f"the compacted copy of {self.layout.name} differs from the table"
                )

        with self._for_merging([]).staged() as table:
            cells = table.cells()
            metadata = table.store.notes()
            table.store.replace(
                self._rows(cells, table.labels(), metadata["buckets"]),
                validate_compaction,
                **metadata,
            )

    def _for_merging(self, labels: Sequence[str]) -> WideTable:
        self.create(labels)
        return self if self.store.is_pinned else self.pinned()

    def _write_terms(
        self,
        cells: DataFrame,
        labels: Sequence[str],
        terms: Sequence[int],
        null_clears: bool = False,
        **metadata: Any,
    ) -> None:
        metadata = self._notes(metadata)
        wide_df = self._rows(
            cells, {*self.labels(), *labels}, metadata["buckets"], null_clears
        )
        self.store.replace_slices(wide_df, terms, **metadata)

    def _notes(self, overrides: Notes) -> Notes:
        inherited = {
            name: value
            for name, value in self.store.notes().items()
            if name in PERSISTENT_NOTE_KEYS
        }
        return {"buckets": DEFAULT_BUCKETS, **inherited, **self._marks, **overrides}

    def _on_own_key(self, loads: DataFrame, key: Sequence[str]) -> DataFrame:
        non_key_cols = self.layout.carried
        return (
            merge_by_key(loads, [*key, "load_no"], "grade", non_key_cols)
            if non_key_cols
            else loads
        )

    def _rows(
        self,
        cells: DataFrame,
        labels: Iterable[str],
        buckets: int,
        null_clears: bool = False,
    ) -> DataFrame:
        """Build wide rows from one or more loads, using a single shuffle to merge, pivot and sort the cells."""
        layout, labels = self.layout, sorted(labels)
        loads = encode_labels(cast_keys(_ensure_load_no(cells), WIDE_KEY), labels)
        if layout.hashed:
            loads = loads.withColumn(
                BUCKET, hash_bucket(*layout.partition_key, buckets)
            )
        sort_cols = [*self._bucket, *layout.key]
        merged_df = self._on_own_key(
            repartition_by_key_range(loads, *sort_cols), sort_cols
        )
        if "load_no" in cells.columns:
            merged_df = upsert_load(
                None, merged_df, sort_cols, "grade", layout.carried, null_clears
            )
        key = [*self._bucket, *(name for name in layout.columns if name in layout.key)]
        latest_values = {
            name: F.max_by(name, F.struct("load_no", name)) for name in layout.carried
        }
        return pivot_encoded_cells(
            merged_df.withColumnRenamed("label", "position"),
            key,
            "grade",
            labels,
            sort_cols,
            **latest_values,
        )


def _ensure_load_no(cells: DataFrame) -> DataFrame:
    return (
        cells if "load_no" in cells.columns else cells.withColumn("load_no", F.lit(0))
    )


def wide_tables(
    spark: SparkSession, namespace: str, layouts: Sequence[Layout] = LAYOUTS
) -> list[WideTable]:
    return [WideTable(spark, namespace, layout) for layout in layouts]


@contextmanager
def joint_load(
    tables: Sequence[WideTable], name: str | None = None
) -> Iterator[list[WideTable]]:
    """Yield one namespace's tables for an atomic load. Writes become visible only if the block succeeds."""
    barrier = CommitBarrier(tables[0].spark, tables[0].namespace, uuid.uuid4().hex)
    load_no = max(table.load()[0] for table in tables) + 1
    yield [
        table.pinned(barrier, load=name or barrier.name, load_no=load_no)
        for table in tables
    ]
    barrier.open()


def pin_to_same_load(tables: Sequence[WideTable]) -> list[WideTable]:
    """Return consistent snapshots for a multi-table read; raise if the tables are on different loads."""
    # A load may commit between pinning two tables, so retry once on a mismatch.
    for _ in range(2):
        snapshots = [table.pinned() for table in tables]
        if len({table.load() for table in snapshots}) <= 1:
            return snapshots
    load_summary = ", ".join(
        "{} holds load {} ({})".format(table.layout.name, *table.load())
        for table in snapshots
    )
    raise RuntimeError(f"the tables are not in step: {load_summary}")


def write_fanout(
    tables: Sequence[WideTable],
    cells: DataFrame,
    labels: Sequence[str],
    mode: LoadMode = "replace",
    buckets: int | None = None,
    name: str | None = None,
) -> None:
    """Load the same cells into multiple tables atomically and idempotently.

    The load is skipped if ``name`` matches every table's current load. Each table reads ``cells``, so
    materialize them first if they are expensive to compute.
    """
    if mode not in ("replace", "upsert") or (
        buckets is not None and (mode != "replace" or buckets < 1)
    ):
        raise ValueError(
            "mode must be 'replace' or 'upsert', and only 'replace' takes a positive number of buckets"
        )
    if name and all(table.load()[1] == name for table in tables):
        return
    with joint_load(tables, name) as targets:
        if mode == "replace":
            write_tasks = [
                partial(table.truncate_reload, cells, labels, buckets)
                for table in targets
            ]
        else:
            terms = targets[0].store.slices_of(cells)
            write_tasks = [
                partial(table.upsert, cells, labels, terms) for table in targets
            ]
        run_concurrently(cells.sparkSession, write_tasks)


def read_stored_cells(tables: Sequence[WideTable]) -> DataFrame:
    """Union the cells of multiple tables, identifying the source in ``table_name``."""
    return union_all(
        table.cells().select(
            F.lit(table.layout.name).alias("table_name"), *WIDE_KEY, "label", "grade"
        )
        for table in tables
    )


def register_views(spark: SparkSession, namespace: str) -> list[str]:
    """Register the namespace's existing tables as temporary views and return their names."""
    tables = [table for table in wide_tables(spark, namespace) if table.store.exists()]
    for table in tables:
        table.scan().createOrReplaceTempView(table.layout.name)
    return [table.layout.name for table in tables]
