"""Versioned tables with atomic commits.

Spark writes each result to a new folder under ``data/``. The write is then committed by adding a small
version file under ``_versions/`` that lists the table's folders. A failed or interrupted job
therefore leaves the previous version readable, and a job can read the table it is replacing.
Files are never overwritten. If two writes run concurrently, the later commit fails. Read-modify-write
jobs use a ``pinned`` snapshot so that conflicts are detected from the time of the read.
"""

from __future__ import annotations

import copy
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradeloom.files import ManagedFolder, HadoopPath
from gradeloom.operators.relational import union_all
from gradeloom.runtime import collect_distinct_values, freeing_shuffles

log = logging.getLogger(__name__)

MAX_SLICES = 100_000

Notes = dict[str, Any]

# Data folders written by this process, keyed by path. No other folders are ever deleted.
_owned_folders: dict[str, ManagedFolder] = {}


class CommitBarrier:
    """Hides new versions of the tables in a folder until it is opened, then makes them all visible atomically."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.name = name
        self._outcome = HadoopPath(spark, f"{folder}/_gates/{name}")

    def is_open(self) -> bool:
        return self._outcome.exists() and self._outcome.read_text() == "open"

    def open(self) -> None:
        self._outcome.create_text("open")

    def abandon(self) -> None:
        """Abort the commit so the barrier can never open; raise if it is already open."""
        if not self._outcome.exists() or self.is_open():
            self._outcome.create_text("abandoned")


@dataclass(frozen=True)
class Part:
    """A data folder, the slices it covers (``None`` for any), and those superseded by later writes."""

    folder: str
    slices: list[int] | None = None
    replaced: list[int] = field(default_factory=list)

    def holds_any(self, requested_slices: Sequence[int] | None) -> bool:
        if self.slices is None:
            return requested_slices is None or not set(requested_slices) <= set(
                self.replaced
            )
        active_slices = set(self.slices) - set(self.replaced)
        return bool(
            active_slices
            if requested_slices is None
            else active_slices & set(requested_slices)
        )

    def without(self, slices: Sequence[int]) -> Part:
        matching_slices = (
            set(slices) if self.slices is None else set(slices) & set(self.slices)
        )
        return Part(
            self.folder, self.slices, sorted(matching_slices.union(self.replaced))
        )


@dataclass(frozen=True)
class Version:
    """A table version. ``notes`` holds metadata committed with the data; later writes do not inherit it."""

    number: int
    schema: dict[str, Any]
    parts: list[Part]
    notes: Notes
    gate: str | None = None


@dataclass(frozen=True)
class _State:
    """The visible ``version``, the ``last_number`` assigned, and the commit barriers hiding newer versions."""

    version: Version | None
    last_number: int
    closed_gates: Sequence[CommitBarrier] = ()


class VersionedTable:
    """A table that supports full replacement, appends, and replacing only the slices affected by a load.

    ``slice_by`` maps each row to a slice: a logical partition with an integer ID, such as a term or day.
    ``partition_by`` independently controls Spark's directory partitioning within each write. Commit
    metadata (``notes``) known only after the write, such as a row count, may be passed as a callable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        slice_by: Column | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._partition_by = list(partition_by)
        self._slice_by = slice_by
        self._format = file_format
        self._options = dict(options or {})
        self._versions = HadoopPath(spark, f"{self.path}/_versions")
        self._pin: _State | None = None
        self._gate: CommitBarrier | None = None

    def pinned(self, barrier: CommitBarrier | None = None) -> VersionedTable:
        """Return a snapshot of the table. Reads ignore concurrent commits, and writes fail if one has occurred.

        With a ``barrier``, writes stay invisible to other readers until it opens.
        """
        snapshot = copy.copy(self)
        snapshot._pin, snapshot._gate = self._state(), barrier or self._gate
        return snapshot

    @property
    def is_pinned(self) -> bool:
        return self._pin is not None

    def current(self) -> Version | None:
        return self._state().version

    def exists(self) -> bool:
        return self.current() is not None

    def notes(self) -> Notes:
        version = self.current()
        return version.notes if version else {}

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [self._folder(part.folder) for part in self._parts()]

    def unused_folders(self) -> list[str]:
        """Return folders from superseded or failed writes, which a retention policy may delete between runs."""
        all_folders = map(
            self._folder, HadoopPath(self.spark, f"{self.path}/data").names()
        )
        return sorted(set(all_folders) - set(self.folders()))

    def free_superseded(self, previous_version: Version) -> None:
        """Delete the folders of a previous version that this run wrote and that are no longer referenced."""
        for folder in {
            self._folder(part.folder) for part in previous_version.parts
        } - set(self.folders()):
            if folder in _owned_folders:
                _owned_folders.pop(folder).remove()

    def slices_of(self, df: DataFrame) -> list[int]:
        """Return the distinct slice IDs in ``df``."""
        return collect_distinct_values(
            df.select(self._slice_by), MAX_SLICES, f"slices of {self.path}"
        )

    def written_slices(self) -> list[int]:
        """Return the slice IDs recorded in the version metadata, without scanning any data."""
        return sorted(
            {slice_id for part in self._parts() for slice_id in part.slices or ()}
        )

    def read(
        self, slices: Sequence[int] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the current version, optionally filtered to ``slices``. Later writes do not affect the result."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished write")
        read_schema = (
            StructType.fromDDL(schema)
            if schema
            else StructType.fromJson(version.schema)
        )
        parts = [part for part in version.parts if part.holds_any(slices)]
        if parts and (self._partition_by or any(part.replaced for part in parts)):
            df = union_all(
                self._scan([part], read_schema, part.replaced) for part in parts
            )
        else:
            df = self._scan(parts, read_schema)
        return df if slices is None else df.filter(self._slice_by.isin(list(slices)))

    def read_any(self, schema: str | None = None) -> DataFrame:
        """Like ``read``, but fall back to plain files if no versioned write was ever started at the path."""
        if self._versions.exists():
            return self.read(schema=schema)
        return self.spark.read.load(self.path, self._format, schema, **self._options)

    def create(self, schema: StructType, **notes: Any) -> None:
        """Create an empty table if it does not exist."""
        if (base_state := self._state()).version is None:
            self._commit(base_state, schema, [], notes)

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **notes: Any,
    ) -> None:
        """Replace all rows with ``df``. ``check`` validates the written rows and may raise to prevent the commit."""
        base_state = self._state()
        new_parts = [Part(self._write(df))]
        if check:
            check(self._scan(new_parts, df.schema))
        self._commit(base_state, df.schema, new_parts, notes)

    def replace_in_passes(
        self,
        slice_batches: Sequence[list[int]],
        build_batch: Callable[[list[int]], DataFrame],
        **notes: Any,
    ) -> None:
        """Like ``replace``, but write ``build_batch(slices)`` for each batch in turn, then commit all atomically."""
        base_state, new_parts = self._state(), []
        for slices in slice_batches:
            batch_df = build_batch(slices)
            new_parts.append(Part(self._write(batch_df), slices))
        self._commit(base_state, batch_df.schema, new_parts, notes)

    def append(
        self, df: DataFrame, slices: list[int] | None = None, **notes: Any
    ) -> None:
        """Append rows. If their ``slices`` are given, reads of other slices skip the new folder."""
        base_state = self._state()
        existing_parts = base_state.version.parts if base_state.version else []
        self._commit(
            base_state,
            df.schema,
            [*existing_parts, Part(self._write(df), slices)],
            notes,
        )

    def replace_slices(
        self, df: DataFrame, slices: Sequence[int], **notes: Any
    ) -> None:
        """Replace the rows in ``slices`` with ``df``, leaving the files of other slices untouched.

        ``df`` may add columns to the schema; they read as null in the other slices.
        """
        base_state = self._state()
        existing_parts = (
            [part.without(slices) for part in base_state.version.parts]
            if base_state.version
            else []
        )
        new_parts = [Part(self._write(df), list(slices))] if slices else []
        self._commit(
            base_state,
            df.schema,
            [p for p in existing_parts if p.holds_any(None)] + new_parts,
            notes,
        )

    def gather_slices(self, slices: Sequence[int], most_folders: int) -> None:
        """Compact ``slices`` into one folder if appends have spread them over more than ``most_folders``."""
        snapshot = self.pinned()
        if sum(part.holds_any(slices) for part in snapshot._parts()) > most_folders:
            snapshot.replace_slices(snapshot.read(slices), slices, **snapshot.notes())

    def _state(self) -> _State:
        if self._pin:
            return self._pin
        version_files = self._versions.names()
        closed_barriers = []
        last_number = (
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )
        for file_name in reversed(version_files):
            metadata = json.loads((self._versions / file_name).read_text())
            version = Version(
                **{**metadata, "parts": [Part(**part) for part in metadata["parts"]]}
            )
            barrier = version.gate and CommitBarrier(
                self.spark, self.path.rpartition("/")[0], version.gate
            )
            if not barrier or barrier.is_open():
                return _State(version, last_number, closed_barriers)
            closed_barriers.append(barrier)
        return _State(None, last_number, closed_barriers)

    def _parts(self) -> list[Part]:
        version = self.current()
        return version.parts if version else []

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _scan(
        self, parts: list[Part], schema: StructType, excluded_slices: Sequence[int] = ()
    ) -> DataFrame:
        folders = [self._folder(part.folder) for part in parts]
        df = self.spark.read.load(folders, self._format, schema, **self._options)
        if df.columns != schema.names:
            # Restore the column order, since Spark moves partition columns to the end.
            df = df.to(schema.toNullable())
        return (
            df.filter(~self._slice_by.isin(list(excluded_slices)))
            if excluded_slices
            else df
        )

    def _write(self, df: DataFrame) -> str:
        self._versions.make_folder()
        folder = ManagedFolder(self.spark, f"{self.path}/data")
        writer = df.write.format(self._format).options(**self._options)
        with freeing_shuffles(df.sparkSession):
            writer.partitionBy(*self._partition_by).save(str(folder))
        _owned_folders[str(folder)] = folder
        return folder.name

    def _commit(
        self, base_state: _State, schema: StructType, parts: list[Part], notes: Notes
    ) -> None:
        notes = {
            name: value() if callable(value) else value for name, value in notes.items()
        }
        for barrier in base_state.closed_gates:
            barrier.abandon()
        version = Version(
            base_state.last_number + 1,
            schema.jsonValue(),
            parts,
            notes,
            self._gate and self._gate.name,
        )
        (self._versions / f"{version.number:010d}.json").create_text(
            json.dumps(asdict(version))
        )
        if self._pin:
            self._pin = _State(version, version.number)
        log.info("%s is at version %d", self.path, version.number)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
