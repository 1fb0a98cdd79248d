"""Write rows to a wide-column store in multi-table batches.

A Spark connector writes one table at a time. When tables must stay in sync row by row, tasks call
a ``Receiver`` instead: a thin, caller-supplied wrapper around the store's client, which holds the credentials.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice, repeat
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPTS = pa.schema(
    {
        "batch_no": pa.int64(),
        "table_name": pa.string(),
        "inserts": pa.int64(),
        "cell_count": pa.int64(),
        "grade_sum": pa.float64(),
        "first_key": pa.string(),
        "last_key": pa.string(),
    }
)


class Insert(NamedTuple):
    """A row's key values and non-null cells, both keyed by column name."""

    key: Mapping[str, int]
    cells: Mapping[str, float]


class Receiver(Protocol):
    """Interface to a wide-column store. It is set up on the driver, then pickled and sent to executors."""

    def create_namespace(self, name: str, replication_factor: int) -> None:
        """Create the namespace if it does not exist and use it for subsequent operations."""

    def create_table(
        self,
        name: str,
        partition_key: Sequence[str],
        clustering_key: Sequence[str],
        columns: Mapping[str, str],
    ) -> None:
        """Create the table if it does not exist."""

    def truncate(self, table: str) -> None:
        """Remove all rows from the table."""

    def send(
        self, batch_no: int, inserts: Mapping[str, Sequence[Insert]]
    ) -> Mapping[str, Sequence[Insert]]:
        """Atomically apply the inserts for all tables and return them as received, or apply none and raise.

        A batch is resent if its task is retried, and batches may arrive in any order.
        """


@dataclass
class RecordingReceiver:
    """An in-memory fake receiver that validates each batch against the declared tables and acknowledges it."""

    namespace: tuple[str, int] | None = None
    tables: dict[str, set[str]] = field(default_factory=dict)
    emptied: list[str] = field(default_factory=list)

    def create_namespace(self, name: str, replication_factor: int) -> None:
        self.namespace = (name, replication_factor)

    def create_table(
        self,
        name: str,
        partition_key: Sequence[str],
        clustering_key: Sequence[str],
        columns: Mapping[str, str],
    ) -> None:
        self.tables.setdefault(name, set(columns))

    def truncate(self, table: str) -> None:
        self.emptied.append(table)

    def send(
        self, batch_no: int, inserts: Mapping[str, Sequence[Insert]]
    ) -> Mapping[str, Sequence[Insert]]:
        for table, rows in inserts.items():
            if (
                unknown_columns := set().union(*chain.from_iterable(rows))
                - self.tables[table]
            ):
                raise ValueError(
                    f"batch {batch_no} is refused: {table} has no column {min(unknown_columns)}"
                )
        return inserts


def send_batches(
    batches_df: DataFrame, receiver: Receiver, tables: Sequence[str]
) -> DataFrame:
    """Send the ``rows`` of each ``batch_no`` to all tables and return acknowledgements in the ``RECEIPTS`` schema.

    Every action on the result sends the batches, so materialize it once.
    """

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            receipts = []
            for batch_no, rows in zip(
                record_batch["batch_no"].to_pylist(), record_batch["rows"]
            ):
                inserts = _rows_to_inserts(rows.values)
                acknowledged = receiver.send(batch_no, dict.fromkeys(tables, inserts))
                receipts += [
                    _build_receipt(batch_no, table, acknowledged[table])
                    for table in tables
                ]
            yield pa.RecordBatch.from_pylist(receipts, RECEIPTS)

    return batches_df.mapInArrow(send_partition, from_arrow_schema(RECEIPTS))


def _rows_to_inserts(rows: pa.StructArray) -> list[Insert]:
    """Convert a batch to inserts column by column; Arrow is much slower at converting nested values individually."""

    def to_list(column: pa.Array) -> list:
        return column.to_numpy(zero_copy_only=False).tolist()

    keys, cells = rows.flatten()
    key_values = zip(*map(to_list, keys.flatten()))
    offsets = to_list(cells.offsets)
    batch_slice = slice(offsets[0], offsets[-1])
    entries = zip(to_list(cells.keys[batch_slice]), to_list(cells.items[batch_slice]))
    return [
        Insert(dict(key), dict(islice(entries, end - start)))
        for key, start, end in zip(
            map(zip, repeat(keys.type.names), key_values), offsets, offsets[1:]
        )
    ]


def _build_receipt(
    batch_no: int, table: str, inserts: Sequence[Insert]
) -> dict[str, object]:
    keys = [tuple(insert.key.values()) for insert in inserts]
    grades = [grade for insert in inserts for grade in insert.cells.values()]
    min_key, max_key = (",".join(map(str, key)) for key in (min(keys), max(keys)))
    return dict(
        zip(
            RECEIPTS.names,
            (batch_no, table, len(inserts), len(grades), sum(grades), min_key, max_key),
        )
    )
