"""Shared DataFrame utilities for the corpus operators: checkpointing and skew-tolerant joins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from gradeloom.runtime import materialize

BROADCAST_BYTES = 32 << 20
NUM_SALTS = 256
ARROW_BATCH_BYTES = 2 << 20
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ADAPTIVE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Spark ignores the shuffled hash join threshold if it is below the advisory partition size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files.

    Downstream steps read the checkpoint, so losing an executor never recomputes the upstream work.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_value)


@contextmanager
def measured_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily let AQE use a shuffled hash join if all of one side's partitions are small, else sort-merge.

    Automatic broadcast joins are disabled because size estimates are far too low for exploded rows.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in ADAPTIVE_JOIN_CONF}
    for key, value in ADAPTIVE_JOIN_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default is 64 MB, and the JVM and each Python worker hold several copies of a batch off-heap.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(ARROW_BATCH_BYTES))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows. Unlike ``createDataFrame``, reading it starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(row_type.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records), ArrayType(row_type)))
    )


def literal_array(values: Iterable[object], kind: str) -> Column:
    """Build an array column of any length as one literal in the query plan. Values must not contain commas."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


@dataclass(frozen=True)
class SideTable:
    """Checkpointed ``rows`` for the smaller side of a join, and their uncompressed ``size`` in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> SideTable:
        """Checkpoint ``df`` and estimate its size in the same pass."""
        observation = Observation()
        row_bytes = sum(
            (
                _estimate_size_bytes(F.col(field.name), field.dataType)
                for field in df.schema
            ),
            F.lit(8),
        )
        staged_df = stage(df.observe(observation, F.sum(row_bytes).alias("size")))
        return cls(staged_df, observation.get["size"] or 0)

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame to join on non-skewed keys: broadcast if small, otherwise left for a shuffle join."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def join_lookup(
    rows: DataFrame,
    key: Column,
    table: SideTable,
    into: str,
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``table`` where its ``key`` column equals ``key``, adding each match as the struct column ``into``.

    Small tables are broadcast; larger ones are joined with ``join_lookup_salted``.
    """
    if not table.is_small:
        return join_lookup_salted(rows, key, table.rows, into, salt_by, how)
    return rows.join(
        table.joinable.select(F.struct("*").alias(into)), key == F.col(into)["key"], how
    )


def join_lookup_salted(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    into: str,
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join like ``join_lookup``, using a shuffle join with keys salted by a hash of ``salt_by``.

    Each lookup row is replicated only for the salts that occur with its key. A hot key with a third of
    all rows is spread over ``NUM_SALTS`` tasks, while rare keys avoid unnecessary replication.
    """
    lookup_df = table.select(F.struct("*").alias(into))
    key_matches = key == F.col(into)["key"]
    salt = F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS))
    salted_key_column = unique_column_name(rows, f"{into}_asked")
    salted_keys = rows.select(
        F.struct(key.alias("key"), salt.alias("salt")).alias(salted_key_column)
    ).distinct()
    replicated_df = salted_keys.join(
        lookup_df, F.col(salted_key_column)["key"] == F.col(into)["key"]
    )
    return rows.join(
        replicated_df, key_matches & (salt == F.col(salted_key_column)["salt"]), how
    ).drop(salted_key_column)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(8),
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return 16 + 8 * F.coalesce(F.array_size(value), F.lit(0)).cast("long")
    if isinstance(kind, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return 16 + F.coalesce(element_bytes, F.lit(0))
    if isinstance(kind, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    return F.lit(8)
