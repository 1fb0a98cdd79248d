"""Shared Spark job utilities: temporary storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from typing import Any, ParamSpec, TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from gradeloom.files import TemporaryFolder, HadoopPath

T = TypeVar("T")
P = ParamSpec("P")

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Above this input size, processing the rows costs more than planning the query and opening its files.
LARGE_INPUT_BYTES = 16 << 20
MAX_SAMPLED_FILES = 32
# IDs take 10-20x more space in memory than in Parquet, so this is about a million rows.
INPUT_BYTES_PER_TASK = 8 << 20

# Scratch folders tracked by the innermost active ``frees_scratch`` call.
_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_folders")
# One session entry per active ``freeing_shuffles`` block that overrides the cleanup setting.
_cleanup_sessions: list[SparkSession] = []
_cleanup_lock = Lock()


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A fresh folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = TemporaryFolder(spark, checkpoint_dir or tempfile.gettempdir(), purpose)
    _scratch_folders.get([]).append(folder)
    return folder


def frees_scratch(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to delete the scratch folders it creates, except those its returned DataFrame reads."""

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        created_folders: list[TemporaryFolder] = []
        token = _scratch_folders.set(created_folders)
        try:
            result_df = function(*args, **kwargs)
        finally:
            _scratch_folders.reset(token)
        input_files = " ".join(result_df.inputFiles())
        for folder in created_folders:
            if folder.name in input_files:
                _scratch_folders.get([]).append(folder)
            else:
                folder.remove()
        return result_df

    return wrapper


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each write in the block instead of waiting for garbage collection.

    Blocks may overlap across threads; the session's original setting is restored when the last one exits.
    """
    with _cleanup_lock:
        if (
            overridden := spark in _cleanup_sessions
            or spark.conf.get(SHUFFLE_CLEANUP).lower() != "true"
        ):
            spark.conf.set(SHUFFLE_CLEANUP, "true")
            _cleanup_sessions.append(spark)
    try:
        yield
    finally:
        with _cleanup_lock:
            if overridden:
                _cleanup_sessions.remove(spark)
                if spark not in _cleanup_sessions:
                    spark.conf.set(SHUFFLE_CLEANUP, "false")


def output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the requested output folder, or fall back to a scratch folder for a trial run."""
    return str(chosen).rstrip("/") if chosen else str(scratch_folder(spark, "output"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage once and read it back.

    Unlike caching, this survives executor loss, truncates the lineage of iterative jobs and
    gives the optimizer accurate size statistics for broadcast decisions.
    """
    return _written_to(scratch_folder(df.sparkSession, "stage"), df)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch folder when the block exits."""
    with scratch_folder(df.sparkSession, "stage") as scratch:
        yield _written_to(scratch, df)


class IterationCheckpointer:
    """Checkpoints each iteration, deleting the previous checkpoint once the next is written."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, scratch_folder(
            df.sparkSession, "pass"
        )
        checkpointed_df = _written_to(self._latest, df)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


def repartition_small_scan(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan with too few file splits to use the available cores, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, id_column)
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df`` from a sample; return 0 if it has none."""
    files = sorted(df.inputFiles())
    sizes = [
        HadoopPath(df.sparkSession, unquote(uri)).size()
        for uri in files[:: len(files) // MAX_SAMPLED_FILES + 1]
    ]
    return sum(sizes) * len(files) // max(len(sizes), 1)


def is_large(df: DataFrame) -> bool:
    return estimate_input_bytes(df) > LARGE_INPUT_BYTES


def estimate_task_count(df: DataFrame, rows_per_task: int | None = None) -> int | None:
    """Estimate the task count needed to sort ``df`` in memory; return None if one task per core is enough.

    Spark sizes tasks by compressed bytes, which causes spills for rows of IDs. For work that needs more
    memory than a single sort, also pass ``rows_per_task``, which is independent of the compression ratio.
    """
    num_tasks = estimate_input_bytes(df) // INPUT_BYTES_PER_TASK
    if rows_per_task:
        num_tasks = max(num_tasks, math.ceil(df.count() / rows_per_task))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        math.ceil(num_tasks / parallelism) * parallelism
        if num_tasks > parallelism
        else None
    )


def repartition_by_key_range(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition evenly by ``keys``, so grouping by them and any additional columns needs no shuffle."""
    num_partitions = estimate_task_count(df)
    return (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )


def collect_distinct_values(df: DataFrame, limit: int, description: str) -> list[Any]:
    """Collect the sorted distinct values of a single-column DataFrame; raise if there are more than ``limit``."""
    rows = df.distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return sorted(row[0] for row in rows)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _written_to(scratch: TemporaryFolder, df: DataFrame) -> DataFrame:
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(f"{scratch}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch}/rows")
