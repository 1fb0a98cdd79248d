"""What all streaming jobs share: the file source, saved progress and exactly-once tables.

Spark's checkpoint records which files each piece of the stream has, and after a stop it delivers
the unfinished piece again under the same number. Every table stores the number of its last piece
in the same commit as the data, so it takes each piece once.

No job sets a watermark: a grade posted weeks ago must still count when it arrives.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gradeloom.files import TemporaryFolder, HadoopPath
from gradeloom.functions.dates import epoch_day
from gradeloom.runtime import materialize, output_folder
from gradeloom.sources.schemas import TABLES, UPDATE, Fields, ddl
from gradeloom.sources.versioned import VersionedTable
from gradeloom.sources.warehouse import Source, open_warehouse

FILES_PER_MICRO_BATCH = 1_000
REPLAY_DELIVERIES = 3
# Compact a batch's days into one journal directory once they span more than this many directories.
JOURNAL_FOLDERS = 32

JOURNAL_ENTRY = {**UPDATE, "piece_no": "bigint"}


class Consumer(ABC):
    """Base job that streams Parquet files with the ``feed`` table's schema into tables under ``output``."""

    feed: str
    arrival_no: str

    def __init__(self, spark: SparkSession, source: Source, output: str | None = None):
        self.spark = spark
        self.warehouse = open_warehouse(spark, source)
        self.output = output_folder(spark, output)
        self.open_tables()

    @abstractmethod
    def open_tables(self) -> None:
        """Open the job's tables, creating any that do not exist."""

    @abstractmethod
    def consume(self, batch_df: DataFrame, piece_no: int) -> None:
        """Apply a micro-batch to the tables that have not committed it yet."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, landing: str, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes the available files and stops, or polls every ``interval`` if given."""
        stream = (
            self.spark.readStream.schema(ddl(TABLES[self.feed]))
            .options(maxFilesPerTrigger=FILES_PER_MICRO_BATCH, recursiveFileLookup=True)
            # By default Spark skips files that are a week older than the newest one it has seen.
            .option("maxFileAge", "36500d")
            .parquet(str(landing))
        )
        return (
            stream.writeStream.foreachBatch(self.consume)
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def run(self, landing: str | None = None) -> DataFrame:
        """Process new files in ``landing``, or replay the warehouse's copy of the feed if it is omitted."""
        for input_path in [landing] if landing else self._replay():
            self.start(input_path).awaitTermination()
        return self.result()

    def table(
        self, name: str, fields: Fields, **table_options: object
    ) -> VersionedTable:
        """Open a table under ``output``, creating an empty one if it does not exist."""
        table = VersionedTable(self.spark, f"{self.output}/{name}", **table_options)
        table.create(StructType.fromDDL(ddl(fields)))
        return table

    def _replay(self) -> Iterator[str]:
        """Write missing feed rows to the landing directory in chunks, yielding its path after each."""
        feed_df = self.warehouse.table(self.feed)
        sequence_col = F.col(self.arrival_no)
        landing = HadoopPath(self.spark, f"{self.output}/landing")
        landing.make_folder()
        if existing_chunks := landing.names():
            # The previous run may have stopped after writing a chunk but before processing it.
            yield str(landing)
            landed_df = (
                self.spark.read.schema(feed_df.schema)
                .option("recursiveFileLookup", True)
                .parquet(str(landing))
            )
            feed_df = materialize(
                feed_df.join(
                    landed_df.select(sequence_col).distinct(),
                    self.arrival_no,
                    "left_anti",
                )
            )
        min_id, max_id = feed_df.agg(F.min(sequence_col), F.max(sequence_col)).first()
        if min_id is None:
            return
        chunk_size = (max_id - min_id) // REPLAY_DELIVERIES + 1
        for chunk_no, start_id in enumerate(
            range(min_id, max_id + 1, chunk_size), len(existing_chunks)
        ):
            with TemporaryFolder(self.spark, self.output, "delivery") as temp_dir:
                feed_df.filter(
                    sequence_col.between(
                        start_id, min(start_id + chunk_size - 1, max_id)
                    )
                ).write.parquet(f"{temp_dir}/rows")
                (temp_dir / "rows").publish_as(landing / f"delivery{chunk_no}")
            yield str(landing)


@dataclass(frozen=True)
class MicroBatch:
    """The deduplicated ``postings`` first seen in a micro-batch.

    ``days`` is a sorted list of the UTC epoch days on which they may have been posted.
    """

    number: int
    postings: DataFrame
    days: list[int]


class PostingConsumer(Consumer):
    """A consumer that deduplicates grade updates within and across micro-batches.

    First occurrences are stored in the ``journal`` table. Without a watermark, Spark's ``dropDuplicates``
    would keep every ID in the state store indefinitely, and it would send all duplicates of an ID to
    one task. Here duplicates are combined before the shuffle. A duplicate has the same timestamp as
    its original, so only the days in the batch are looked up, regardless of the journal's size.
    """

    feed = "grade_updates"
    arrival_no = "update_id"

    def __init__(self, spark: SparkSession, source: Source, output: str | None = None):
        super().__init__(spark, source, output)
        self.journal = self.table(
            "journal", JOURNAL_ENTRY, slice_by=epoch_day("posted_at")
        )

    @abstractmethod
    def store(self, batch: MicroBatch) -> None:
        """Apply a micro-batch's postings to the tables that have not committed them yet."""

    def consume(self, batch_df: DataFrame, piece_no: int) -> None:
        days = self.journal.slices_of(batch_df)
        if not days:
            return
        entries = self._first_deliveries(batch_df, days).withColumn(
            "piece_no", F.lit(piece_no).cast("long")
        )
        append_once(self.journal, entries, piece_no, days)
        postings = (
            self.journal.read(days)
            .filter(F.col("piece_no") == piece_no)
            .drop("piece_no")
        )
        self.store(MicroBatch(piece_no, postings, days))
        self.journal.gather_slices(days, JOURNAL_FOLDERS)

    def _first_deliveries(self, batch_df: DataFrame, days: list[int]) -> DataFrame:
        # Finding duplicates first lets Spark broadcast a small batch instead of shuffling the journal.
        duplicates = self.journal.read(days).join(
            batch_df.select("update_id").distinct(), "update_id"
        )
        return batch_df.distinct().join(duplicates, "update_id", "left_anti")


def is_batch_committed(table: VersionedTable, piece_no: int) -> bool:
    """Return whether the table already committed this batch; only the last batch is ever replayed."""
    last_batch_id = table.notes().get("piece_no", -1)
    if last_batch_id > piece_no:
        raise RuntimeError(
            f"{table.path} is ahead of the stream's saved progress, which must have been lost"
        )
    return last_batch_id == piece_no


def append_once(
    table: VersionedTable,
    rows: DataFrame,
    piece_no: int,
    slices: list[int] | None = None,
) -> None:
    table = table.pinned()
    if not is_batch_committed(table, piece_no):
        table.append(rows, slices, piece_no=piece_no)


def merge_once(
    table: VersionedTable,
    slices: Sequence[int],
    merge: Callable[[DataFrame], DataFrame],
    piece_no: int,
) -> None:
    """Overwrite ``slices`` with ``merge`` applied to their rows, unless the batch is already committed."""
    table = table.pinned()
    if slices and not is_batch_committed(table, piece_no):
        table.replace_slices(merge(table.read(slices)), slices, piece_no=piece_no)
