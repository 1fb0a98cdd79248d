"""Named JSON Lines document sets in an output directory."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.ordering import hash_bucket
from gradeloom.functions.records import record_to_json
from gradeloom.operators.nesting import PAGE_FIELDS
from gradeloom.plans.documents import DOCUMENT_KEY, grade_documents
from gradeloom.runtime import is_large, output_folder
from gradeloom.sources import schemas
from gradeloom.sources.jsonl import open_document_set
from gradeloom.sources.manifest import Manifest
from gradeloom.sources.versioned import VersionedTable
from gradeloom.sources.warehouse import Warehouse

DEFAULT_BUCKETS = 8
# Up to this many buckets, a task writes to all innermost partitions instead of shuffling by that column.
FOLDERS_PER_TASK = 16
# Large sets with up to this many leaf partitions skip the rebalance: a task has enough rows for a file in each.
FOLDERS_PER_LARGE_TASK = 64
# Each pass writes 1/N of the remaining partitions, so its shuffle files fit in the disk space the rest will use.
MISSING_PER_BUILT = 3


@dataclass(frozen=True)
class DocumentSet:
    """A document set's directory name, schema and key fields.

    Files are partitioned by hash bucket, with one directory level per field in ``hashed``. Bucket columns
    are not stored in the JSON records. A lookup on any hashed field prunes partitions, and a merge rewrites
    only the affected top-level partitions. Files are gzipped if ``compressed`` is set.
    """

    name: str
    fields: schemas.Fields
    key: tuple[str, ...]
    hashed: tuple[str, ...] = ()
    compressed: bool = False

    def in_pages(self) -> DocumentSet:
        """Return the paginated variant of this document set."""
        fields = {**self.fields, **PAGE_FIELDS}
        key = (*self.key, "page_no")
        return DocumentSet(
            f"{self.name}_pages", fields, key, compressed=self.compressed
        )

    def table(self, spark: SparkSession, output: str) -> VersionedTable:
        return open_document_set(
            spark,
            f"{output}/{self.name}",
            list(map(_bucket_column_name, self.hashed)),
            self.compressed,
        )

    def is_exported(self, spark: SparkSession, output: str) -> bool:
        return self.table(spark, output).exists()

    def write(
        self, documents: DataFrame, output: str, buckets: int | None = None
    ) -> None:
        """Overwrite the set with ``buckets`` partitions per level, defaulting to its existing bucket count."""
        table = self.table(documents.sparkSession, output)
        buckets = buckets or table.notes().get("buckets", DEFAULT_BUCKETS)
        df, get_count = self._laid_out(documents, buckets)
        table.replace(df, buckets=buckets, documents=get_count)

    def write_in_passes(
        self,
        spark: SparkSession,
        build_documents: Callable[[Column], DataFrame],
        output: str,
        buckets: int | None = None,
    ) -> None:
        """Like ``write``, but write top-level partitions in batches, freeing shuffle files between passes.

        ``build_documents`` returns the documents that match a predicate on the first hashed field.
        """
        table = self.table(spark, output)
        count_getters = []
        buckets = buckets or table.notes().get("buckets", DEFAULT_BUCKETS)
        if buckets < 1:
            raise ValueError("buckets must be at least 1")

        def build_partitions(bucket_ids: list[int]) -> DataFrame:
            df, get_count = self._laid_out(
                build_documents(hash_bucket(self.hashed[0], buckets).isin(bucket_ids)),
                buckets,
            )
            count_getters.append(get_count)
            return df

        passes = _plan_write_passes(buckets)
        table.replace_in_passes(
            passes,
            build_partitions,
            buckets=buckets,
            documents=lambda: sum(get_count() for get_count in count_getters),
        )

    def merge(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        output: str,
    ) -> None:
        """Rewrite the partitions that ``affected_df`` maps to, applying ``transform`` to their documents."""
        table = self.table(affected_df.sparkSession, output).pinned()
        buckets = table.notes()["buckets"]
        leading_field = self.hashed[0]
        partitions = table.slices_of(
            affected_df.select(
                hash_bucket(leading_field, buckets).alias(
                    _bucket_column_name(leading_field)
                )
            )
        )
        if partitions:
            existing_df = table.read(partitions).select(*self.fields)
            unaffected_count = table.notes()["documents"] - existing_df.count()
            df, get_count = self._laid_out(transform(existing_df), buckets)
            table.replace_slices(
                df,
                partitions,
                buckets=buckets,
                documents=lambda: unaffected_count + get_count(),
            )

    def scan(
        self, spark: SparkSession, output: str, **filters: Sequence[int]
    ) -> DataFrame:
        """Read documents with the declared schema, optionally filtered to the field values in ``filters``."""
        table = self.table(spark, output).pinned()
        df = table.read_any(
            schemas.ddl(
                {
                    **self.fields,
                    **{_bucket_column_name(name): "int" for name in self.hashed},
                }
            )
        )
        for name, values in filters.items():
            df = df.filter(F.col(name).isin(list(values)))
            if name in self.hashed and (buckets := table.notes().get("buckets")):
                bucket_ids = [
                    hash_bucket(F.lit(value).cast(self.fields[name]), buckets)
                    for value in values
                ]
                df = df.filter(F.col(_bucket_column_name(name)).isin(bucket_ids))
        return df.select(*self.fields)

    def export(
        self, documents: DataFrame, output: str | None, buckets: int | None = None
    ) -> DataFrame:
        """Overwrite the set, update the manifest and read the documents back, with arrays as JSON strings."""
        spark = documents.sparkSession
        output = output_folder(spark, output)
        self.write(documents, output, buckets)
        Manifest(spark, output).update([self.name])
        return serialize_array_columns(self.scan(spark, output))

    def _laid_out(
        self, documents: DataFrame, buckets: int
    ) -> tuple[DataFrame, Callable[[], int]]:
        """Return the DataFrame to write and a callable that returns its row count after the write."""
        bucket_cols = {
            _bucket_column_name(name): hash_bucket(name, buckets)
            for name in self.hashed
        }
        df = documents.select(*self.fields).withColumns(bucket_cols)
        observation = Observation()
        rebalance_cols = (
            list(bucket_cols)[:-1] if buckets <= FOLDERS_PER_TASK else list(bucket_cols)
        )
        if rebalance_cols and not (
            buckets ** len(bucket_cols) <= FOLDERS_PER_LARGE_TASK
            and is_large(documents)
        ):
            df = df.hint("rebalance", *rebalance_cols)
        return (
            df.observe(observation, F.count("*").alias("count")),
            lambda: observation.get["count"],
        )


def _bucket_column_name(field: str) -> str:
    return f"{field}_bucket"


def _plan_write_passes(buckets: int) -> list[list[int]]:
    """Return the bucket ids for each pass. The last has one bucket, as its shuffle shares disk with the full set."""
    passes, next_bucket = [], 0
    while next_bucket < buckets:
        passes.append(
            list(
                range(
                    next_bucket,
                    next_bucket
                    + math.ceil((buckets - next_bucket) / MISSING_PER_BUILT),
                )
            )
        )
        next_bucket += len(passes[-1])
    return passes


def serialize_array_columns(documents: DataFrame) -> DataFrame:
    array_cols = [
        name for name, dtype in documents.dtypes if schemas.is_array_type(dtype)
    ]
    return documents.withColumns({name: record_to_json(name) for name in array_cols})


STUDENTS = DocumentSet(
    "students",
    schemas.STUDENT_DOCUMENT,
    ("student_id",),
    hashed=("student_id",),
    compressed=True,
)
COURSES = DocumentSet("courses", schemas.COURSE_DOCUMENT, ("course_id",))
PROFESSORS = DocumentSet("professors", schemas.PROFESSOR_DOCUMENT, ("professor_id",))
PROGRAMS = DocumentSet("programs", schemas.PROGRAM, ("program_id",))
GRADES = DocumentSet(
    "alt_grades",
    schemas.GRADE_DOCUMENT,
    DOCUMENT_KEY,
    hashed=("academic_history_id", "group_id"),
    compressed=True,
)
WAREHOUSE_SETS = (STUDENTS, COURSES, PROFESSORS, PROGRAMS, GRADES)


def write_grades(warehouse: Warehouse, output: str, buckets: int | None = None) -> None:
    """Overwrite the flat grade documents, in batches of academic histories if the warehouse is large."""
    if is_large(warehouse.facts):
        GRADES.write_in_passes(
            warehouse.spark,
            lambda predicate: grade_documents(warehouse.of_histories(predicate)),
            output,
            buckets,
        )
    else:
        GRADES.write(grade_documents(warehouse), output, buckets)
