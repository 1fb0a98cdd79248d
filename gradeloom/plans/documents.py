"""Build documents from the star schema.

A *grade record* is a fact or update with its group's course name, number and credits. Documents
hold one record per student, academic history and course. Records are deduplicated while they are
still narrow; student and history attributes are joined afterwards.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.dates import date_to_string
from gradeloom.operators.dedup import dedup_first, dedup_last, group_header
from gradeloom.operators.nesting import (
    PAGE_FIELDS,
    Level,
    nest_range_partitioned,
    nest_levels,
    nest_pages,
)
from gradeloom.operators.numbering import LARGE_GROUP_ROWS, has_group_above
from gradeloom.operators.relational import (
    drop_null_keys,
    join_composite,
    join_dimension,
    join_on_partition_prefix,
    project_rename,
)
from gradeloom.plans.star import join_groups, with_group
from gradeloom.runtime import estimate_task_count
from gradeloom.sources import schemas
from gradeloom.sources.warehouse import GROUP_KEY, POSTING_ORDER, Warehouse

OWNER_KEY = ("student_id", "academic_history_id")
DOCUMENT_KEY = (*OWNER_KEY, "course_id")
RECORD_COLUMNS = (*OWNER_KEY, *schemas.GRADE_RECORD)
ATTEMPT_ORDER = ("grade_date_id", "group_id", "professor_id", "grade", "approved")
ATTEMPTS_PER_TASK = 500_000
# A nesting task buffers its records twice: sorted for deduplication, then with their history to collect into arrays.
NESTED_ROWS_PER_TASK = 400_000

# Students with a null in any of these fields are excluded from nested documents.
REQUIRED_STUDENT_FIELDS = ("name", "nationality", "gender", "country", "city")
# Maps academic history columns to their names in flat documents.
FLAT_HISTORY_NAMES = {
    name: f"history_{name}" for name in ("start_date", "end_date", "status")
}

GRADES_LEVEL = Level(
    keys=OWNER_KEY,
    name="grades",
    fields=list(schemas.GRADE_RECORD),
    order_by=["course_id"],
    header=["program_id", "start_date", "end_date", "status"],
)
HISTORIES_LEVEL = Level(
    keys=["student_id"],
    name="academic_histories",
    fields=list(schemas.HISTORY_RECORD),
    order_by=["academic_history_id"],
)
GROUPS_LEVEL = Level(
    keys=["course_id"],
    name="groups",
    fields=list(schemas.GROUP_RECORD),
    order_by=["group_id"],
)


class Owners:
    """The distinct (student, academic history) pairs in the fact table.

    Each pair has dozens of records, so both dimensions are joined to the pairs, and a single shuffle by
    student covers deduplication, enrichment and nesting. If any student has too many facts for one task,
    each step shuffles separately instead, which lets Spark pre-aggregate or split the skewed key.
    ``tasks`` scales with the fact count so that each task sorts its records in memory.
    """

    def __init__(self, warehouse: Warehouse):
        owner_keys = drop_null_keys(warehouse.facts, OWNER_KEY).select(*OWNER_KEY)
        self.are_small = not has_group_above(
            owner_keys, ["student_id"], LARGE_GROUP_ROWS
        )
        self.tasks = estimate_task_count(warehouse.facts)
        self._facts = warehouse.facts
        self._pairs = owner_keys.distinct()

    def for_nesting(self) -> Owners:
        """Return a copy with ``tasks`` sized so that nesting also fits in memory."""
        owners = copy.copy(self)
        owners.tasks = estimate_task_count(self._facts, NESTED_ROWS_PER_TASK)
        return owners

    def deal(self, rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Repartition by student unless the facts are skewed. ``num_partitions`` defaults to ``self.tasks``."""
        if not self.are_small:
            return rows
        num_partitions = num_partitions or self.tasks
        return (
            rows.repartition(num_partitions, "student_id")
            if num_partitions
            else rows.repartition("student_id")
        )

    def attach(
        self, rows: DataFrame, enrich: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``enrich``, a join on student and history, to rows derived from the fact table."""
        return (
            join_on_partition_prefix(rows, enrich(self._pairs), OWNER_KEY)
            if self.are_small
            else enrich(rows)
        )


def format_date_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: date_to_string(name) for name, dtype in df.dtypes if dtype == "date"}
    )


def grade_records(
    rows: DataFrame, warehouse: Warehouse, min_partitions: int | None = None
) -> DataFrame:
    """Convert facts or updates with a known group to grade records.

    ``program_id`` is dropped because documents take it from the academic history.
    """
    column_mapping = {name: name for name in (*GROUP_KEY, "group_number", "credits")}
    groups = project_rename(warehouse.groups, {**column_mapping, "name": "course_name"})
    return join_groups(
        drop_null_keys(rows, OWNER_KEY).drop("program_id"), groups, min_partitions
    )


def first_records(warehouse: Warehouse, owners: Owners | None = None) -> DataFrame:
    """Return the earliest attempt per student, history and course, partitioned using ``owners`` if given."""
    records = grade_records(
        warehouse.facts, warehouse, estimate_task_count(warehouse.facts)
    )
    partitioned = owners.deal(records) if owners else records
    return dedup_first(partitioned, DOCUMENT_KEY, ATTEMPT_ORDER).select(*RECORD_COLUMNS)


def get_latest_records(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the latest update per student, history and course, excluding unknown students and histories."""
    records = grade_records(updates, warehouse).select(*RECORD_COLUMNS, *POSTING_ORDER)
    latest = dedup_last(records, DOCUMENT_KEY, POSTING_ORDER)
    return of_known_owners(latest, warehouse).select(*RECORD_COLUMNS)


def of_known_owners(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep the rows whose student and history exist."""
    student_matches = join_dimension(
        rows, warehouse.students, "student_id", how="left_semi"
    )
    return join_dimension(
        student_matches, warehouse.histories, "academic_history_id", how="left_semi"
    )


def get_matched_attempts(warehouse: Warehouse) -> DataFrame:
    """Return facts with a known student, history and group, partitioned for grouping by document key.

    Most documents have one attempt, so map-side aggregation would just buffer a task's entire input in
    memory. The partition count scales with the fact count to keep partition size bounded.
    """
    owners, facts = Owners(warehouse), warehouse.facts
    num_partitions = max(
        facts.count() // ATTEMPTS_PER_TASK + 1,
        warehouse.spark.sparkContext.defaultParallelism,
    )
    attempts = owners.deal(
        with_group(drop_null_keys(facts, OWNER_KEY), warehouse), num_partitions
    )
    return owners.attach(attempts, partial(of_known_owners, warehouse=warehouse))


def get_unmatched_rows(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return facts or updates that fail a dimension lookup, with the first applicable ``reason``."""
    return with_rejection_reason(rows, warehouse).filter(F.isnotnull("reason"))


def with_rejection_reason(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a ``reason`` column to facts or updates, naming the first failed dimension lookup, if any."""
    dimensions = {
        "no_student": warehouse.students.select("student_id"),
        "no_history": warehouse.histories.select("academic_history_id"),
        "no_group": warehouse.groups.select(*GROUP_KEY),
    }
    joined = rows
    for reason_code, dimension_keys in dimensions.items():
        joined = join_composite(
            joined,
            dimension_keys.withColumn(reason_code, F.lit(False)),
            dimension_keys.columns,
            "left",
        )
    reason = F.coalesce(
        *(F.when(F.isnull(reason_code), reason_code) for reason_code in dimensions)
    )
    return joined.select(*rows.columns, reason.alias("reason"))


def with_owner_fields(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join student and history attributes in flat document format, dropping unmatched rows."""
    histories = format_date_columns(warehouse.histories).withColumnsRenamed(
        FLAT_HISTORY_NAMES
    )
    with_history = join_dimension(rows, histories, "academic_history_id")
    return join_dimension(
        with_history, format_date_columns(warehouse.students), "student_id"
    )


def build_flat_documents(
    records: DataFrame,
    warehouse: Warehouse,
    *extra_columns: str,
    owners: Owners | None = None,
) -> DataFrame:
    """Denormalize records with their student and history attributes, keeping ``extra_columns``.

    For records derived from the fact table, pass ``owners`` to avoid extra shuffles.
    """
    enrich = partial(with_owner_fields, warehouse=warehouse)
    enriched = owners.attach(records, enrich) if owners else enrich(records)
    return enriched.select(*schemas.GRADE_DOCUMENT, *extra_columns)


def get_eligible_students(
    warehouse: Warehouse, drop_incomplete: bool = True
) -> DataFrame:
    """Return students eligible for a nested document if they have grades, with dates formatted as strings."""
    students = format_date_columns(warehouse.students)
    return (
        drop_null_keys(students, REQUIRED_STUDENT_FIELDS)
        if drop_incomplete
        else students
    )


def build_nested_documents(
    records: DataFrame,
    warehouse: Warehouse,
    drop_incomplete: bool = True,
    page_size: int | None = None,
    owners: Owners | None = None,
) -> DataFrame:
    """Nest records under their history and histories under their student, paginating if ``page_size`` is set.

    For records derived from the fact table, pass ``owners`` to avoid extra shuffles.
    """
    enrich = partial(
        join_dimension,
        dimension=format_date_columns(warehouse.histories),
        left="academic_history_id",
    )
    with_history = owners.attach(records, enrich) if owners else enrich(records)
    levels = [GRADES_LEVEL, HISTORIES_LEVEL]
    num_partitions = owners.tasks if owners else None
    nested = (
        nest_pages(with_history, levels, page_size)
        if page_size
        else nest_levels(with_history, levels, num_partitions)
    )
    documents = join_dimension(
        nested, get_eligible_students(warehouse, drop_incomplete), "student_id"
    )
    return documents.select(
        *schemas.STUDENT_DOCUMENT, *(PAGE_FIELDS if page_size else ())
    )


def explode_grade_records(student_documents: DataFrame) -> DataFrame:
    """Flatten nested student documents into one row per grade record."""
    histories = student_documents.select("student_id", F.inline("academic_histories"))
    return histories.select(*OWNER_KEY, F.inline("grades"))


def list_length(column: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(column), F.lit(0))


def record_count() -> Column:
    """Return the number of grade records in a nested student document."""
    return list_length(F.flatten(F.array_compact("academic_histories.grades")))


def grade_documents(warehouse: Warehouse) -> DataFrame:
    owners = Owners(warehouse)
    return build_flat_documents(
        first_records(warehouse, owners), warehouse, owners=owners
    )


def build_student_documents(
    warehouse: Warehouse, drop_incomplete: bool = True, page_size: int | None = None
) -> DataFrame:
    owners = Owners(warehouse).for_nesting()
    return build_nested_documents(
        first_records(warehouse, owners), warehouse, drop_incomplete, page_size, owners
    )


def get_course_headers(warehouse: Warehouse) -> DataFrame:
    """Return each course's attributes, taken from its group with the lowest ``group_id``."""
    attributes = list(schemas.COURSE_ATTRIBUTES)
    return group_header(warehouse.groups, ["course_id"], attributes, ["group_id"])


def build_course_documents(
    warehouse: Warehouse, page_size: int | None = None
) -> DataFrame:
    groups = warehouse.groups
    nested = (
        nest_pages(groups, [GROUPS_LEVEL], page_size)
        if page_size
        else nest_range_partitioned(groups, GROUPS_LEVEL)
    )
    documents = join_dimension(nested, get_course_headers(warehouse), "course_id")
    return documents.select(
        *schemas.COURSE_DOCUMENT, *(PAGE_FIELDS if page_size else ())
    )


def build_professor_documents(warehouse: Warehouse) -> DataFrame:
    return format_date_columns(warehouse.professors)


def build_program_documents(warehouse: Warehouse) -> DataFrame:
    return warehouse.programs
