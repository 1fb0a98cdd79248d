"""Import raw document files exported by a legacy warehouse.

A line is accepted if it is a single JSON object with integer keys and no strings in numeric fields.
Exporter quirks are normalized: bare ``NaN`` and the dates ``None`` and ``NaT`` become null, and a history
id written as a single-element array is unwrapped. Lines are deduplicated by key, keeping the last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.jobs.documents.sets import DocumentSet, serialize_array_columns
from gradeloom.operators.dedup import dedup_last
from gradeloom.operators.nesting import nest_levels, unnest_children
from gradeloom.operators.relational import join_group_aggregates, union_all
from gradeloom.plans.documents import (
    FLAT_HISTORY_NAMES,
    GRADES_LEVEL,
    HISTORIES_LEVEL,
    OWNER_KEY,
    RECORD_COLUMNS,
)
from gradeloom.plans.raw_documents import (
    GRADE_LINES,
    RAW_FILES,
    STUDENT_LINES,
    RawFile,
    get_accepted_documents,
    get_latest_documents,
    parse_file,
    get_rejected_lines,
)
from gradeloom.runtime import materialize, output_folder, run_concurrently
from gradeloom.sources.quarantine import quarantine
from gradeloom.sources.schemas import STUDENT, STUDENT_DOCUMENT
from gradeloom.sources.versioned import store_table
from gradeloom.sources.warehouse import Source, Warehouse, open_warehouse

NESTED_IMPORTS = DocumentSet(
    "nested_imported_grades", STUDENT_DOCUMENT, ("student_id",)
)


def import_file(
    warehouse: Warehouse, raw_file: RawFile, output: str | None
) -> DataFrame:
    """Overwrite the file's typed collection and quarantine table, and return the collection."""
    output = output_folder(warehouse.spark, output)
    parsed = parse_file(warehouse, raw_file)
    collection, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                store_table,
                get_latest_documents(parsed, raw_file),
                f"{output}/{raw_file.collection}",
            ),
            partial(
                quarantine,
                get_rejected_lines(parsed),
                f"{output}/quarantine/{raw_file.table}",
            ),
        ],
    )
    return collection


def import_student_documents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import raw nested student documents into a typed collection, quarantining invalid lines.

    Lists are stored as typed arrays in their original order and returned as JSON strings.
    """
    return serialize_array_columns(
        import_file(open_warehouse(spark, source), STUDENT_LINES, output)
    )


def import_grade_documents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import raw flat grade documents into a typed collection, quarantining invalid lines."""
    return import_file(open_warehouse(spark, source), GRADE_LINES, output)


def document_import_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report every raw line that is not imported, and quarantine its text.

    This covers invalid lines and lines ``superseded`` by a later line with the same key.
    Together with the imported lines, they account for every line in each file.
    """
    warehouse = open_warehouse(spark, source)

    def get_unimported_lines(raw_file: RawFile) -> DataFrame:
        parsed = parse_file(warehouse, raw_file)
        accepted = get_accepted_documents(parsed)
        latest_line_ids = accepted.groupBy(*raw_file.key).agg(
            F.max("line_id").alias("line_id")
        )
        duplicates = accepted.join(latest_line_ids, "line_id", "left_anti")
        superseded = warehouse.table(raw_file.table).join(
            duplicates, "line_id", "left_semi"
        )
        lines = get_rejected_lines(parsed).unionByName(
            superseded.withColumn("reason", F.lit("superseded"))
        )
        return lines.select(
            F.lit(raw_file.table).alias("source_table"),
            "line_id",
            "reason",
            "line_text",
        )

    lines = union_all(
        run_concurrently(
            spark, [partial(get_unimported_lines, raw_file) for raw_file in RAW_FILES]
        )
    )
    return quarantine(
        lines, f"{output_folder(spark, output)}/quarantine/unimported_lines"
    ).drop("line_text")


def flatten_student_documents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Flatten raw student documents into student, history and grade tables, and return them joined.

    Rows are keyed by their position in the document's arrays, so duplicate records are preserved. In the
    joined result, position 0 indicates a student without histories or a history without grades.
    """
    output = output_folder(spark, output)
    parsed = parse_file(open_warehouse(spark, source), STUDENT_LINES)
    documents = materialize(get_latest_documents(parsed, STUDENT_LINES))
    history_arrays = documents.select("student_id", "academic_histories")
    exploded_histories = unnest_children(
        history_arrays, "academic_histories", "history_pos"
    ).filter("history_pos > 0")
    grade_arrays = exploded_histories.select("student_id", "history_pos", "grades")
    tables = {
        "student": documents.drop("academic_histories"),
        "history": exploded_histories.drop("grades"),
        "grade": unnest_children(grade_arrays, "grades", "grade_pos").filter(
            "grade_pos > 0"
        ),
    }
    write_tasks = [
        partial(store_table, df, f"{output}/relational/{name}")
        for name, df in tables.items()
    ]
    quarantine_task = partial(
        quarantine,
        get_rejected_lines(parsed),
        f"{output}/quarantine/{STUDENT_LINES.table}",
    )
    students, histories, grades, _ = run_concurrently(
        spark, [*write_tasks, quarantine_task]
    )

    key_cols = ["student_id", "history_pos", "grade_pos"]
    history_cols = ["academic_history_id", "program_id", "status"]
    grade_cols = [
        "course_id",
        "group_id",
        "professor_id",
        "credits",
        "grade",
        "approved",
    ]
    return (
        students.join(histories, "student_id", "left")
        .join(grades, ["student_id", "history_pos"], "left")
        .fillna(0, ["history_pos", "grade_pos"])
        .select(*key_cols, *history_cols, *grade_cols)
    )


def nest_imported_grades(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Convert raw flat grade documents into nested student documents, so consumers can use one schema.

    Flat documents repeat student and history attributes; when these conflict, the last line is used.
    Students with missing attributes are kept, as the file is the only record of their grades.
    """
    imported = get_latest_documents(
        parse_file(open_warehouse(spark, source), GRADE_LINES), GRADE_LINES
    )
    rename_map = {
        flat_name: nested_name for nested_name, flat_name in FLAT_HISTORY_NAMES.items()
    }
    grades = materialize(imported.withColumnsRenamed(rename_map))

    def get_latest_attributes(
        key_cols: Sequence[str], attributes: Iterable[str]
    ) -> DataFrame:
        return dedup_last(
            grades.select(*key_cols, *attributes, "line_id"), key_cols, ["line_id"]
        ).drop("line_id")

    records = join_group_aggregates(
        grades.select(*RECORD_COLUMNS),
        get_latest_attributes(OWNER_KEY, GRADES_LEVEL.header),
        OWNER_KEY,
    )
    nested = nest_levels(records, [GRADES_LEVEL, HISTORIES_LEVEL])
    students = get_latest_attributes(
        ["student_id"], (name for name in STUDENT if name != "student_id")
    )
    return NESTED_IMPORTS.export(nested.join(students, "student_id"), output)
