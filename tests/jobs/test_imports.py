"""Test the importers against a plain Python reference that parses the raw files line by line."""

import json
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pytest

from gradeloom import streaming
from gradeloom.jobs import documents
from gradeloom.plans.raw_documents import GRADE_LINES, RAW_FILES, STUDENT_LINES
from gradeloom.sources.schemas import GRADE_RECORD, HISTORY, HISTORY_RECORD, STUDENT
from gradeloom.sources.versioned import VersionedTable
from tests.support import assert_same_rows, collect_sorted_rows

ARRAY_FIELD_SCHEMAS = {"academic_histories": HISTORY_RECORD, "grades": GRADE_RECORD}


class TextForNumber(Exception):
    pass


def decode(text, nan=None):
    def parse_constant(name):
        if name != "NaN":
            raise ValueError(name)
        return nan

    try:
        value = json.loads(text, parse_constant=parse_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def cast_record(record, schema):
    if record is None:
        return None
    result = {}
    for name, data_type in schema.items():
        value = record.get(name)
        if name == "academic_history_id" and isinstance(value, list):
            [value] = value
        if value is None or (name.endswith("date") and value in ("None", "NaT")):
            value = None
        elif name in ARRAY_FIELD_SCHEMAS:
            value = [cast_record(item, ARRAY_FIELD_SCHEMAS[name]) for item in value]
        elif data_type in ("bigint", "int", "double") and isinstance(value, str):
            raise TextForNumber
        elif data_type == "double":
            value = float(value)
        result[name] = value
    return result


def validate_line(text, file):
    """Return the line's typed document, or its rejection reason if it is invalid."""
    if not (text or "").strip():
        return "blank"
    if (record := decode(text)) is None:
        return "not_object"
    if not all(
        type(record.get(name)) is int and abs(record[name]) < 2**63 for name in file.key
    ):
        return "no_key"
    try:
        return cast_record(record, file.fields)
    except TextForNumber:
        return "bad_number"


class ParsedFile:
    """The expected result of parsing and deduplicating a raw file.

    ``winners`` holds the latest valid document per key, ``reasons`` the rejection reason for
    each remaining line, and ``versions`` the number of valid lines per key.
    """

    def __init__(self, dataset, file):
        latest_by_key = {}
        self.reasons = {}
        self.versions = Counter()
        for line_id, text in dataset.rows(
            f"SELECT line_id, line_text FROM {file.table}"
        ):
            result = validate_line(text, file)
            if isinstance(result, str):
                self.reasons[line_id] = result
                continue
            key = tuple(result[name] for name in file.key)
            if key in latest_by_key:
                self.reasons[latest_by_key[key]["line_id"]] = "superseded"
            latest_by_key[key] = {**result, "line_id": line_id}
            self.versions[key] += 1
        self.winners = list(latest_by_key.values())


def items(record, name):
    return [item or {} for item in record.get(name) or []]


def flatten_grades(student):
    histories = items(student, "academic_histories")
    return [
        (history, grade) for history in histories for grade in items(history, "grades")
    ]


def as_text(value):
    return (
        json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        if isinstance(value, list)
        else value
    )


def test_student_import(spark, dataset):
    expected = [
        map(as_text, student.values())
        for student in ParsedFile(dataset, STUDENT_LINES).winners
    ]
    assert_same_rows(
        documents.import_student_documents(spark, dataset.folder), expected
    )


def test_grade_import(spark, dataset):
    expected = [grade.values() for grade in ParsedFile(dataset, GRADE_LINES).winners]
    assert_same_rows(documents.import_grade_documents(spark, dataset.folder), expected)


def test_nesting_flat_documents_uses_latest_attributes(spark, dataset):
    def group_with_latest(grades, key):
        for _, group in groupby(sorted(grades, key=itemgetter(key)), itemgetter(key)):
            group = list(group)
            yield max(group, key=itemgetter("line_id")), group

    def build_history(latest, grades):
        records = [
            {name: grade[name] for name in GRADE_RECORD}
            for grade, _ in group_with_latest(grades, "course_id")
        ]
        attributes = {
            name: latest.get(name, latest.get(f"history_{name}")) for name in HISTORY
        }
        return {**attributes, "grades": records}

    def build_student(latest, grades):
        histories = [
            build_history(*group)
            for group in group_with_latest(grades, "academic_history_id")
        ]
        return *map(latest.get, STUDENT), as_text(histories)

    expected = [
        build_student(*group)
        for group in group_with_latest(
            ParsedFile(dataset, GRADE_LINES).winners, "student_id"
        )
    ]
    assert_same_rows(documents.nest_imported_grades(spark, dataset.folder), expected)


def test_all_rejected_lines_are_reported(spark, dataset):
    expected = [
        (file.table, *line)
        for file in RAW_FILES
        for line in ParsedFile(dataset, file).reasons.items()
    ]
    assert_same_rows(documents.document_import_rejects(spark, dataset.folder), expected)


def test_flattening_preserves_all_students_and_histories(spark, dataset):
    def enumerate_outer(record, name):
        return list(enumerate(items(record, name), 1)) or [(0, {})]

    expected = [
        (
            *(student["student_id"], history_pos, grade_pos),
            *map(history.get, ("academic_history_id", "program_id", "status")),
            *map(
                grade.get,
                (
                    "course_id",
                    "group_id",
                    "professor_id",
                    "credits",
                    "grade",
                    "approved",
                ),
            ),
        )
        for student in ParsedFile(dataset, STUDENT_LINES).winners
        for history_pos, history in enumerate_outer(student, "academic_histories")
        for grade_pos, grade in enumerate_outer(history, "grades")
    ]
    assert_same_rows(
        documents.flatten_student_documents(spark, dataset.folder), expected
    )


def test_nested_search_requires_same_record_to_match_all_conditions(spark, dataset):
    expected = []
    for student in ParsedFile(dataset, STUDENT_LINES).winners:
        records = flatten_grades(student)
        matches = [
            grade["grade"]
            for history, grade in records
            if (history["status"], grade.get("course_id"), grade.get("approved"))
            == ("GRADUATED", 10, False)
        ]
        if matches:
            min_grade = min(
                (grade for grade in matches if grade is not None), default=None
            )
            expected.append(
                (
                    student["student_id"],
                    student["name"],
                    len(matches),
                    min_grade,
                    len(records),
                )
            )
    assert_same_rows(documents.match_nested_grades(spark, dataset.folder), expected)


def test_streaming_import_keeps_latest_version(spark, dataset):
    parsed_file = ParsedFile(dataset, STUDENT_LINES)
    expected = [
        (
            *(student["student_id"], student["line_id"], student["city"]),
            *(len(items(student, "academic_histories")), len(flatten_grades(student))),
            parsed_file.versions[(student["student_id"],)],
        )
        for student in parsed_file.winners
    ]
    assert_same_rows(streaming.stream_document_import(spark, dataset.folder), expected)


def test_field_profile(spark, dataset):
    type_names = {
        dict: "object",
        list: "list",
        str: "text",
        int: "number",
        float: "number",
        bool: "boolean",
    }

    def visit(path, value):
        yield path, type_names.get(type(value), "null")
        if isinstance(value, dict):
            for name, child in value.items():
                yield from visit(f"{path}.{name}", child)
        elif isinstance(value, list):
            for child in value:
                yield from visit(f"{path}[]", child)

    occurrences, line_counts = Counter(), Counter()
    for file in RAW_FILES:
        for (text,) in dataset.rows(f"SELECT line_text FROM {file.table}"):
            fields = (decode(text, nan=0.0) or {}).items()
            field_types = [
                (file.table, *entry) for field in fields for entry in visit(*field)
            ]
            occurrences.update(field_types)
            line_counts.update(set(field_types))
    expected = [(*key, count, line_counts[key]) for key, count in occurrences.items()]
    assert_same_rows(documents.document_field_profile(spark, dataset.folder), expected)


@pytest.mark.parametrize(
    ("job", "file"),
    [
        (documents.import_student_documents, STUDENT_LINES),
        (documents.import_grade_documents, GRADE_LINES),
    ],
)
def test_import_is_idempotent_for_collection_and_quarantine(
    spark, awkward, tmp_path, job, file
):
    first_run_rows = collect_sorted_rows(job(spark, awkward.folder, tmp_path))
    assert_same_rows(job(spark, awkward.folder, tmp_path), first_run_rows)

    lines = awkward.rows(f"SELECT line_id, line_text FROM {file.table}")
    validated_lines = [
        (line_id, text, validate_line(text, file)) for line_id, text in lines
    ]
    quarantine_df = VersionedTable(spark, tmp_path / "quarantine" / file.table).read()
    assert_same_rows(
        quarantine_df, [line for line in validated_lines if isinstance(line[-1], str)]
    )
