"""Schemas for the source tables and document sets, declared as ordered name-to-type mappings."""

from __future__ import annotations

from collections.abc import Mapping

Fields = Mapping[str, str]


def ddl(fields: Fields) -> str:
    """Return the DDL schema string accepted by Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def array_type_of(fields: Fields) -> str:
    """Return the DDL type for an array of structs with the given fields."""
    return f"array<struct<{ddl(fields)}>>"


def is_array_type(data_type: str) -> bool:
    return data_type.startswith("array<")


def _dates_as_strings(fields: Fields) -> Fields:
    return {
        name: "string" if data_type == "date" else data_type
        for name, data_type in fields.items()
    }


FACT = {
    "student_id": "bigint",
    "academic_history_id": "bigint",
    "program_id": "bigint",
    "course_id": "bigint",
    "group_id": "bigint",
    "professor_id": "bigint",
    "grade_date_id": "bigint",
    "grade": "double",
    "approved": "boolean",
}
UPDATE = {
    "update_id": "bigint",
    "batch_no": "int",
    "posted_at": "timestamp_ltz",
    **FACT,
}
STUDENT = {
    "student_id": "bigint",
    "name": "string",
    "birthdate": "date",
    "nationality": "string",
    "gender": "string",
    "country": "string",
    "city": "string",
}
HISTORY = {
    "academic_history_id": "bigint",
    "program_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "status": "string",
}
COURSE_ATTRIBUTES = {
    "sia_code": "string",
    "name": "string",
    "credits": "int",
    "hourly_intensity": "int",
}
GROUP_RECORD = {
    "group_id": "bigint",
    "group_number": "int",
    "seats": "int",
    "hourly_intensity_am": "int",
    "hourly_intensity_pm": "int",
}
COURSE_GROUP = {"course_id": "bigint", **COURSE_ATTRIBUTES, **GROUP_RECORD}
DATE = {"date_id": "bigint", "year": "int", "semester": "int"}
PROFESSOR = {
    "professor_id": "bigint",
    "name": "string",
    "birthdate": "date",
    "nationality": "string",
    "gender": "string",
    "status": "string",
    "entrance_date": "date",
    "retirement_date": "date",
}
CREDIT_QUOTAS = (
    "mandatory_disciplinary_credits",
    "mandatory_fundamental_credits",
    "optional_disciplinary_credits",
    "optional_fundamental_credits",
    "free_choice_credits",
)
PROGRAM = {
    "program_id": "bigint",
    "sia_code": "string",
    "name": "string",
    "education_level": "string",
    "department": "string",
    "faculty": "string",
    "campus": "string",
    **dict.fromkeys(CREDIT_QUOTAS, "int"),
}
CHANGE = {"change_id": "bigint", "posted_at": "timestamp_ltz"}
RAW_LINE = {"line_id": "bigint", "line_text": "string"}

TABLES = {
    "grades_fact": FACT,
    "grade_updates": UPDATE,
    "student": STUDENT,
    "academic_history": HISTORY,
    "course_group": COURSE_GROUP,
    "date_dim": DATE,
    "professor": PROFESSOR,
    "study_program": PROGRAM,
    "student_json_lines": RAW_LINE,
    "grade_json_lines": RAW_LINE,
    "student_changes": {**CHANGE, **STUDENT},
    "academic_history_changes": {**CHANGE, **HISTORY},
    "course_group_changes": {**CHANGE, **COURSE_GROUP},
}

# The key columns of a wide row, in the order they appear at the start of the wide tables.
WIDE_KEY = {
    "program_id": "bigint",
    "student_id": "bigint",
    "academic_history_id": "bigint",
    "year": "int",
    "semester": "int",
    "group_id": "bigint",
}
LONG_GRADE = {
    **WIDE_KEY,
    "course_id": "bigint",
    "sia_code": "string",
    "grade": "double",
}

GRADE_RECORD = {
    "course_name": "string",
    "course_id": "bigint",
    "group_id": "bigint",
    "group_number": "int",
    "professor_id": "bigint",
    "credits": "int",
    "grade": "double",
    "approved": "boolean",
}
HISTORY_RECORD = {**_dates_as_strings(HISTORY), "grades": array_type_of(GRADE_RECORD)}
STUDENT_DOCUMENT = {
    **_dates_as_strings(STUDENT),
    "academic_histories": array_type_of(HISTORY_RECORD),
}
COURSE_DOCUMENT = {
    "course_id": "bigint",
    **COURSE_ATTRIBUTES,
    "groups": array_type_of(GROUP_RECORD),
}
PROFESSOR_DOCUMENT = _dates_as_strings(PROFESSOR)
GRADE_DOCUMENT = {
    **_dates_as_strings(STUDENT),
    "academic_history_id": "bigint",
    "program_id": "bigint",
    "history_start_date": "string",
    "history_end_date": "string",
    "history_status": "string",
    **GRADE_RECORD,
}
