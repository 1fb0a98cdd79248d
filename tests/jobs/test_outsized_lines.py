"""Tests for importing valid JSON lines that exceed Spark's parser limits. All input lines are synthetic."""

from gradeloom import streaming
from gradeloom.jobs import documents
from tests.support import Dataset, assert_same_rows

UNKNOWN_FIELDS = [
    '"deep": ' + '{"a":' * 1100 + "NaN" + "}" * 1100,
    '"long": ' + "7" * 5000,
    f'"{"n" * 60_000}": 1',
]
DEEPLY_NESTED_FIELD = '"deep": ' + "[" * 200_000 + "]" * 200_000
HISTORIES_JSON_TEMPLATE = '"academic_histories": [{"academic_history_id": [4], "grades": [{"grade": NaN}, {"grade": %s}]}]'


def source(data_dir, *fields):
    json_lines = (
        f'{{"student_id": {student_id}, {field}, "city": "Ñ"}}'
        for student_id, field in enumerate(fields)
    )
    return Dataset.of(
        data_dir,
        student_json_lines=[
            {"line_id": n, "line_text": text} for n, text in enumerate(json_lines)
        ],
    ).folder


def test_unknown_fields_of_any_size_are_ignored(spark, tmp_path):
    valid_fields = [
        f"{field}, {HISTORIES_JSON_TEMPLATE % 4.5}"
        for field in [*UNKNOWN_FIELDS, DEEPLY_NESTED_FIELD]
    ]
    data_dir = source(
        tmp_path,
        *valid_fields,
        DEEPLY_NESTED_FIELD[:-1],
        f"""{DEEPLY_NESTED_FIELD}, {HISTORIES_JSON_TEMPLATE % '"4,5"'}""",
    )
    assert_same_rows(
        streaming.stream_document_import(spark, data_dir),
        [(n, n, "Ñ", 1, 2, 1) for n in range(4)],
    )
    rejects_df = documents.document_import_rejects(spark, data_dir).select(
        "line_id", "reason"
    )
    assert_same_rows(rejects_df, [(4, "not_object"), (5, "bad_number")])


def test_field_profile_counts_fields_at_any_nesting_depth(spark, tmp_path):
    profile_df = documents.document_field_profile(
        spark, source(tmp_path, *UNKNOWN_FIELDS)
    )
    numeric_fields_df = profile_df.filter("value_type = 'number'").select(
        "path", "line_count"
    )
    assert_same_rows(
        numeric_fields_df,
        [("student_id", 3), ("deep" + ".a" * 1100, 1), ("long", 1), ("n" * 60_000, 1)],
    )
