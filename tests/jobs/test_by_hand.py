"""Test reports and audits against hand-computed results for a small warehouse. All people are fictional."""

from datetime import date, timedelta
from math import sqrt

import pytest

from gradeloom.jobs import audits, reports
from gradeloom.sources.schemas import FACT
from tests.awkward import FEED_START
from tests.support import Dataset, assert_same_rows

EARLY = FEED_START + timedelta(seconds=9.5)
LATE = FEED_START + timedelta(seconds=100)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TABLES = {
    "date_dim": rows(
        "date_id year semester", (1, 2021, 1), (2, 2021, 2), (3, 2022, 1), (4, 2022, 2)
    ),
    "course_group": rows(
        "course_id group_id sia_code name credits seats",
        (10, 1, "A", "Algebra", 4, 1),
        (10, 2, "a", "Algebra", 2, None),
        (20, 1, "B", "Botany", 2, 4),
        (20, 2, "B", "Botany", 2, 5),
        (30, 1, None, "Choir", None, 0),
    ),
    "student": rows(
        "student_id name nationality gender country city",
        (1, "Ann", "co", "f", "X", None),
        (2, "Bö", " CO", "F", "X", "Y"),
        (3, "Cy", "", " ", "X", "Y"),
    ),
    "academic_history": rows(
        "academic_history_id program_id start_date end_date status",
        (11, 7, date(2021, 1, 1), date(2022, 1, 1), " graduated"),
        (12, 8, date(2022, 1, 1), None, "ACTIVE"),
        (21, 7, date(2021, 1, 1), None, None),
        (31, 9, None, None, None),
        (41, None, date(2021, 1, 1), date(2020, 1, 1), None),
    ),
    "study_program": rows(
        "program_id campus faculty department mandatory_disciplinary_credits free_choice_credits",
        (7, "North", "Science", None, 8, 4),
        (8, "North", "Science", "Biology", None, None),
    ),
    "professor": rows("professor_id name", (1, "P"), (2, "Q")),
    "grades_fact": rows(
        " ".join(FACT),
        (1, 11, 7, 10, 1, 1, 1, 2.0, False),
        (1, 11, 7, 10, 1, 1, 1, 2.0, False),
        (1, 11, 7, 20, 1, 1, 1, 5.0, True),
        (1, 11, 7, 10, 2, 2, 2, 4.0, True),
        (2, 21, 7, 10, 1, 2, 1, 3.0, True),
        (1, 12, 8, 30, 1, None, 4, None, True),
        (3, 31, 7, 20, 1, 1, 2, None, None),
        (None, 99, None, 10, 9, 9, None, 35.0, False),
    ),
    "grade_updates": rows(
        "update_id batch_no posted_at professor_id",
        (1, 1, LATE, 9),
        (1, 1, LATE, 9),
        (2, 2, EARLY, 1),
        (3, 2, LATE, None),
    ),
}

STUDENT_2 = '{"student_id":2,"name":"Bö","birthdate":null,"nationality":" CO","gender":"F","country":"X","city":"Y",'
STUDENT_3 = '{"student_id":3,"name":"Cy","birthdate":null,"nationality":"","gender":" ","country":"X","city":"Y",'
ALGEBRA = (
    '"course_name":"Algebra","course_id":10,"group_id":1,"group_number":null,"professor_id":2,"credits":4,'
    '"grade":3.0,"approved":true}'
)
BOTANY_GRADE_JSON = (
    '"course_name":"Botany","course_id":20,"group_id":1,"group_number":null,"professor_id":1,"credits":2,'
    '"grade":null,"approved":null}'
)
STUDENT_JSON_TEMPLATE = (
    '%s"academic_histories":[{"academic_history_id":%d,"program_id":%d,"start_date":%s,"end_date":null,'
    '"status":null,"grades":[{%s]}]}'
)
LARGER_DOCUMENT_BYTES = len(
    (STUDENT_JSON_TEMPLATE % (STUDENT_2, 21, 7, '"2021-01-01"', ALGEBRA)).encode()
)
SMALLER_DOCUMENT_BYTES = len(
    (STUDENT_JSON_TEMPLATE % (STUDENT_3, 31, 9, "null", BOTANY_GRADE_JSON)).encode()
)

EXPECTED_ROWS = {
    reports.course_term_statistics: [
        (10, 2021, 1, 2, 2, 2.5, 2.5, sqrt(0.5), 0.5, None),
        (10, 2021, 2, 1, 1, 4.0, 4.0, None, 1.0, 2.5),
        (20, 2021, 1, 1, 1, 5.0, 5.0, None, 1.0, None),
        (20, 2021, 2, 1, 1, None, None, None, None, 5.0),
        (30, 2022, 2, 1, 1, None, None, None, 1.0, None),
    ],
    reports.transcript_averages: [
        (1, 11, 2021, 1, 6, 3.0, 6, 3.0),
        (1, 11, 2021, 2, 2, 4.0, 8, 3.25),
        (2, 21, 2021, 1, 4, 3.0, 4, 3.0),
    ],
    reports.degree_progress: [
        (11, 7, 2, 4, 12, 1 / 3),
        (12, 8, 1, 0, 0, None),
        (21, 7, 1, 4, 12, 1 / 3),
        (31, 9, 0, 0, None, None),
        (41, None, 0, 0, None, None),
    ],
    reports.top_students_by_term: [
        (7, 2021, 1, 1, 1, 6, 3.0),
        (7, 2021, 1, 2, 1, 4, 3.0),
        (7, 2021, 2, 1, 1, 2, 4.0),
    ],
    reports.retake_outcomes: [
        (10, 1, 2, 1, 2.5, 0),
        (10, 2, 1, 1, 4.0, 1),
        (20, 1, 2, 1, 5.0, 0),
        (30, 1, 1, 1, None, 0),
    ],
    reports.cohort_retention: [
        (7, 2021, 1, 0, 2, 2, 1.0),
        (7, 2021, 1, 1, 1, 2, 0.5),
        (8, 2022, 2, 0, 1, 1, 1.0),
        (9, 2021, 2, 0, 1, 1, 1.0),
    ],
    reports.faculty_rollup: [
        (2021, 0, None, None, None, 5, 3, 3.5, 0.75),
        (2021, 1, "North", None, None, 5, 3, 3.5, 0.75),
        (2021, 2, "North", "Science", None, 5, 3, 3.5, 0.75),
        (2021, 3, "North", "Science", None, 5, 3, 3.5, 0.75),
        (2022, 0, None, None, None, 1, 1, None, 1.0),
        (2022, 1, "North", None, None, 1, 1, None, 1.0),
        (2022, 2, "North", "Science", None, 1, 1, None, 1.0),
        (2022, 3, "North", "Science", "Biology", 1, 1, None, 1.0),
    ],
    reports.pass_rates_by_demographics: [
        ("F", "CO", 4, 2, 10 / 3, 0.75),
        ("F", "all", 4, 2, 10 / 3, 0.75),
        ("all", "CO", 4, 2, 10 / 3, 0.75),
        ("unknown", "unknown", 1, 1, None, None),
        ("unknown", "all", 1, 1, None, None),
        ("all", "unknown", 1, 1, None, None),
        ("all", "all", 5, 3, 10 / 3, 0.75),
    ],
    reports.group_occupancy: [
        (10, 1, 1, 1, 2, 2.0, 1),
        (10, 2, None, 1, 1, None, None),
        (20, 1, 4, 2, 1, 0.25, 0),
        (20, 2, 5, 0, 0, 0.0, 0),
        (30, 1, 0, 1, 1, None, None),
    ],
    reports.professor_grading_gap: [(1, "P", 1, 1, 2.0, 3.0), (2, "Q", 1, 1, 3.0, 2.0)],
    reports.course_grade_correlation: [],
    reports.program_transfer_flows: [(7, 8, 1, 1, 1, 0)],
    reports.enrolment_spells: [
        (1, 1, 2021, 1, 2, 2, None),
        (1, 2, 2022, 2, 1, 1, 1),
        (2, 1, 2021, 1, 1, 1, None),
        (3, 1, 2021, 2, 1, 1, None),
    ],
    audits.warehouse_integrity_report: [
        ("no_student", 1, 8),
        ("no_history", 1, 8),
        ("no_group", 1, 8),
        ("no_date", 1, 8),
        ("no_professor", 2, 8),
        ("no_program", 1, 8),
        ("program_mismatch", 1, 8),
        ("grade_range", 1, 8),
        ("repeated_fact", 1, 8),
        ("shared_history", 0, 5),
        ("unused_history", 1, 5),
        ("end_before_start", 1, 5),
    ],
    audits.course_attribute_conflicts: [
        (10, "sia_code", 2, "A", 1),
        (10, "credits", 2, "4", 1),
    ],
    audits.reconcile_documents_with_wide: [
        (1, 11, 10, "grade_differs", 2.0, 4.0, 2),
        (1, 12, 30, "only_document", None, None, 0),
    ],
    audits.partition_size_profile: [
        ("grades_fact_v1", 1, 4, 4, 4, 4, "7"),
        ("grades_fact_v2", 2, 4, 2, 2, 2, "2021-1"),
        ("grades_fact_student", 3, 4, 1, 2, 2, "1"),
    ],
    audits.shard_key_profile: [
        ("student_id", 3, 0, 1, 3, 0.6),
        ("academic_history_id", 4, 0, 11, 2, 0.4),
        ("program_id", 3, 0, 7, 3, 0.6),
        ("course_id", 3, 0, 10, 2, 0.4),
        ("group_id", 1, 0, 1, 5, 1.0),
        ("professor_id", 2, 1, 1, 3, 0.6),
    ],
    audits.largest_student_documents: [
        (2, 1, LARGER_DOCUMENT_BYTES, 1),
        (3, 2, SMALLER_DOCUMENT_BYTES, 1),
    ],
    audits.update_feed_audit: [
        (1, 2, 1, LATE, LATE, 0, 0),
        (2, 2, 2, EARLY, LATE, 1, 90),
    ],
    audits.missing_dimension_keys: [
        ("academic_history", "99", 1, 0),
        ("course_group", "10/9", 1, 0),
        ("professor", "9", 1, 2),
    ],
    audits.attempt_choice_impact: [
        (10, 2, 1, 1, 2.5, 3.5, 3.5),
        (20, 2, 0, 0, 5.0, 5.0, 5.0),
        (30, 1, 0, 0, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return Dataset.of(tmp_path_factory.mktemp("small"), **TABLES).folder


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, small, job):
    assert_same_rows(job(spark, small), EXPECTED_ROWS[job])


def test_layout_sizes_match_json_byte_lengths(spark, tmp_path):
    single_grade_dataset = Dataset.of(
        tmp_path, **{**TABLES, "grades_fact": TABLES["grades_fact"][4:5]}
    )
    history_json = '"academic_history_id":21,"program_id":7,"history_start_date":"2021-01-01","history_end_date":null,'
    flat_bytes = len(
        f'{STUDENT_2}{history_json}"history_status":null,{ALGEBRA}'.encode()
    )
    expected = [
        (
            "students",
            1,
            1,
            LARGER_DOCUMENT_BYTES,
            LARGER_DOCUMENT_BYTES,
            LARGER_DOCUMENT_BYTES,
        ),
        ("alt_grades", 1, 1, flat_bytes, flat_bytes, flat_bytes),
    ]
    assert_same_rows(
        audits.document_layout_sizes(spark, single_grade_dataset.folder), expected
    )


def test_correlation_requires_thirty_histories_and_nonzero_variance(spark, tmp_path):
    grades = {
        1: [1.0, 3.0] * 15,
        2: [4.0, 2.0] * 15,
        3: [5.0] * 30,
        4: [3.0] * 29 + [35.0],
    }
    facts = [
        (history, course, grade)
        for course, values in grades.items()
        for history, grade in enumerate(values)
    ]
    source = Dataset.of(
        tmp_path,
        grades_fact=rows("academic_history_id course_id grade", *facts, (0, 1, 0.5)),
    )
    expected = [
        (1, 2, 30, 2.0, 3.0, -1.0),
        (1, 3, 30, 2.0, 5.0, None),
        (2, 3, 30, 3.0, 5.0, None),
    ]
    assert_same_rows(reports.course_grade_correlation(spark, source.folder), expected)
