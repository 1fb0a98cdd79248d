"""Exact reports on courses, students and the organisation."""

from gradeloom.jobs.reports.course_pairs import (
    course_grade_correlation,
    frequent_course_bundles,
)
from gradeloom.jobs.reports.courses import (
    course_term_statistics,
    group_occupancy,
    professor_grading_gap,
    retake_outcomes,
)
from gradeloom.jobs.reports.enrolment import (
    cohort_retention,
    enrolment_spells,
    program_transfer_flows,
)
from gradeloom.jobs.reports.rollups import faculty_rollup, pass_rates_by_demographics
from gradeloom.jobs.reports.transcripts import (
    degree_progress,
    top_students_by_term,
    transcript_averages,
)

__all__ = [
    "cohort_retention",
    "course_grade_correlation",
    "course_term_statistics",
    "degree_progress",
    "enrolment_spells",
    "faculty_rollup",
    "frequent_course_bundles",
    "group_occupancy",
    "pass_rates_by_demographics",
    "professor_grading_gap",
    "program_transfer_flows",
    "retake_outcomes",
    "top_students_by_term",
    "transcript_averages",
]
