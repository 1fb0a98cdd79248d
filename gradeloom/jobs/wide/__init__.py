"""Wide-table jobs: star schema migration, incremental updates and queries."""

from gradeloom.jobs.wide.incremental import (
    grade_validity_periods,
    reload_changed_terms,
    wide_cell_changes,
    widen_wide_table,
)
from gradeloom.jobs.wide.migrate import (
    migrate_wide_tables,
    publish_wide_tables,
    upsert_wide_tables,
)
from gradeloom.jobs.wide.sending import send_wide_insert_batches
from gradeloom.jobs.wide.variants import (
    merge_student_rows_last_write,
    pivot_selected_courses,
    sparse_grade_rows,
)
from gradeloom.jobs.wide.workloads import (
    avg_by_program,
    avg_by_student,
    avg_by_term,
    lookup_students,
    lookup_terms,
    run_wide_workloads,
)

__all__ = [
    "avg_by_program",
    "avg_by_student",
    "avg_by_term",
    "grade_validity_periods",
    "lookup_students",
    "lookup_terms",
    "merge_student_rows_last_write",
    "migrate_wide_tables",
    "pivot_selected_courses",
    "publish_wide_tables",
    "reload_changed_terms",
    "run_wide_workloads",
    "send_wide_insert_batches",
    "sparse_grade_rows",
    "upsert_wide_tables",
    "wide_cell_changes",
    "widen_wide_table",
]
