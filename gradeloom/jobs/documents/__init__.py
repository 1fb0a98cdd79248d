"""Jobs that export documents as JSON Lines, import raw files, and update and query collections."""

from gradeloom.jobs.documents.field_profile import document_field_profile
from gradeloom.jobs.documents.imports import (
    document_import_rejects,
    flatten_student_documents,
    import_grade_documents,
    import_student_documents,
    nest_imported_grades,
)
from gradeloom.jobs.documents.omissions import grade_detail, incomplete_students
from gradeloom.jobs.documents.teaching import (
    group_roster_documents,
    professor_teaching_documents,
)
from gradeloom.jobs.documents.workloads import (
    match_group,
    match_history,
    match_nested_grades,
    run_document_workloads,
)

__all__ = [
    "document_field_profile",
    "document_import_rejects",
    "flatten_student_documents",
    "grade_detail",
    "group_roster_documents",
    "import_grade_documents",
    "import_student_documents",
    "incomplete_students",
    "match_group",
    "match_history",
    "match_nested_grades",
    "nest_imported_grades",
    "professor_teaching_documents",
    "run_document_workloads",
]
