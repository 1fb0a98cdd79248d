"""Migration audits: source data quality, output reconciliation and sizing for the target stores."""

from gradeloom.jobs.audits.agreement import (
    attempt_choice_impact,
    reconcile_documents_with_wide,
)
from gradeloom.jobs.audits.feed import update_feed_audit
from gradeloom.jobs.audits.integrity import (
    course_attribute_conflicts,
    missing_dimension_keys,
    warehouse_integrity_report,
)
from gradeloom.jobs.audits.sizing import (
    document_layout_sizes,
    largest_student_documents,
    partition_size_profile,
    shard_key_profile,
)
from gradeloom.jobs.audits.staging import sample_students_for_staging

__all__ = [
    "attempt_choice_impact",
    "course_attribute_conflicts",
    "document_layout_sizes",
    "largest_student_documents",
    "missing_dimension_keys",
    "partition_size_profile",
    "reconcile_documents_with_wide",
    "sample_students_for_staging",
    "shard_key_profile",
    "update_feed_audit",
    "warehouse_integrity_report",
]
