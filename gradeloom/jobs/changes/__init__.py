"""Jobs that propagate dimension changes to stored data without re-migrating the facts."""

from gradeloom.jobs.changes.relabel import relabel_recoded_courses

__all__ = ["relabel_recoded_courses"]
