"""Graph analytics on students and courses."""

from gradeloom.jobs.networks.courses import course_flow_rank
from gradeloom.jobs.networks.students import (
    classmate_distance,
    similar_schedules,
    student_identity_clusters,
)

__all__ = [
    "classmate_distance",
    "course_flow_rank",
    "similar_schedules",
    "student_identity_clusters",
]
