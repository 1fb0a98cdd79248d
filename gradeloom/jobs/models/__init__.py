"""Machine learning models trained on grade data."""

from gradeloom.jobs.models.grade_effects import course_difficulty, predict_grades
from gradeloom.jobs.models.profiles import cluster_student_profiles
from gradeloom.jobs.models.recommendations import recommend_courses
from gradeloom.jobs.models.withdrawal import predict_withdrawal

__all__ = [
    "cluster_student_profiles",
    "course_difficulty",
    "predict_grades",
    "predict_withdrawal",
    "recommend_courses",
]
