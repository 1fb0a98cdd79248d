"""Additive effects model: grade = global mean + student effect + course effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.grades import MAX_GRADE, MIN_GRADE, PASS_MARK, is_valid_grade
from gradeloom.operators.effects import fit_effects
from gradeloom.operators.relational import drop_null_keys
from gradeloom.plans.star import term_grades
from gradeloom.runtime import materialize
from gradeloom.sources.warehouse import Source, open_warehouse

STUDENT_COURSE = ("student_id", "course_id")


def course_difficulty(
    spark: SparkSession, source: Source, ridge: float = 5.0
) -> DataFrame:
    """Estimate each course's mean grade, adjusted for the ability of its students.

    Each student's best grade in a course is one observation. ``ridge`` shrinks every effect towards
    zero, equivalent to adding that many pseudo-observations at the mean.
    """
    facts = open_warehouse(spark, source).facts
    valid_grades = drop_null_keys(facts, STUDENT_COURSE).filter(is_valid_grade())
    best_grades = valid_grades.groupBy(*STUDENT_COURSE).agg(
        F.max("grade").alias("grade")
    )
    model = fit_effects(best_grades, *STUDENT_COURSE, "grade", ridge)
    return model.items.select(
        "course_id",
        F.col("observations").alias("students"),
        "raw_mean",
        (F.col("item_effect") + F.lit(model.mean)).alias("adjusted_mean"),
    )


def predict_grades(
    spark: SparkSession, source: Source, ridge: float = 2.0
) -> DataFrame:
    """Return predicted and actual grades for the latest term, training on all earlier terms.

    Unseen students and courses have an effect of zero. If there is no training data, the prediction
    falls back to the pass mark.
    """
    observations = materialize(term_grades(open_warehouse(spark, source)))
    latest_term = F.lit(observations.agg(F.max("term")).first()[0])
    train_df = observations.filter(F.col("term") < latest_term)
    mean_grades = train_df.groupBy(*STUDENT_COURSE).agg(F.avg("grade").alias("grade"))
    model = fit_effects(mean_grades, *STUDENT_COURSE, "grade", ridge)
    intercept = PASS_MARK if model.mean is None else model.mean
    prediction = F.zeroifnull("rater_effect") + F.zeroifnull("item_effect") + intercept
    clipped_prediction = F.least(
        F.greatest(prediction, F.lit(MIN_GRADE)), F.lit(MAX_GRADE)
    )
    return (
        observations.filter(F.col("term") == latest_term)
        .join(model.raters, "student_id", "left")
        .join(model.items, "course_id", "left")
        .select(
            *STUDENT_COURSE,
            F.col("grade").alias("actual_grade"),
            clipped_prediction.alias("predicted_grade"),
        )
    )
