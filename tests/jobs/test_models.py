"""Tests that models outperform simple baselines on held-out data without target leakage."""

from collections import Counter

import numpy as np
import pytest

from gradeloom.jobs import models
from tests.awkward import DATES, make_edge_case_tables
from tests.support import (
    DATED_FACTS_SQL,
    DATED_GROUP_FACTS_SQL,
    Dataset,
    assert_same_rows,
    collect_sorted_rows,
    group_values_by_key,
)

OBSERVATIONS_SQL = f"""(
    SELECT student_id, course_id, year * 2 + semester AS term, max(grade) AS grade FROM {DATED_FACTS_SQL}
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND grade BETWEEN 0 AND 5 GROUP BY ALL
)"""
LAST_DATE = max(DATES, key=DATES.get)


@pytest.fixture(scope="module")
def other_ending(tmp_path_factory):
    """Return the edge-case dataset with grades and pass/fail flags inverted in the latest term."""
    tables = make_edge_case_tables()
    tables["grades_fact"] = [
        (
            {**fact, "grade": 5 - fact["grade"], "approved": not fact["approved"]}
            if fact["grade_date_id"] == LAST_DATE and fact["grade"] is not None
            else fact
        )
        for fact in tables["grades_fact"]
    ]
    return Dataset.of(tmp_path_factory.mktemp("other_ending"), **tables)


def test_course_difficulty_matches_least_squares_solution(spark, dataset):
    observations = dataset.sql(
        """SELECT student_id, course_id, max(grade) AS grade FROM grades_fact
        WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND grade BETWEEN 0 AND 5 GROUP BY ALL"""
    )
    _, student_idx = np.unique(observations["student_id"], return_inverse=True)
    course_ids, course_idx = np.unique(observations["course_id"], return_inverse=True)
    grades = observations["grade"].to_numpy()
    global_mean = grades.sum() / max(len(grades), 1)
    course_bias = np.zeros(len(course_ids))
    for _ in range(1000):
        student_bias = np.bincount(
            student_idx, grades - global_mean - course_bias[course_idx]
        ) / (np.bincount(student_idx) + 5)
        course_bias = np.bincount(
            course_idx, grades - global_mean - student_bias[student_idx]
        ) / (np.bincount(course_idx) + 5)
    counts = np.bincount(course_idx)
    expected_columns = (
        course_ids,
        counts,
        np.bincount(course_idx, grades) / counts,
        global_mean + course_bias,
    )
    assert_same_rows(
        models.course_difficulty(spark, dataset.folder),
        zip(*(c.tolist() for c in expected_columns)),
    )


def test_grade_predictions_outperform_course_mean_baseline(spark, dataset):
    baseline = dataset.rows(
        f"""WITH seen AS {OBSERVATIONS_SQL}, earlier AS (FROM seen WHERE term < (SELECT max(term) FROM seen))
        SELECT student_id, course_id, grade, coalesce(usual, (SELECT avg(grade) FROM earlier))
        FROM seen
        LEFT JOIN (SELECT course_id, avg(grade) AS usual FROM earlier GROUP BY ALL) USING (course_id)
        WHERE term = (SELECT max(term) FROM seen)"""
    )
    predictions = collect_sorted_rows(models.predict_grades(spark, dataset.folder))
    assert [row[:3] for row in predictions] == [row[:3] for row in baseline]
    assert all(0 <= row[3] <= 5 for row in predictions)

    def rmse(rows):
        return np.sqrt(
            np.mean([(actual - predicted) ** 2 for *_, actual, predicted in rows])
        )

    if len(predictions) >= 1000:
        assert rmse(predictions) <= 0.92 * rmse(baseline)


def test_grade_predictions_ignore_the_latest_term(spark, awkward, other_ending):
    def get_predictions(dataset):
        return models.predict_grades(spark, dataset.folder).drop("actual_grade")

    assert_same_rows(
        get_predictions(other_ending), collect_sorted_rows(get_predictions(awkward))
    )


def test_withdrawal_risk_ranks_withdrawals_above_graduations(spark, dataset):
    histories = dataset.rows(f"""SELECT academic_history_id,
               if(withdrew IS NULL, 'open', if(began < 2016, 'train', 'test')), withdrew
        FROM (
            SELECT academic_history_id, min(year) AS began,
                   CASE upper(trim(status)) WHEN 'WITHDRAWN' THEN true WHEN 'GRADUATED' THEN false
                   END AS withdrew
            FROM {DATED_FACTS_SQL} JOIN academic_history USING (academic_history_id) GROUP BY ALL
        )""")
    predictions = collect_sorted_rows(models.predict_withdrawal(spark, dataset.folder))
    assert [row[:3] for row in predictions] == histories
    assert all(0 <= row[3] <= 1 for row in predictions)

    withdrawn_scores, graduated_scores = (
        [row[3] for row in predictions if row[1:3] == ("test", outcome)]
        for outcome in (True, False)
    )
    if len(withdrawn_scores) + len(graduated_scores) >= 500:
        roc_auc = (
            np.sign(np.subtract.outer(withdrawn_scores, graduated_scores)).mean() + 1
        ) / 2
        assert roc_auc >= 0.70


def test_withdrawal_risks_ignore_later_terms(spark, awkward, other_ending):
    expected = collect_sorted_rows(models.predict_withdrawal(spark, awkward.folder))
    assert_same_rows(models.predict_withdrawal(spark, other_ending.folder), expected)


def test_profile_features(spark, dataset):
    expected = dataset.rows(
        f"""SELECT student_id, avg(grade), avg((grade >= 3)::INT), count(*) / count(DISTINCT term), true
        FROM {OBSERVATIONS_SQL} GROUP BY student_id"""
    )
    profiles_df = models.cluster_student_profiles(spark, dataset.folder)
    assert_same_rows(
        profiles_df.withColumn("cluster_no", profiles_df.cluster_no.between(0, 4)),
        expected,
    )


def test_profile_clusters_are_compact(spark, typical):
    profiles = np.array(
        collect_sorted_rows(models.cluster_student_profiles(spark, typical.folder))
    )
    features = profiles[:, 1:4]
    cluster_ids = profiles[:, 4].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [
            scaled_features[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    assert ((scaled_features - centroids[cluster_ids]) ** 2).sum() <= 0.35 * (
        scaled_features**2
    ).sum()
    nearest_cluster_ids = (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster_ids == cluster_ids).mean() >= 0.9


def test_recommendations_exclude_passed_courses_and_outperform_popularity_baseline(
    spark, dataset
):
    facts = dataset.rows(
        f"""SELECT DISTINCT year * 2 + semester, approved, academic_history_id, course_id
        FROM {DATED_GROUP_FACTS_SQL} WHERE academic_history_id IS NOT NULL"""
    )
    last_train_term, held_out_term = [0, 0, *sorted({fact[0] for fact in facts})][-2:]
    train_facts = [fact for fact in facts if fact[0] < held_out_term]
    enrollment_counts = Counter(
        course for _, course in {fact[2:] for fact in train_facts}
    )
    courses_by_popularity = sorted(
        enrollment_counts, key=lambda course: (-enrollment_counts[course], course)
    )
    passed = {fact[2:] for fact in train_facts if fact[1]}
    active_histories = sorted(
        {fact[2] for fact in train_facts if fact[0] == last_train_term}
    )
    candidates = {
        history: [c for c in courses_by_popularity if (history, c) not in passed]
        for history in active_histories
    }
    baseline = [
        (history, rank, course)
        for history in active_histories
        for rank, course in enumerate(candidates[history][:5], 1)
    ]

    recommendations = collect_sorted_rows(
        models.recommend_courses(spark, dataset.folder)
    )
    assert [row[:2] for row in recommendations] == [row[:2] for row in baseline]
    for (history,), courses in group_values_by_key(
        row[::2] for row in recommendations
    ).items():
        assert courses <= set(candidates[history])
        assert len(courses) == len(candidates[history][:5])

    if len(active_histories) >= 500:
        held_out_enrollments = {fact[2:] for fact in facts if fact[0] == held_out_term}
        hits, baseline_hits = (
            len(held_out_enrollments & {row[::2] for row in rows})
            for rows in (recommendations, baseline)
        )
        assert hits >= 1.5 * baseline_hits


def test_recommendations_ignore_the_held_out_term(spark, awkward, other_ending):
    expected = collect_sorted_rows(models.recommend_courses(spark, awkward.folder))
    assert expected
    assert_same_rows(models.recommend_courses(spark, other_ending.folder), expected)
