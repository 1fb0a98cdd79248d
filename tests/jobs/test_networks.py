"""Tests for the graph and frequent itemset jobs against Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np

from gradeloom.jobs import networks, reports
from gradeloom.jobs.wide.workloads import STANDARD_STUDENTS
from tests.support import (
    DATED_FACTS_SQL,
    DATED_GROUP_FACTS_SQL,
    assert_same_rows,
    find_connected_components,
    group_values_by_key,
)


def test_identity_clusters(spark, dataset):
    identity_keys = dataset.rows(
        r"""SELECT trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain,
               birthdate, student_id
        FROM student WHERE plain != '' AND birthdate IS NOT NULL"""
    )
    history_student_pairs = dataset.rows(
        """SELECT DISTINCT academic_history_id, student_id
        FROM grades_fact JOIN student USING (student_id) JOIN academic_history USING (academic_history_id)"""
    )
    all_students = dataset.rows("SELECT student_id FROM student")
    cluster_by_student = find_connected_components(
        [
            *all_students,
            *group_values_by_key(identity_keys).values(),
            *group_values_by_key(history_student_pairs).values(),
        ]
    )
    cluster_sizes = Counter(cluster_by_student.values())
    expected = [
        (student, cluster_id, cluster_sizes[cluster_id])
        for student, cluster_id in cluster_by_student.items()
    ]
    assert_same_rows(
        networks.student_identity_clusters(spark, dataset.folder), expected
    )


def test_classmate_distance(spark, dataset):
    students = [
        student for (student,) in dataset.rows("SELECT student_id FROM student")
    ]
    enrollments = dataset.rows(
        f"""SELECT DISTINCT course_id, group_id, year, semester, student_id
        FROM {DATED_GROUP_FACTS_SQL} JOIN student USING (student_id)"""
    )
    classes = group_values_by_key(enrollments).values()
    distances = {
        source: (0, source) for source in STANDARD_STUDENTS if source in students
    }
    previous_distances = None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for members in classes:
            if member_distances := [
                distances[member] for member in members if member in distances
            ]:
                hops, source = min(member_distances)
                candidate = (hops + 1, source)
                distances.update(
                    {
                        member: min(distances.get(member, candidate), candidate)
                        for member in members
                    }
                )
    expected = [
        (student, *distances.get(student, (None, None))) for student in students
    ]
    assert_same_rows(networks.classmate_distance(spark, dataset.folder), expected)


def test_course_flow_rank(spark, dataset):
    enrollments = dataset.rows(
        f"""SELECT DISTINCT academic_history_id, year, semester, course_id
        FROM {DATED_GROUP_FACTS_SQL} WHERE academic_history_id IS NOT NULL"""
    )
    course_index = {
        course: index for index, course in enumerate({row[-1] for row in enrollments})
    }
    weights = np.zeros((len(course_index), len(course_index)))
    for (term_key, courses), (next_term_key, next_courses) in pairwise(
        sorted(group_values_by_key(enrollments).items())
    ):
        if term_key[0] == next_term_key[0]:
            for source, target in product(courses, next_courses):
                weights[course_index[source], course_index[target]] += source != target
    out_weights = weights.sum(axis=1)
    scores = uniform = np.ones(len(course_index)) / max(len(course_index), 1)
    for _ in range(300):
        contributions = 0.85 * (scores / np.maximum(out_weights, 1)) @ weights
        scores = contributions + (1 - contributions.sum()) * uniform
    expected = zip(course_index, map(int, out_weights), scores.tolist())
    assert_same_rows(networks.course_flow_rank(spark, dataset.folder), expected)


def test_frequent_bundles(spark, dataset):
    enrollments = dataset.rows(
        f"""SELECT DISTINCT academic_history_id, year, semester, course_id
        FROM {DATED_FACTS_SQL} WHERE academic_history_id IS NOT NULL AND course_id IS NOT NULL"""
    )
    baskets = group_values_by_key(enrollments).values()
    support_counts = defaultdict(int)
    for basket in baskets:
        for size in range(2, len(basket) + 1):
            for itemset in combinations(sorted(basket), size):
                support_counts[itemset] += 1
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / len(baskets))
        for itemset, count in support_counts.items()
        if count >= 5 and count * 200 >= len(baskets)
    ]
    assert_same_rows(reports.frequent_course_bundles(spark, dataset.folder), expected)
