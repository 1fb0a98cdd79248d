"""Test that estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from gradeloom.jobs import estimates
from gradeloom.jobs.documents.sql import GRADE_DOCUMENTS
from gradeloom.sources.versioned import VersionedTable
from tests.support import DATED_FACTS_SQL, collect_sorted_rows


def is_within_rank_error(value, sorted_values, quantile, relative_error, slack=0):
    """Return whether ``value`` occurs in ``sorted_values`` within the allowed rank error of ``quantile``."""
    min_rank = bisect_left(sorted_values, value - slack)
    max_rank = bisect_right(sorted_values, value + slack)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank < max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_distinct_students(spark, dataset):
    exact = dataset.rows(
        f"""SELECT ['course_year', 'course', 'year', 'all'][grouping(course_id, year) + 1], course_id, year,
                   count(*), count(DISTINCT student_id)
        FROM (FROM {DATED_FACTS_SQL} WHERE student_id IS NOT NULL AND course_id IS NOT NULL)
        GROUP BY CUBE (course_id, year) HAVING count(*) > 0"""
    )
    actual = collect_sorted_rows(
        estimates.approx_distinct_students(spark, dataset.folder)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(actual, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_stored_sketches_can_be_reaggregated(spark, typical, tmp_path):
    estimates.approx_distinct_students(spark, typical.folder, tmp_path)
    sketches_df = (
        VersionedTable(spark, tmp_path / "student_sketches")
        .read()
        .filter("year >= 2020")
    )
    estimate = sketches_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("students"))
    ).first()[0]
    [(exact_count,)] = typical.rows(
        f"SELECT count(DISTINCT student_id) FROM {DATED_FACTS_SQL} WHERE year >= 2020"
    )
    assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_grade_quantiles(spark, dataset):
    means = defaultdict(list)
    for program_id, mean in dataset.rows(
        """SELECT h.program_id, avg(grade)
        FROM (SELECT DISTINCT * FROM grades_fact) JOIN academic_history h USING (academic_history_id)
        WHERE grade BETWEEN 0 AND 5 AND h.program_id IS NOT NULL GROUP BY academic_history_id, h.program_id"""
    ):
        means[program_id].append(mean)
    actual = collect_sorted_rows(
        estimates.approx_grade_quantiles(spark, dataset.folder)
    )
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:3] for row in actual] == [
        (key, p, len(means[key])) for key in means for p in percentiles
    ]
    for program_id, percentile, _, cutoff in actual:
        assert is_within_rank_error(
            cutoff, sorted(means[program_id]), percentile / 100, 0.01, slack=1e-9
        )
    assert actual == sorted(actual, key=lambda row: (row[0], row[-1]))


def test_hot_keys(spark, dataset):
    [(fact_count,)] = dataset.rows("SELECT count(*) FROM grades_fact")
    key_counts_sql = "SELECT name, value, count(*) FROM (UNPIVOT grades_fact ON COLUMNS('_id$')) GROUP BY ALL"
    exact = {
        (name, value): count for name, value, count in dataset.rows(key_counts_sql)
    }
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_hot_keys(spark, dataset.folder))
    }
    assert {key for key, count in exact.items() if count >= 0.005 * fact_count} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert exact[key] >= 0.004 * fact_count
        assert abs(estimate - exact[key]) <= 0.001 * fact_count


def test_shard_boundaries(spark, dataset):
    student_ids = [
        student_id
        for (student_id,) in dataset.rows(f"SELECT student_id FROM ({GRADE_DOCUMENTS})")
    ]
    actual = collect_sorted_rows(
        estimates.approx_shard_boundaries(spark, dataset.folder)
    )
    assert [row[0] for row in actual] == (list(range(1, 30)) if student_ids else [])
    for boundary_number, student_id, total in actual:
        assert total == len(student_ids)
        assert is_within_rank_error(
            student_id, student_ids, boundary_number / 30, 0.002
        )
    assert actual == sorted(actual, key=lambda row: row[1])
