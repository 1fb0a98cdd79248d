"""Reference query for the schedule similarity job, in DuckDB SQL."""

SIMILAR_SCHEDULES = """
WITH attended AS (
    SELECT academic_history_id AS history, course_id, group_id,
           count(*) OVER (PARTITION BY academic_history_id) AS size
    FROM grades_fact JOIN course_group USING (course_id, group_id)
    GROUP BY academic_history_id, course_id, group_id QUALIFY size >= 10
)
SELECT a.history AS history_a, b.history AS history_b, count(*) AS shared_groups,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM attended a JOIN attended b USING (course_id, group_id) WHERE a.history < b.history
GROUP BY a.history, b.history, a.size, b.size HAVING similarity >= 0.6
"""
