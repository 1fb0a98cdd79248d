"""DuckDB reference queries for the audit jobs."""

from gradeloom.plans.sql import (
    DOCUMENT_PLANS,
    KEY,
    NESTED_STUDENTS,
    STUDENT_KEY,
    DOCUMENT_KEY,
    WIDE_PLANS,
)

INTEGRITY_CHECKS = """
WITH of_facts AS (
    SELECT count(*) AS rows_checked,
           count(*) - count(s.student_id) AS no_student,
           count(*) - count(h.academic_history_id) AS no_history,
           count(*) - count(g.group_id) AS no_group,
           count(*) - count(d.date_id) AS no_date,
           count(*) - count(t.professor_id) AS no_professor,
           count(*) - count(p.program_id) AS no_program,
           count(*) FILTER (f.program_id != h.program_id) AS program_mismatch,
           count(*) FILTER (grade < 0 OR grade > 5) AS grade_range,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM grades_fact)) AS repeated_fact
    FROM grades_fact f
    LEFT JOIN student s ON s.student_id = f.student_id
    LEFT JOIN academic_history h ON h.academic_history_id = f.academic_history_id
    LEFT JOIN course_group g ON g.course_id = f.course_id AND g.group_id = f.group_id
    LEFT JOIN date_dim d ON d.date_id = f.grade_date_id
    LEFT JOIN professor t ON t.professor_id = f.professor_id
    LEFT JOIN study_program p ON p.program_id = f.program_id
),
of_histories AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (owners > 1) AS shared_history,
           count(*) FILTER (owners IS NULL) AS unused_history,
           count(*) FILTER (end_date < start_date) AS end_before_start
    FROM academic_history LEFT JOIN (
        SELECT academic_history_id, count(DISTINCT student_id) AS owners FROM grades_fact GROUP BY ALL
    ) USING (academic_history_id)
)
SELECT check_name, violations, rows_checked FROM (
    UNPIVOT (FROM of_facts UNION ALL BY NAME FROM of_histories)
    ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations
)
"""

ATTRIBUTE_CONFLICTS = """
WITH stated AS (
    SELECT course_id, group_id, unnest(['sia_code', 'name', 'credits', 'hourly_intensity']) AS attribute,
           unnest([sia_code, name, credits::VARCHAR, hourly_intensity::VARCHAR]) AS value
    FROM course_group
),
headed AS (
    SELECT *, first_value(value) OVER (PARTITION BY course_id, attribute ORDER BY group_id) AS header_value
    FROM stated
)
SELECT course_id, attribute, count(DISTINCT [value]) AS variants, header_value,
       count(*) FILTER (value IS DISTINCT FROM header_value) AS differing_groups
FROM headed GROUP BY course_id, attribute, header_value HAVING variants > 1
"""

MIGRATION_DISAGREEMENTS = f"""
WITH {WIDE_PLANS}, {DOCUMENT_PLANS},
wide AS (
    SELECT {DOCUMENT_KEY}, max(grade) AS wide_grade, count(DISTINCT (year, semester)) AS terms
    FROM loadable_facts GROUP BY ALL
)
SELECT {DOCUMENT_KEY}, CASE
    WHEN group_id IS NULL THEN 'only_wide'
    WHEN terms IS NULL THEN 'only_document'
    WHEN grade IS DISTINCT FROM wide_grade THEN 'grade_differs'
END AS problem, grade AS document_grade, wide_grade, coalesce(terms, 0) AS wide_terms
FROM grade_documents FULL JOIN wide USING ({DOCUMENT_KEY}) WHERE problem IS NOT NULL
"""

PARTITION_SIZES = f"""
WITH {WIDE_PLANS},
sizes AS (
    SELECT 'grades_fact_v1' AS table_name, [program_id] AS key, count(DISTINCT ({KEY})) AS size
    FROM cells GROUP BY program_id
    UNION ALL
    SELECT 'grades_fact_v2', [year, semester], count(DISTINCT ({KEY})) FROM cells GROUP BY year, semester
    UNION ALL
    SELECT 'grades_fact_student', [student_id], count(DISTINCT ({STUDENT_KEY}))
    FROM cells GROUP BY student_id
)
SELECT table_name, count(*) AS partition_count, sum(size)::BIGINT AS row_count,
       list(size ORDER BY size)[(count(*) + 1) // 2] AS median_rows,
       list(size ORDER BY size)[(99 * count(*) + 99) // 100] AS p99_rows, max(size) AS max_rows,
       first(array_to_string(key, '-') ORDER BY size DESC, key) AS largest_key
FROM sizes GROUP BY table_name
"""

SHARD_KEY_RATINGS = f"""
WITH {DOCUMENT_PLANS},
fields AS (
    SELECT unnest(
        ['student_id', 'academic_history_id', 'program_id', 'course_id', 'group_id', 'professor_id']
    ) AS field_name
),
counts AS (
    SELECT field_name, value, count(*) AS n
    FROM (UNPIVOT grade_documents ON COLUMNS('_id$') INTO NAME field_name VALUE value) GROUP BY ALL
)
SELECT field_name, count(value) AS distinct_values,
       (SELECT count(*) FROM grade_documents) - coalesce(sum(n), 0)::BIGINT AS null_documents,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_documents,
       max(n) / (SELECT count(*) FROM grade_documents) AS top_share
FROM fields LEFT JOIN counts USING (field_name) GROUP BY field_name
"""

LARGEST_DOCUMENTS = f"""
WITH {DOCUMENT_PLANS}, records AS (FROM grade_documents), {NESTED_STUDENTS},
sized AS (SELECT student_id, strlen(to_json(nested_students)::VARCHAR) AS size_bytes FROM nested_students)
SELECT student_id, (row_number() OVER (ORDER BY size_bytes DESC, student_id))::INT AS size_rank,
       size_bytes, count(*) AS grade_records
FROM sized JOIN records USING (student_id) GROUP BY student_id, size_bytes QUALIFY size_rank <= 100
"""

FEED_LATENESS = """
WITH marked AS (
    SELECT *, (SELECT max(posted_at) FROM grade_updates e WHERE e.batch_no < u.batch_no) AS mark
    FROM grade_updates u
)
SELECT batch_no, count(*) AS delivered, count(DISTINCT update_id) AS updates,
       min(posted_at) AS first_posted, max(posted_at) AS last_posted,
       count(DISTINCT update_id) FILTER (posted_at < mark) AS late_updates,
       coalesce(max(epoch_us(mark) - epoch_us(posted_at)) FILTER (posted_at < mark), 0) // 1000000
           AS max_late_seconds
FROM marked GROUP BY batch_no
"""

MISSING_KEYS = """
WITH r AS (SELECT * FROM grades_fact UNION ALL BY NAME SELECT * FROM grade_updates),
dangling(dimension, missing_key, update_id) AS (
    SELECT 'student', student_id::VARCHAR, update_id FROM r ANTI JOIN student USING (student_id)
    UNION ALL SELECT 'academic_history', academic_history_id, update_id
    FROM r ANTI JOIN academic_history USING (academic_history_id)
    UNION ALL SELECT 'course_group', course_id || '/' || group_id, update_id
    FROM r ANTI JOIN course_group USING (course_id, group_id)
    UNION ALL SELECT 'date_dim', grade_date_id, update_id FROM r ANTI JOIN date_dim ON date_id = grade_date_id
    UNION ALL SELECT 'professor', professor_id, update_id FROM r ANTI JOIN professor USING (professor_id)
    UNION ALL SELECT 'study_program', program_id, update_id FROM r ANTI JOIN study_program USING (program_id)
)
SELECT dimension, missing_key, count(*) - count(update_id) AS facts, count(update_id) AS updates
FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL
"""

LAYOUT_SIZES = f"""
WITH {DOCUMENT_PLANS}, records AS (SELECT * FROM grade_documents), {NESTED_STUDENTS},
sizes(set_name, bytes, grades) AS (
    SELECT 'alt_grades', strlen(to_json(records)), 1 FROM records
    UNION ALL SELECT 'students', strlen(to_json(nested_students)),
                     list_sum([len(history.grades) FOR history IN academic_histories])
    FROM nested_students
)
SELECT set_name, count(bytes) AS documents, coalesce(sum(grades), 0)::BIGINT AS grade_records,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes, max(bytes) AS largest_bytes,
       sum(bytes) / sum(grades) AS bytes_per_grade
FROM (VALUES ('students'), ('alt_grades')) sets(set_name) LEFT JOIN sizes USING (set_name) GROUP BY set_name
"""

ATTEMPT_CHOICES = f"""
WITH {DOCUMENT_PLANS},
choices AS (
    SELECT course_id, count(*) AS tries, first(grade ORDER BY attempt_no) AS earliest,
           last(grade ORDER BY attempt_no) AS latest, max(grade) AS best,
           min(attempt_no) FILTER (approved) AS first_pass
    FROM attempts GROUP BY {DOCUMENT_KEY}
)
SELECT course_id, count(*) AS documents, count(*) FILTER (tries > 1) AS repeated,
       count(*) FILTER (first_pass > 1) AS passed_later,
       avg(earliest) AS mean_first, avg(latest) AS mean_last, avg(best) AS mean_best
FROM choices GROUP BY course_id
"""
