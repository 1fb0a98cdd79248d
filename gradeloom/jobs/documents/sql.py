"""Reference queries for the document jobs, in DuckDB SQL."""

from gradeloom.plans.sql import DOCUMENT_PLANS, NESTED_STUDENTS, DOCUMENT_KEY

ATTEMPTS = f"WITH {DOCUMENT_PLANS} SELECT * FROM attempts"

GRADE_DOCUMENTS = f"WITH {DOCUMENT_PLANS} SELECT * FROM grade_documents"

GROUP_MATCHES = f"{GRADE_DOCUMENTS} WHERE group_id = 1298"

HISTORY_MATCHES = f"{GRADE_DOCUMENTS} WHERE academic_history_id IN (113, 134)"

MERGED_GRADE_DOCUMENTS = f"WITH {DOCUMENT_PLANS} SELECT * FROM merged_documents"

STUDENT_DOCUMENTS = f"""
WITH {DOCUMENT_PLANS}, records AS (FROM grade_documents), {NESTED_STUDENTS}
SELECT * REPLACE (to_json(academic_histories)::VARCHAR AS academic_histories) FROM nested_students
"""

REFRESHED_STUDENT_DOCUMENTS = f"""
WITH {DOCUMENT_PLANS}, records AS (FROM merged_documents), {NESTED_STUDENTS}
SELECT student_id, to_json(academic_histories)::VARCHAR AS academic_histories
FROM nested_students SEMI JOIN posted_documents USING (student_id)
"""

COURSE_DOCUMENTS = """
SELECT course_id, first(COLUMNS('^(sia_code|name|credits|hourly_intensity)$') ORDER BY group_id),
       to_json(list(
           struct_pack(group_id, group_number, seats, hourly_intensity_am, hourly_intensity_pm)
           ORDER BY group_id
       ))::VARCHAR AS groups
FROM course_group GROUP BY course_id
"""

PROFESSOR_DOCUMENTS = """
SELECT * REPLACE (
    birthdate::VARCHAR AS birthdate, entrance_date::VARCHAR AS entrance_date,
    retirement_date::VARCHAR AS retirement_date
)
FROM professor
"""

PROGRAM_DOCUMENTS = "SELECT * FROM study_program"

EXPORT_MANIFEST = f"""
WITH {DOCUMENT_PLANS}
SELECT 'alt_grades' AS set_name, count(*) AS documents, count(*) AS leaf_records,
       min(student_id) AS min_id, max(student_id) AS max_id
FROM grade_documents
UNION ALL
SELECT 'students', count(DISTINCT student_id), count(*), min(student_id), max(student_id)
FROM grade_documents WHERE name || nationality || gender || country || city IS NOT NULL
UNION ALL
SELECT 'courses', count(DISTINCT course_id), count(*), min(course_id), max(course_id) FROM course_group
UNION ALL
SELECT 'professors', count(*), count(*), min(professor_id), max(professor_id) FROM professor
UNION ALL
SELECT 'programs', count(*), count(*), min(program_id), max(program_id) FROM study_program
"""

PUBLISHED_DOCUMENTS = f"""
SELECT set_name AS name, 'folder' AS target, documents AS rows_published FROM ({EXPORT_MANIFEST})
"""

FILTER_SIZES = f"""
WITH {DOCUMENT_PLANS}
SELECT statement, count(student_id) AS documents, count(DISTINCT student_id) AS students,
       coalesce(sum(grade), 0) AS grade_sum
FROM (SELECT unnest(['group_1298', 'history_113', 'history_134']) AS statement)
LEFT JOIN grade_documents ON statement IN ('group_' || group_id, 'history_' || academic_history_id)
GROUP BY statement
"""

INCOMPLETE_STUDENTS = f"""
WITH {DOCUMENT_PLANS}
SELECT student_id, concat_ws(
    ',', if(name IS NULL, 'name', NULL), if(nationality IS NULL, 'nationality', NULL),
    if(gender IS NULL, 'gender', NULL), if(country IS NULL, 'country', NULL),
    if(city IS NULL, 'city', NULL)
) AS missing_fields, count(DISTINCT academic_history_id) AS histories, count(*) AS grade_records
FROM grade_documents WHERE missing_fields != '' GROUP BY ALL
"""

ROSTER_PAGES = f"""
WITH {DOCUMENT_PLANS},
paged AS (
    SELECT *, ceil(row_number() OVER (class ORDER BY student_id, academic_history_id) / 200)::INT AS page_no,
           ceil(count(*) OVER class / 200)::INT AS page_count
    FROM grade_documents WINDOW class AS (PARTITION BY course_id, group_id)
)
SELECT course_id, group_id, page_no, page_count, count(*)::INT AS entries, to_json(list(
    struct_pack(student_id, academic_history_id, grade, approved) ORDER BY student_id, academic_history_id
))::VARCHAR AS roster
FROM paged GROUP BY ALL
"""

TEACHING_RECORDS = """
WITH taught_groups AS (
    SELECT professor_id, year, semester, course_id, group_id, count(DISTINCT student_id) AS students,
           count(DISTINCT student_id) FILTER (approved) AS passed
    FROM grades_fact JOIN date_dim ON date_id = grade_date_id JOIN course_group USING (course_id, group_id)
    GROUP BY ALL
),
taught_terms AS (
    SELECT professor_id, year, semester,
           list(struct_pack(course_id, group_id, students, passed) ORDER BY course_id, group_id) AS groups
    FROM taught_groups GROUP BY ALL
)
SELECT professor_id, name, status, coalesce(to_json(
    list(struct_pack(year, semester, groups) ORDER BY year, semester) FILTER (year IS NOT NULL)
)::VARCHAR, '[]') AS terms
FROM professor LEFT JOIN taught_terms USING (professor_id) GROUP BY ALL
"""

FIELD_PATCHES = f"""
WITH {DOCUMENT_PLANS},
compared AS (
    SELECT {DOCUMENT_KEY}, to_json(stored) AS earlier, to_json(posted) AS later,
           unnest(json_keys(to_json(stored))) AS field_name
    FROM grade_documents stored JOIN posted_documents posted USING ({DOCUMENT_KEY})
)
SELECT {DOCUMENT_KEY}, field_name, earlier ->> field_name AS old_value, later ->> field_name AS new_value
FROM compared WHERE old_value IS DISTINCT FROM new_value
"""

HANDED_OVER_SETS = f"""
WITH {DOCUMENT_PLANS},
stages AS (SELECT unnest([1, 2, 3]) AS stage),
records AS (
    SELECT unnest([1, 2]) AS stage, * FROM grade_documents
    UNION ALL BY NAME SELECT 3 AS stage, * FROM merged_documents
),
figures AS (
    SELECT stage, 'alt_grades' AS set_name, count(student_id) AS documents, count(student_id) AS leaf_records,
           sum(grade) AS grade_sum
    FROM stages LEFT JOIN records USING (stage) GROUP BY stage
    UNION ALL
    SELECT stage, 'students', count(DISTINCT student_id), count(student_id), sum(grade)
    FROM stages LEFT JOIN (FROM records WHERE name || nationality || gender || country || city IS NOT NULL)
    USING (stage) GROUP BY stage
    UNION ALL
    SELECT unnest([1, 2, 3]), set_name, documents, leaf_records, NULL
    FROM ({EXPORT_MANIFEST}) WHERE set_name IN ('courses', 'professors', 'programs')
)
SELECT stage, set_name, set_name || '.json' AS path, documents, documents AS manifest_documents, leaf_records,
       coalesce(grade_sum, 0) AS grade_sum
FROM figures
"""
