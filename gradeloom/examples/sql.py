"""DuckDB reference queries that give the expected output of the examples."""

from gradeloom.jobs.documents.sql import COURSE_DOCUMENTS
from gradeloom.jobs.wide.sql import LONG_GRADES, UPSERTED_CELLS
from gradeloom.plans.sql import KEY, STUDENT_KEY, DOCUMENT_KEY, WIDE_PLANS

_FACT_DATE_JOIN = "grades_fact JOIN date_dim ON date_id = grade_date_id"
_LABEL = "'grades_' || course_id || '_' || lower(replace(sia_code, '-', '_'))"
_ALL_LABELS = f"SELECT DISTINCT {_LABEL} FROM course_group WHERE sia_code IS NOT NULL ORDER BY ALL"
_GROUP_TERMS = f"SELECT course_id, group_id, year, semester, count(*) AS attempts FROM {_FACT_DATE_JOIN} GROUP BY ALL"

ALL_FACTS = "SELECT * FROM grades_fact"

WIDE_COLUMNS = f"""
SELECT unnest(['program_id', 'student_id', 'academic_history_id', 'group_id']) AS column_name,
       'bigint' AS data_type
UNION ALL SELECT unnest(['year', 'semester']), 'int'
UNION ALL SELECT *, 'float' FROM ({_ALL_LABELS})
"""

STORED_CELLS = f"WITH {WIDE_PLANS} SELECT * FROM stored"

STORED_STUDENT_CELLS = f"WITH {WIDE_PLANS} SELECT * FROM stored_by_student"

STUDENT_TABLE = (
    f"PIVOT ({STORED_STUDENT_CELLS}) ON label IN ({_ALL_LABELS}) USING max(grade)"
)

ALL_COURSE_COLUMNS = (
    f"PIVOT ({STORED_CELLS}) ON label IN ({_ALL_LABELS}) USING max(grade)"
)

UPSERTED_STUDENT_CELLS = f"""
SELECT {STUDENT_KEY}, group_id, label, grade FROM ({UPSERTED_CELLS}) WHERE table_name = 'grades_fact_student'
"""

HISTORY_LINES = (
    "SELECT to_json(academic_history)::VARCHAR AS line FROM academic_history"
)

RENAMED_HISTORIES = "SELECT academic_history_id AS history_id, status AS history_status FROM academic_history"

GRADES_WITH_LONG_KEYS = f"""
SELECT * REPLACE (year::BIGINT AS year, semester::BIGINT AS semester) FROM ({LONG_GRADES})
WHERE program_id IS NOT NULL AND student_id IS NOT NULL AND academic_history_id IS NOT NULL
"""

COMPLETE_STUDENTS = "SELECT * FROM student WHERE name || nationality || gender || country || city IS NOT NULL"

FACTS_WITH_TERMS = (
    f"SELECT grade_date_id, * EXCLUDE (grade_date_id, date_id) FROM {_FACT_DATE_JOIN}"
)

FACTS_WITH_GROUPS = """
SELECT course_id, group_id, * EXCLUDE (course_id, group_id)
FROM grades_fact JOIN course_group USING (course_id, group_id)
"""

COURSE_CODES = "SELECT course_id, sia_code FROM course_group GROUP BY ALL"

SANITIZED_CODES = """
SELECT course_id, group_id, lower(replace(sia_code, '-', '_')) AS identifier FROM course_group
"""

GROUP_LABELS = f"SELECT course_id, group_id, {_LABEL} AS label FROM course_group"

BIRTHDATES_AS_TEXT = (
    "SELECT student_id, strftime(birthdate, '%Y-%m-%d') AS birthdate FROM student"
)

FIRST_ATTEMPTS = f"""
SELECT * FROM grades_fact QUALIFY row_number() OVER (
    PARTITION BY {DOCUMENT_KEY} ORDER BY grade_date_id, group_id, professor_id, grade, approved, program_id
) = 1
"""

COURSE_ATTRIBUTES = f"SELECT * EXCLUDE (groups) FROM ({COURSE_DOCUMENTS})"

ATTEMPTS_BY_SEMESTER = f"""
SELECT student_id, year, nullif(count(*) FILTER (semester = 1), 0) AS semester_1,
       nullif(count(*) FILTER (semester = 2), 0) AS semester_2
FROM {_FACT_DATE_JOIN} GROUP BY ALL
"""

FILLED_COLUMNS = f"""
SELECT {KEY}, string_agg(label, ',' ORDER BY label) AS labels FROM ({STORED_CELLS}) GROUP BY ALL
"""

STUDENT_TERM_CELLS = f"""
WITH {WIDE_PLANS}
SELECT {STUDENT_KEY}, label, max(grade) AS grade, max(group_id) AS group_id FROM cells GROUP BY ALL
"""

PROGRAM_YEAR_AVERAGES = f"""
SELECT program_id, year,
       avg(grade) FILTER (label = 'grades_46_2025972') AS avg_grades_46_2025972,
       avg(grade) FILTER (label = 'grades_29_1000048_b') AS avg_grades_29_1000048_b,
       avg(grade) FILTER (label = 'grades_10_1000005_b') AS avg_grades_10_1000005_b
FROM ({STORED_CELLS}) GROUP BY ALL
"""

GROUP_RECORDS = """
SELECT to_json(struct_pack(
    course_id, group_id, hours := struct_pack(am := hourly_intensity_am, pm := hourly_intensity_pm)
))::VARCHAR AS record
FROM course_group
"""

TERMS_PER_GROUP = f"""
SELECT course_id, group_id,
       to_json(list(struct_pack(year, semester, attempts) ORDER BY year, semester))::VARCHAR AS terms
FROM ({_GROUP_TERMS}) GROUP BY ALL
"""

YEARS_PER_GROUP = f"""
SELECT course_id, group_id, to_json(list(struct_pack(year, semesters) ORDER BY year))::VARCHAR AS years
FROM (
    SELECT course_id, group_id, year, list(struct_pack(semester, attempts) ORDER BY semester) AS semesters
    FROM ({_GROUP_TERMS}) GROUP BY ALL
)
GROUP BY ALL
"""
