"""DuckDB reference queries for the dimension change jobs."""

from gradeloom.plans.sql import (
    DOCUMENT_FIELDS,
    DOCUMENT_PLANS,
    KEY,
    STUDENT_KEY,
    DOCUMENT_KEY,
    WIDE_PLANS,
)

_KEYS = {
    "student": "student_id",
    "academic_history": "academic_history_id",
    "course_group": "course_id, group_id",
}
_CHANGED_DIMENSIONS = ",".join(f"""
new_{table} AS (
    SELECT * EXCLUDE (change_id, posted_at) FROM (FROM {table} UNION ALL BY NAME FROM {table}_changes)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY posted_at DESC NULLS LAST, change_id DESC) = 1
)""" for table, key in _KEYS.items())
_DIFFERENCES = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in DOCUMENT_FIELDS.replace(",", " ").split()
)
_FACT_COLUMNS = "student_id, academic_history_id, program_id, course_id, group_id, professor_id, grade_date_id, grade, approved"

REFRESHED_ATTRIBUTES = f"""
WITH {DOCUMENT_PLANS}, {_CHANGED_DIMENSIONS},
refreshed AS (
    SELECT student_id, s.name, s.birthdate::VARCHAR AS birthdate, s.nationality, s.gender, s.country, s.city,
           academic_history_id, h.program_id, start_date::VARCHAR AS history_start_date,
           end_date::VARCHAR AS history_end_date, status AS history_status, g.name AS course_name, course_id,
           group_id, g.group_number, professor_id, g.credits, grade, approved
    FROM grade_documents JOIN new_student s USING (student_id)
    JOIN new_academic_history h USING (academic_history_id) JOIN new_course_group g USING (course_id, group_id)
)
SELECT a.*, concat_ws(',', {_DIFFERENCES}) AS changed_fields,
       a.name || a.nationality || a.gender || a.country || a.city IS NOT NULL AS nested
FROM refreshed a JOIN grade_documents b USING ({DOCUMENT_KEY})
"""

RELABELLED_COLUMNS = f"""
WITH {WIDE_PLANS}, {_CHANGED_DIMENSIONS},
placed AS (
    SELECT {KEY}, grade, unnest([false, true]) AS is_after,
           unnest([label, coalesce('grades_' || course_id || '_' || lower(replace(sia_code, '-', '_')), label)])
           AS held_in
    FROM loadable_facts JOIN new_course_group USING (course_id, group_id) WHERE grade IS NOT NULL
),
table_cells AS (
    SELECT table_name, {STUDENT_KEY}, if(table_name = 'grades_fact_student', 0, group_id) AS keyed_group,
           is_after, held_in AS label, max(grade)::FLOAT AS grade
    FROM (SELECT unnest(['grades_fact_v1', 'grades_fact_v2', 'grades_fact_student']) AS table_name, * FROM placed)
    GROUP BY ALL
)
SELECT table_name, year, semester, label, count(*) FILTER (NOT is_after) AS cells_before,
       count(*) FILTER (is_after) AS cells_after, coalesce(sum(grade) FILTER (is_after), 0) AS grade_sum_after
FROM table_cells GROUP BY ALL
"""


def _build_rejection_reasons_sql(prefix: str) -> str:
    """Build a SQL list of a fact's wide table and document rejection reasons, using the prefixed dimensions."""
    group_subquery = f"FROM {prefix}course_group g WHERE g.course_id = f.course_id AND g.group_id = f.group_id"
    return f"""[
        CASE WHEN year IS NULL THEN 'no_date' WHEN NOT EXISTS ({group_subquery}) THEN 'no_group'
             WHEN program_id IS NULL OR student_id IS NULL OR academic_history_id IS NULL THEN 'null_key'
             WHEN EXISTS ({group_subquery} AND sia_code IS NULL) THEN 'null_code' END,
        CASE WHEN NOT EXISTS (FROM {prefix}student s WHERE s.student_id = f.student_id) THEN 'no_student'
             WHEN NOT EXISTS (FROM {prefix}academic_history h WHERE h.academic_history_id = f.academic_history_id)
             THEN 'no_history' WHEN NOT EXISTS ({group_subquery}) THEN 'no_group' END
    ]"""


REPLAYED_FACTS = f"""
WITH {_CHANGED_DIMENSIONS},
reasons AS (
    SELECT f.*, year, semester, {_build_rejection_reasons_sql("")} AS earlier, {_build_rejection_reasons_sql("new_")} AS later
    FROM grades_fact f LEFT JOIN date_dim ON date_id = grade_date_id
),
judged AS (
    SELECT *, unnest(['wide', 'documents']) AS target, unnest(earlier) AS reason_before, unnest(later) AS reason_after
    FROM reasons
)
SELECT target, {_FACT_COLUMNS}, reason_before, reason_after, CASE
    WHEN reason_after IS NOT NULL THEN NULL
    WHEN target = 'wide' THEN (max(grade) OVER (PARTITION BY target, reason_after, {KEY}, course_id))::FLOAT::DOUBLE
    ELSE first_value(grade) OVER (
        PARTITION BY target, reason_after, {DOCUMENT_KEY} ORDER BY grade_date_id, group_id, professor_id, grade, approved
    )
END AS stored_grade
FROM judged QUALIFY reason_before IS NOT NULL
"""
