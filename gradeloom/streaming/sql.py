"""Reference DuckDB SQL for the streaming jobs' results after the entire feed is processed."""

from gradeloom.plans.sql import DOCUMENT_FIELDS, DOCUMENT_PLANS, KEY, WIDE_PLANS

_DISTINCT_UPDATES = "(SELECT DISTINCT * FROM grade_updates)"

LATEST_POSTED_CELLS = f"""
WITH {WIDE_PLANS}
SELECT {KEY}, label, grade::FLOAT AS grade, update_id FROM loadable_updates WHERE grade IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {KEY}, label ORDER BY posted_at DESC, update_id DESC) = 1
"""

CURRENT_TERM_AVERAGES = f"""
WITH {WIDE_PLANS}
SELECT year, semester, label, count(*) AS cell_count, count(update_id) AS updated_cells,
       avg(coalesce(posted.grade, cells.grade)) AS avg_grade
FROM cells FULL JOIN ({LATEST_POSTED_CELLS}) posted USING ({KEY}, label)
WHERE coalesce(posted.grade, cells.grade) IS NOT NULL GROUP BY ALL
"""

POSTED_DOCUMENTS = f"""
WITH {DOCUMENT_PLANS} SELECT update_id, {DOCUMENT_FIELDS} FROM denormalised WHERE update_id IS NOT NULL
"""

DAILY_FIGURES = f"""
SELECT make_timestamp(epoch_us(posted_at))::DATE AS posted_day, program_id, count(*) AS postings,
       count(*) FILTER (NOT approved) AS failed, count(*) - count(grade) AS ungraded,
       avg(grade) AS mean_grade
FROM {_DISTINCT_UPDATES} WHERE program_id IS NOT NULL GROUP BY ALL
"""

GRADING_SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch_us(posted_at) - lag(epoch_us(posted_at)) OVER (
        PARTITION BY professor_id ORDER BY posted_at
    ) > 1800000000 AS opens
    FROM {_DISTINCT_UPDATES} WHERE professor_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY professor_id ORDER BY posted_at) AS sitting
    FROM gaps
)
SELECT professor_id, min(posted_at) AS first_posted, max(posted_at) AS last_posted,
       count(*) AS postings, count(*) FILTER (NOT approved) AS failed
FROM numbered GROUP BY professor_id, sitting
"""

REVERSED_VERDICTS = f"""
SELECT a.update_id AS earlier_update_id, b.update_id AS later_update_id, student_id, course_id,
       a.grade AS earlier_grade, b.grade AS later_grade, b.approved AS now_approved
FROM {_DISTINCT_UPDATES} a JOIN {_DISTINCT_UPDATES} b
USING (student_id, academic_history_id, course_id, grade_date_id)
WHERE a.approved != b.approved AND (a.posted_at, a.update_id) < (b.posted_at, b.update_id)
AND epoch_us(b.posted_at) - epoch_us(a.posted_at) <= 168 * 3600000000
"""
