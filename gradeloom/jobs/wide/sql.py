"""DuckDB reference queries for the expected results of the wide-table jobs."""

from gradeloom.plans.sql import KEY, STUDENT_KEY, WIDE_PLANS

_LABELS = ("grades_46_2025972", "grades_29_1000048_b", "grades_10_1000005_b")
_AVERAGES = ", ".join(
    f"coalesce(avg(grade) FILTER (label = '{label}'), 0) AS avg_{label}"
    for label in _LABELS
)
_SUM_OF_AVERAGES = " + ".join(f"avg_{label}" for label in _LABELS)

MIGRATED_CELLS = f"""
WITH {WIDE_PLANS}
SELECT unnest(['grades_fact_v1', 'grades_fact_v2']) AS table_name, * FROM stored
UNION ALL BY NAME SELECT 'grades_fact_student' AS table_name, * FROM stored_by_student
"""

UPSERTED_CELLS = f"""
WITH {WIDE_PLANS},
student_loads AS (
    SELECT {STUDENT_KEY}, label, batch_no, max(grade) AS grade FROM load_cells GROUP BY ALL
),
student_groups AS (
    SELECT {STUDENT_KEY}, first(group_id ORDER BY batch_no DESC, group_id DESC) AS group_id
    FROM load_cells GROUP BY {STUDENT_KEY}
),
upserted AS (
    SELECT unnest(['grades_fact_v1', 'grades_fact_v2']) AS table_name, *
    FROM (SELECT {KEY}, label, arg_max(grade, batch_no) AS grade FROM load_cells GROUP BY ALL)
    UNION ALL
    SELECT 'grades_fact_student', {KEY}, label, arg_max(grade, batch_no)
    FROM student_loads JOIN student_groups USING ({STUDENT_KEY}) GROUP BY ALL
)
SELECT DISTINCT table_name, {KEY}, if(grade IS NULL, '', label) AS label, grade FROM upserted
QUALIFY grade IS NOT NULL OR count(grade) OVER (PARTITION BY table_name, {KEY}) = 0
"""

LOAD_LEDGER = f"""
WITH {WIDE_PLANS},
steps AS (
    SELECT unnest(['grades_fact_v1', 'grades_fact_v2', 'grades_fact_student']) AS table_name, *
    FROM (
        SELECT up_to, (row_number() OVER (ORDER BY up_to) - 1)::INT AS load_no
        FROM (SELECT -4294967296 AS up_to UNION SELECT batch_no FROM grade_updates)
    )
),
cells_then AS (
    SELECT table_name, load_no, {STUDENT_KEY},
           if(table_name = 'grades_fact_student', 0, group_id) AS keyed_group, label,
           bool_or(batch_no = up_to) AS written,
           first(grade ORDER BY batch_no DESC, grade DESC) FILTER (grade IS NOT NULL) AS cell
    FROM steps JOIN load_cells ON batch_no <= up_to GROUP BY ALL
),
rows_then AS (
    SELECT table_name, load_no, bool_or(written) AS written, count(cell) AS filled, sum(cell) AS total
    FROM cells_then GROUP BY table_name, load_no, {STUDENT_KEY}, keyed_group
)
SELECT table_name, load_no, count(*) FILTER (written) AS rows_written, count(filled) AS rows_after,
       coalesce(sum(filled), 0)::BIGINT AS cells_after, coalesce(sum(total), 0) AS grade_sum_after
FROM steps LEFT JOIN rows_then USING (table_name, load_no) GROUP BY ALL
"""

PUBLISHED_WIDE_ROWS = f"""
WITH {WIDE_PLANS}
SELECT unnest(['grades_fact_v1', 'grades_fact_v2']) AS name, 'folder' AS target,
       (SELECT count(DISTINCT ({KEY})) FROM cells) AS rows_published
UNION ALL SELECT 'grades_fact_student', 'folder', count(DISTINCT ({STUDENT_KEY})) FROM cells
"""

LONG_GRADES = f"""
SELECT {KEY}, course_id, sia_code, grade
FROM grades_fact JOIN date_dim ON date_id = grade_date_id JOIN course_group USING (course_id, group_id)
"""

STUDENT_LOOKUP = f"""
WITH {WIDE_PLANS}
SELECT * FROM stored_by_student WHERE student_id IN (2, 6, 8, 10, 15, 20, 25, 30, 55)
"""

TERM_LOOKUP = f"""
WITH {WIDE_PLANS} SELECT * FROM stored WHERE year IN (2008, 2010, 2021, 2022) AND semester = 1
"""

STUDENT_AVERAGES = f"""
WITH {WIDE_PLANS}
SELECT student_id, program_id, {_AVERAGES}
FROM student_cells GROUP BY student_id, academic_history_id, program_id
"""

TERM_AVERAGES = (
    f"WITH {WIDE_PLANS} SELECT year, semester, {_AVERAGES} FROM cells GROUP BY ALL"
)

PROGRAM_AVERAGES = f"""
WITH {WIDE_PLANS},
programs AS (SELECT program_id, count(DISTINCT ({KEY})) AS wide_rows FROM cells GROUP BY program_id),
grid AS (SELECT * FROM programs, (SELECT DISTINCT label FROM labelled_groups))
SELECT program_id, label, count(grade) AS cell_count, avg(grade) AS avg_grade,
       count(grade) / wide_rows AS fill_rate
FROM grid LEFT JOIN cells USING (program_id, label) GROUP BY program_id, label, wide_rows
"""

STATEMENT_SIZES = f"""
SELECT 'lookup_students' AS statement, count(DISTINCT ({KEY})) AS result_rows,
       coalesce(sum(grade), 0) AS value_sum
FROM ({STUDENT_LOOKUP})
UNION ALL
SELECT 'lookup_terms', count(DISTINCT ({KEY})), coalesce(sum(grade), 0) FROM ({TERM_LOOKUP})
UNION ALL
SELECT 'avg_by_student', count(*), coalesce(sum({_SUM_OF_AVERAGES}), 0) FROM ({STUDENT_AVERAGES})
UNION ALL
SELECT 'avg_by_term', count(*), coalesce(sum({_SUM_OF_AVERAGES}), 0) FROM ({TERM_AVERAGES})
"""

COLUMN_CATALOG = f"""
WITH {WIDE_PLANS}
SELECT label, (6 + row_number() OVER (ORDER BY label))::INT AS column_no, course_id,
       min(sia_code) AS sia_code, count(DISTINCT sia_code)::INT AS spellings, count(*) AS group_count
FROM labelled_groups GROUP BY label, course_id
"""

DUPLICATE_CELLS = f"""
WITH {WIDE_PLANS}
SELECT {KEY}, label, count(*) AS fact_count, count(DISTINCT grade) AS distinct_grades,
       min(grade) AS min_grade, max(grade) AS max_grade
FROM loadable_facts GROUP BY ALL HAVING count(*) > 1
"""

REJECTED_FACTS = """
SELECT f.*, CASE
    WHEN date_id IS NULL THEN 'no_date'
    WHEN g.group_id IS NULL THEN 'no_group'
    WHEN program_id IS NULL OR student_id IS NULL OR academic_history_id IS NULL THEN 'null_key'
    WHEN sia_code IS NULL THEN 'null_code'
END AS reason
FROM grades_fact f LEFT JOIN date_dim ON date_id = grade_date_id
LEFT JOIN course_group g ON g.course_id = f.course_id AND g.group_id = f.group_id
WHERE reason IS NOT NULL
"""

SELECTED_COURSE_COLUMNS = f"""
WITH {WIDE_PLANS}
SELECT {KEY}, {", ".join(f"max(grade) FILTER (label = '{label}') AS {label}" for label in _LABELS)}
FROM cells GROUP BY ALL
"""

SPARSE_ROWS = f"""
WITH {WIDE_PLANS}
SELECT {STUDENT_KEY}, group_id, count(grade)::INT AS cell_count, coalesce(
    string_agg(label || '=' || round(grade::DOUBLE * 100)::HUGEINT, ',' ORDER BY label), ''
) AS cells
FROM student_cells GROUP BY ALL
"""

LAST_WRITTEN_CELLS = f"""
WITH {WIDE_PLANS}
SELECT {STUDENT_KEY}, label, grade, group_id,
       count(*) OVER cell AS writes, max(grade) OVER cell AS greatest_grade
FROM cells WHERE grade IS NOT NULL
WINDOW cell AS (PARTITION BY {STUDENT_KEY}, label) QUALIFY group_id = max(group_id) OVER cell
"""

RELOADED_TERMS = f"""
WITH {WIDE_PLANS},
postings AS (
    SELECT {KEY}, label, grade::FLOAT AS posted_grade, true AS posted FROM loadable_updates
    QUALIFY row_number() OVER (PARTITION BY {KEY}, label ORDER BY posted_at DESC, update_id DESC) = 1
),
compared AS (
    SELECT {KEY}, posted, grade AS earlier, if(posted, posted_grade, grade) AS later
    FROM cells FULL JOIN postings USING ({KEY}, label)
)
SELECT year, semester, count(posted) > 0 AS reloaded, count(DISTINCT ({KEY})) AS row_count,
       count(later) AS cell_count, coalesce(sum(later), 0) AS grade_sum,
       count(earlier) FILTER (later IS NULL) AS cells_cleared
FROM compared GROUP BY year, semester
"""

WIDENED_COLUMNS = f"""
WITH {WIDE_PLANS}
SELECT label, bool_and(update_id IS NOT NULL) AS added,
       count(DISTINCT ({KEY})) FILTER (grade IS NOT NULL AND update_id IS NULL) AS cells_before,
       count(DISTINCT ({KEY})) FILTER (grade IS NOT NULL) AS cells_after,
       (SELECT count(DISTINCT ({KEY})) FROM loadable) - cells_after AS nulls_after
FROM loadable GROUP BY label
"""

CELL_CHANGES = f"""
WITH {WIDE_PLANS},
writes AS (
    SELECT *, lag(grade) OVER (PARTITION BY {KEY}, label ORDER BY batch_no) AS old_grade
    FROM load_cells WHERE grade IS NOT NULL
)
SELECT batch_no::INT AS batch_no, {KEY}, label,
       if(old_grade IS NULL, 'insert', 'update') AS change_type, old_grade, grade AS new_grade
FROM writes SEMI JOIN grade_updates USING (batch_no) WHERE grade IS DISTINCT FROM old_grade
"""

VALIDITY_PERIODS = f"""
WITH {WIDE_PLANS}
SELECT {KEY}, label, posted_at AS valid_from,
       lead(posted_at) OVER (PARTITION BY {KEY}, label ORDER BY posted_at, update_id) AS valid_to,
       grade::FLOAT AS grade, update_id
FROM loadable_updates QUALIFY valid_to IS DISTINCT FROM valid_from
"""

TERMS_AROUND_A_SWITCH = f"""
WITH {WIDE_PLANS},
seen AS (
    SELECT unnest(['grades_fact_v1', 'grades_fact_v2', 'grades_fact_student']) AS table_name, *
    FROM (SELECT 0 AS load_no, * FROM loadable_facts UNION ALL SELECT 1, * FROM loadable)
),
cells_seen AS (
    SELECT table_name, load_no, {STUDENT_KEY}, label,
           if(table_name = 'grades_fact_student', 0, group_id) AS keyed_group,
           coalesce(max(grade) FILTER (update_id IS NOT NULL), max(grade))::FLOAT AS cell
    FROM seen GROUP BY ALL
)
SELECT if(load_no = 0, 'failed', 'retried') AS phase, table_name, year, semester, load_no,
       count(DISTINCT ({STUDENT_KEY}, keyed_group)) AS row_count, count(cell) AS cell_count,
       coalesce(sum(cell), 0) AS grade_sum
FROM cells_seen GROUP BY ALL
"""

BATCH_RECEIPTS = f"""
WITH {WIDE_PLANS},
numbered AS (
    SELECT row_number() OVER (ORDER BY {KEY}) AS row_no, concat_ws(',', {KEY}) AS key,
           count(grade) AS filled, sum(grade) AS total
    FROM cells GROUP BY {KEY}
),
batches AS (
    SELECT (row_no - 1) // 200 + 1 AS batch_no, count(*) AS inserts, sum(filled)::BIGINT AS cell_count,
           coalesce(sum(total), 0) AS grade_sum, arg_min(key, row_no) AS first_key, arg_max(key, row_no) AS last_key
    FROM numbered GROUP BY ALL
)
SELECT batch_no, unnest(['grades_fact_v1', 'grades_fact_v2', 'grades_fact_student']) AS table_name,
       * EXCLUDE (batch_no)
FROM batches
"""
