"""Reference DuckDB SQL for the shared plans, written independently of the Spark code.

Each ``sql`` module defines the expected output of the jobs in its package; the tests compare the two.
"""

KEY = "program_id, student_id, academic_history_id, year, semester, group_id"
STUDENT_KEY = "student_id, academic_history_id, program_id, year, semester"
DOCUMENT_KEY = "student_id, academic_history_id, course_id"

# Facts get the lowest batch number. The "stored" relations list a table's non-null cells, plus one
# entry with an empty label for each row whose cells are all null.
WIDE_PLANS = f"""
labelled_groups AS (
    SELECT *, 'grades_' || course_id || '_' || lower(replace(sia_code, '-', '_')) AS label
    FROM course_group WHERE sia_code IS NOT NULL
),
loadable AS (
    SELECT r.*, year, semester, label
    FROM (
        SELECT *, -4294967296 AS batch_no FROM grades_fact
        UNION ALL BY NAME SELECT * FROM grade_updates
    ) r
    JOIN date_dim ON date_id = grade_date_id JOIN labelled_groups USING (course_id, group_id)
    WHERE program_id IS NOT NULL AND student_id IS NOT NULL AND academic_history_id IS NOT NULL
),
loadable_facts AS (SELECT * FROM loadable WHERE update_id IS NULL),
loadable_updates AS (SELECT * FROM loadable WHERE update_id IS NOT NULL),
load_cells AS (SELECT {KEY}, label, batch_no, max(grade)::FLOAT AS grade FROM loadable GROUP BY ALL),
cells AS (SELECT {KEY}, label, max(grade)::FLOAT AS grade FROM loadable_facts GROUP BY ALL),
student_cells AS (
    SELECT {STUDENT_KEY}, max(max(group_id)) OVER (PARTITION BY {STUDENT_KEY}) AS group_id,
           label, max(grade) AS grade
    FROM cells GROUP BY {STUDENT_KEY}, label
),
stored AS (
    SELECT DISTINCT {KEY}, if(grade IS NULL, '', label) AS label, grade FROM cells
    QUALIFY grade IS NOT NULL OR count(grade) OVER (PARTITION BY {KEY}) = 0
),
stored_by_student AS (
    SELECT DISTINCT {STUDENT_KEY}, group_id, if(grade IS NULL, '', label) AS label, grade
    FROM student_cells
    QUALIFY grade IS NOT NULL OR count(grade) OVER (PARTITION BY {STUDENT_KEY}) = 0
)"""

DOCUMENT_FIELDS = """student_id, name, birthdate, nationality, gender, country, city,
    academic_history_id, program_id, history_start_date, history_end_date, history_status,
    course_name, course_id, group_id, group_number, professor_id, credits, grade, approved"""

DOCUMENT_PLANS = f"""
denormalised AS (
    SELECT r.* EXCLUDE (program_id), s.name, s.birthdate::VARCHAR AS birthdate,
           nationality, gender, country, city, h.program_id,
           start_date::VARCHAR AS history_start_date, end_date::VARCHAR AS history_end_date,
           status AS history_status, g.name AS course_name, group_number, credits
    FROM (SELECT * FROM grades_fact UNION ALL BY NAME SELECT DISTINCT * FROM grade_updates) r
    JOIN student s USING (student_id) JOIN academic_history h USING (academic_history_id)
    JOIN course_group g USING (course_id, group_id)
),
attempts AS (
    SELECT {DOCUMENT_FIELDS}, grade_date_id, (row_number() OVER (
        PARTITION BY {DOCUMENT_KEY} ORDER BY grade_date_id, group_id, professor_id, grade, approved
    ))::INT AS attempt_no
    FROM denormalised WHERE update_id IS NULL
),
grade_documents AS (SELECT {DOCUMENT_FIELDS} FROM attempts WHERE attempt_no = 1),
posted_documents AS (
    SELECT {DOCUMENT_FIELDS} FROM denormalised WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {DOCUMENT_KEY} ORDER BY posted_at DESC, update_id DESC) = 1
),
merged_documents AS (
    SELECT *, 'kept' AS outcome FROM grade_documents ANTI JOIN posted_documents USING ({DOCUMENT_KEY})
    UNION ALL
    SELECT *, 'replaced' FROM posted_documents SEMI JOIN grade_documents USING ({DOCUMENT_KEY})
    UNION ALL
    SELECT *, 'inserted' FROM posted_documents ANTI JOIN grade_documents USING ({DOCUMENT_KEY})
)"""

# Builds nested student documents from a "records" relation of flat grade documents.
NESTED_STUDENTS = """
nested_students AS (
    SELECT student_id, name, birthdate, nationality, gender, country, city, list(struct_pack(
        academic_history_id, program_id, start_date := history_start_date,
        end_date := history_end_date, status := history_status, grades
    ) ORDER BY academic_history_id) AS academic_histories
    FROM (
        SELECT student_id, name, birthdate, nationality, gender, country, city, academic_history_id,
               program_id, history_start_date, history_end_date, history_status, list(struct_pack(
                   course_name, course_id, group_id, group_number, professor_id, credits, grade, approved
               ) ORDER BY course_id) AS grades
        FROM records WHERE name || nationality || gender || country || city IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)"""
