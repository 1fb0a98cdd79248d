"""Reference queries in DuckDB SQL that define the expected output of the reports."""

_FACT_DATE_JOIN = "grades_fact JOIN date_dim ON date_id = grade_date_id"
_DISTINCT_FACT_DATE_JOIN = (
    "(SELECT DISTINCT * FROM grades_fact) JOIN date_dim ON date_id = grade_date_id"
)
_COURSE_GROUP_JOIN = "JOIN course_group USING (course_id, group_id)"
_OUTCOME_AGGREGATES = """count(DISTINCT student_id) AS students, avg(grade) AS mean_grade,
    avg(approved::INT) AS pass_rate"""

COURSE_TERM_FIGURES = f"""
SELECT course_id, year, semester, count(*) AS attempts, count(DISTINCT student_id) AS students,
       avg(grade) AS mean_grade, median(grade) AS median_grade, stddev_samp(grade) AS stddev_grade,
       avg(approved::INT) AS pass_rate,
       lag(avg(grade)) OVER (PARTITION BY course_id ORDER BY year, semester) AS previous_mean
FROM {_DISTINCT_FACT_DATE_JOIN} {_COURSE_GROUP_JOIN} GROUP BY course_id, year, semester
"""

TRANSCRIPTS = f"""
WITH kept AS (
    SELECT * FROM {_FACT_DATE_JOIN} {_COURSE_GROUP_JOIN}
    WHERE student_id IS NOT NULL AND academic_history_id IS NOT NULL AND grade IS NOT NULL AND credits > 0
    QUALIFY row_number() OVER (
        PARTITION BY student_id, academic_history_id, year, semester, course_id
        ORDER BY grade DESC, credits DESC
    ) = 1
)
SELECT student_id, academic_history_id, year, semester, sum(credits)::BIGINT AS term_credits,
       sum(grade * credits) / sum(credits) AS term_average,
       (sum(sum(credits)) OVER so_far)::BIGINT AS cumulative_credits,
       sum(sum(grade * credits)) OVER so_far / sum(sum(credits)) OVER so_far AS cumulative_average
FROM kept GROUP BY student_id, academic_history_id, year, semester
WINDOW so_far AS (PARTITION BY student_id, academic_history_id ORDER BY year, semester)
"""

EARNED_CREDITS = f"""
WITH passed AS (
    SELECT academic_history_id, course_id, max(coalesce(credits, 0)) AS credits
    FROM grades_fact {_COURSE_GROUP_JOIN} WHERE approved GROUP BY ALL
),
required AS (
    SELECT program_id, coalesce(list_sum(list_value(*COLUMNS('_credits$'))), 0)::BIGINT AS required_credits
    FROM study_program
)
SELECT academic_history_id, program_id, count(course_id) AS courses_passed,
       coalesce(sum(credits), 0)::BIGINT AS earned_credits, required_credits,
       earned_credits / nullif(required_credits, 0) AS progress
FROM academic_history LEFT JOIN passed USING (academic_history_id) LEFT JOIN required USING (program_id)
GROUP BY academic_history_id, program_id, required_credits
"""

HONOUR_ROLL = f"""
WITH kept AS (
    SELECT *, (round(grade::VARCHAR::DECIMAL(30, 20), 2) * 100)::BIGINT AS hundredths
    FROM {_FACT_DATE_JOIN} {_COURSE_GROUP_JOIN}
    WHERE program_id IS NOT NULL AND student_id IS NOT NULL AND grade BETWEEN 0 AND 5 AND credits > 0
    QUALIFY row_number() OVER (
        PARTITION BY program_id, year, semester, student_id, course_id
        ORDER BY hundredths DESC, credits DESC
    ) = 1
),
totals AS (
    SELECT program_id, year, semester, student_id, sum(credits) AS weight,
           sum(hundredths * credits) AS points
    FROM kept GROUP BY ALL
)
SELECT program_id, year, semester, a.student_id,
       (1 + count(*) FILTER (b.points * a.weight > a.points * b.weight))::INT AS place,
       a.weight::BIGINT AS term_credits, a.points / a.weight / 100 AS term_average
FROM totals a JOIN totals b USING (program_id, year, semester) GROUP BY ALL HAVING place <= 10
"""

TRY_OUTCOMES = f"""
WITH tries AS (
    SELECT course_id, max(grade) AS best, bool_or(approved) AS passes,
           (row_number() OVER in_time)::INT AS try_no, lag(max(grade)) OVER in_time AS earlier
    FROM {_FACT_DATE_JOIN}
    WHERE student_id IS NOT NULL AND academic_history_id IS NOT NULL AND course_id IS NOT NULL
    GROUP BY student_id, academic_history_id, course_id, year, semester
    WINDOW in_time AS (PARTITION BY student_id, academic_history_id, course_id ORDER BY year, semester)
)
SELECT course_id, try_no, count(*) AS tries, count(*) FILTER (passes) AS passed,
       avg(best) AS mean_grade, count(*) FILTER (best > earlier) AS improved
FROM tries GROUP BY ALL
"""

RETENTION = f"""
WITH active AS (
    SELECT DISTINCT academic_history_id, h.program_id, 2 * year + semester - 1 AS term,
           min(2 * year + semester - 1) OVER (PARTITION BY academic_history_id) AS entered
    FROM {_FACT_DATE_JOIN} JOIN academic_history h USING (academic_history_id) WHERE h.program_id IS NOT NULL
),
cohorts AS (
    SELECT program_id, entered, count(DISTINCT academic_history_id) AS cohort_size FROM active GROUP BY ALL
)
SELECT program_id, entered // 2 AS cohort_year, entered % 2 + 1 AS cohort_semester,
       term - entered AS terms_since, count(*) AS active_histories, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (program_id, entered) GROUP BY program_id, entered, term, cohort_size
"""

UNIT_RESULTS = f"""
SELECT year, (3 - grouping(campus) - grouping(faculty) - grouping(department))::INT AS depth,
       campus, faculty, department, count(*) AS attempts, {_OUTCOME_AGGREGATES}
FROM {_DISTINCT_FACT_DATE_JOIN} JOIN study_program USING (program_id)
GROUP BY year, ROLLUP (campus, faculty, department)
"""

DEMOGRAPHIC_RESULTS = f"""
WITH first_attempts AS (
    SELECT student_id, grade, approved,
           coalesce(nullif(upper(trim(gender, ' ')), ''), 'unknown') AS sex,
           coalesce(nullif(upper(trim(nationality, ' ')), ''), 'unknown') AS nation
    FROM grades_fact JOIN student USING (student_id) JOIN academic_history USING (academic_history_id)
    {_COURSE_GROUP_JOIN}
    QUALIFY row_number() OVER (
        PARTITION BY student_id, academic_history_id, course_id
        ORDER BY grade_date_id, group_id, professor_id, grade, approved
    ) = 1
)
SELECT coalesce(sex, 'all') AS gender, coalesce(nation, 'all') AS nationality,
       count(*) AS documents, {_OUTCOME_AGGREGATES}
FROM first_attempts GROUP BY CUBE (sex, nation) HAVING count(*) > 0
"""

OCCUPANCY = f"""
WITH enrolments AS (
    SELECT course_id, group_id, count(DISTINCT student_id) AS n
    FROM {_FACT_DATE_JOIN} GROUP BY course_id, group_id, year, semester
)
SELECT course_id, group_id, seats, count(*) FILTER (n > 0) AS terms_used,
       coalesce(max(n), 0) AS peak_students,
       if(seats > 0, peak_students / seats, NULL) AS peak_occupancy,
       if(seats > 0, count(*) FILTER (n > seats), NULL) AS overbooked_terms
FROM course_group LEFT JOIN enrolments USING (course_id, group_id) GROUP BY course_id, group_id, seats
"""

GRADING_GAPS = f"""
WITH taken AS (
    SELECT * FROM {_DISTINCT_FACT_DATE_JOIN} JOIN professor USING (professor_id) WHERE grade BETWEEN 0 AND 5
),
compared AS (
    SELECT *, (
        SELECT avg(p.grade) FROM taken p WHERE p.course_id = t.course_id AND p.year = t.year
        AND p.semester = t.semester AND p.professor_id != t.professor_id
    ) AS peers
    FROM taken t
)
SELECT professor_id, name, count(*) AS grade_count,
       count(DISTINCT (course_id, year, semester)) AS course_terms,
       avg(grade) AS own_mean, avg(peers) AS peer_mean
FROM compared WHERE peers IS NOT NULL GROUP BY ALL
"""

COURSE_CORRELATIONS = """
WITH best AS (
    SELECT academic_history_id, course_id, max(grade) AS x
    FROM grades_fact WHERE grade BETWEEN 0 AND 5 GROUP BY ALL
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS histories,
       avg(a.x) AS mean_a, avg(b.x) AS mean_b,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), round(corr(a.x, b.x), 9), NULL) AS correlation
FROM best a JOIN best b USING (academic_history_id) WHERE a.course_id < b.course_id
GROUP BY ALL HAVING count(*) >= 30
"""

PROGRAM_MOVES = """
WITH steps AS (
    SELECT *, lead(program_id) OVER in_time AS to_program, lead(start_date) OVER in_time AS next_start
    FROM (SELECT DISTINCT student_id, academic_history_id FROM grades_fact)
    JOIN academic_history USING (academic_history_id)
    WHERE student_id IS NOT NULL AND program_id IS NOT NULL AND start_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY student_id ORDER BY start_date, academic_history_id)
)
SELECT program_id AS from_program, to_program, count(*) AS moves, count(DISTINCT student_id) AS students,
       count(*) FILTER (upper(trim(status, ' ')) = 'GRADUATED') AS after_graduation,
       count(*) FILTER (end_date IS NULL OR end_date > next_start) AS overlapping
FROM steps WHERE to_program IS NOT NULL GROUP BY ALL
"""

SPELLS = f"""
WITH runs AS (
    SELECT student_id, course_id, 2 * year + semester - 1 AS term,
           2 * year + semester - dense_rank() OVER (PARTITION BY student_id ORDER BY year, semester) AS run
    FROM {_FACT_DATE_JOIN} WHERE student_id IS NOT NULL
)
SELECT student_id, (row_number() OVER in_time)::INT AS spell_no, min(term) // 2 AS first_year,
       min(term) % 2 + 1 AS first_semester, count(DISTINCT term)::INT AS term_count,
       count(DISTINCT course_id) AS courses, min(term) - lag(max(term)) OVER in_time - 1 AS pause_before
FROM runs GROUP BY student_id, run WINDOW in_time AS (PARTITION BY student_id ORDER BY run)
"""
