-- Per kind of new student and semester of their first unbroken run: how many reach it, leave and graduate.
-- uses: cohort_snapshot semester_retention_panel
WITH observed AS (
    SELECT p.semester_no, p.outcome, 'all' AS everyone, c.census_year::VARCHAR AS entry_year,
           CASE WHEN c.credit_hrs >= 12 THEN 'full_time' WHEN c.credit_hrs < 12 THEN 'part_time' END AS course_load,
           c.levl, c.campus, c.admit_code
    FROM cohort_snapshot c
    JOIN semester_retention_panel f
        ON f.pidm = c.pidm AND f.semester_no = 1 AND f.semester::INT = c.census_year * 10 + 3
    JOIN semester_retention_panel p ON p.pidm = c.pidm AND p.semester < '20253'
    WHERE NOT EXISTS (
        FROM semester_retention_panel b WHERE b.pidm = p.pidm AND b.semester < p.semester AND b.outcome != 'continued'
    )
)
SELECT trait, value, semester_no, count(*) AS n_at_risk,
       count(*) FILTER (outcome = 'left') AS n_left, count(*) FILTER (outcome = 'graduated') AS n_graduated
FROM observed UNPIVOT INCLUDE NULLS (value FOR trait IN (everyone, entry_year, course_load, levl, campus, admit_code))
GROUP BY ALL
