-- Course load, earlier GPA and what came next, per cohort student and semester attended.
-- uses: cohort_snapshot
WITH attended AS (
    SELECT pidm, left(term_code, 5) AS semester, sum(credit_hr)::DECIMAL(22, 3) AS credit_hrs
    FROM registrations
    WHERE rsts_code IN ('RE', 'WF', 'WP') AND regexp_full_match(term_code, '[0-9]{4}[13][0-9]')
        AND pidm IN (SELECT pidm FROM cohort_snapshot)
    GROUP BY ALL
),
graded AS (
    SELECT a.pidm, semester, (sum(quality_points) * 1000)::HUGEINT AS points, (sum(gpa_hours) * 1000)::HUGEINT AS hrs
    FROM attended a
    JOIN term_gpa g ON g.pidm = a.pidm AND g.gpa_type_ind IN ('I', 'T') AND left(nullif(g.term_code, ''), 5) < semester
    GROUP BY ALL
)
SELECT
    pidm, semester, (row_number() OVER (PARTITION BY pidm ORDER BY semester))::INT AS semester_no, credit_hrs,
    (if(hrs = 0, 0, sign(points * hrs) * ((2000 * abs(points) + abs(hrs)) // (2 * abs(hrs))))::DECIMAL(22, 0)
        * 0.001)::DECIMAL(22, 3) AS prior_gpa,
    CASE
        WHEN EXISTS (
            FROM attended later
            WHERE later.pidm = a.pidm AND later.semester::INT = a.semester::INT + if(a.semester LIKE '%1', 2, 8)
        ) THEN 'continued'
        WHEN EXISTS (
            FROM degree_records d
            WHERE d.pidm = a.pidm AND d.degs_code LIKE 'A%'
                AND year(d.grad_date) * 10 + if(month(d.grad_date) <= 8, 1, 3) = a.semester::INT
        ) THEN 'graduated'
        WHEN semester >= '20253' THEN 'open'
        ELSE 'left'
    END AS outcome
FROM attended a
LEFT JOIN graded USING (pidm, semester)
