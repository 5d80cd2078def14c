-- Concurrent students by declared type or by course format.
-- uses: cohort_snapshot concurrent_student_flag
SELECT pidm, max(by_type) AS by_type, max(by_course) AS by_course
FROM (
    SELECT pidm, 1 AS by_type, 0 AS by_course FROM concurrent_student_flag
    UNION ALL
    SELECT pidm, 0, 1
    FROM registrations r
    JOIN cohort_snapshot s USING (pidm)
    WHERE r.ptrm_code = 'ADV' AND r.rsts_code IN ('RE', 'WF', 'WP')
        AND TRY_CAST(regexp_extract(r.term_code, '^[0-9]{4}') AS INT) <= s.census_year
)
GROUP BY pidm
