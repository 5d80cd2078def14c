-- Flags without evidence by the census fall.
-- uses: cohort_snapshot bridge_attribute_flag
SELECT pidm, census_year, flag, min(nullif(term_code, '')) AS first_term
FROM cohort_snapshot
JOIN (
    SELECT pidm, 'advantage' AS flag, term_code
    FROM student_codes
    WHERE record_type = 'student_type' AND code = '7'
    UNION ALL
    SELECT pidm, 'started_pave', term_code
    FROM student_codes
    SEMI JOIN bridge_attribute_flag USING (pidm)
    WHERE record_type = 'attribute' AND code = 'BRID'
) USING (pidm)
GROUP BY pidm, census_year, flag
HAVING count(*) FILTER (nullif(term_code, '') <= concat(census_year, '39')) = 0
