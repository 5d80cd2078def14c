-- Students in the bridge program by one of their census falls.
-- uses: cohort_snapshot
SELECT DISTINCT pidm, 1 AS started_pave
FROM cohort_snapshot s
JOIN student_codes c USING (pidm)
WHERE c.record_type = 'attribute' AND c.code = 'BRID' AND nullif(c.term_code, '') <= concat(s.census_year, '39')
