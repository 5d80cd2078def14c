-- Course load per student-year and season so far.
-- uses: cohort_snapshot
SELECT pidm, s.census_year, left(r.term_code, 5) AS season, sum(r.credit_hr)::DECIMAL(22, 3) AS credit_hrs
FROM cohort_snapshot s
JOIN registrations r USING (pidm)
WHERE r.levl_code = s.levl AND r.rsts_code IN ('RE', 'WF', 'WP')
    AND nullif(r.term_code, '') <= concat(s.census_year, '39')
GROUP BY ALL
