-- A dense number per student-year.
-- uses: cohort_snapshot
SELECT pidm, census_year, id, row_number() OVER (ORDER BY id, census_year) AS new_id FROM cohort_snapshot
