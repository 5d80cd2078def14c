-- Returning students without earlier grades at their level.
-- uses: cohort_snapshot cumulative_gpa_same_level
SELECT pidm, census_year, admit_term
FROM cohort_snapshot
ANTI JOIN cumulative_gpa_same_level USING (pidm, census_year)
WHERE entering = 'Returning'
