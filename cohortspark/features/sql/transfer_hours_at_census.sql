-- Transfer hours at the census level through the census fall.
-- uses: cohort_grades
SELECT pidm, census_year, sum(hours_earned)::DECIMAL(22, 3) AS transfer_hours
FROM cohort_grades
WHERE gpa_type_ind = 'T' AND levl_code = levl AND term_code <= concat(census_year, '32')
GROUP BY ALL
