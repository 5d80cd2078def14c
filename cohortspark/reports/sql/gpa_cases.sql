-- Labelled student-years that have a GPA.
-- uses: retention_label cumulative_gpa_same_level
SELECT census_year, term_cum_gpa AS gpa, retained = 0 AS leaver
FROM retention_label
JOIN cumulative_gpa_same_level USING (pidm, census_year)
WHERE census_year BETWEEN 2017 AND 2024 AND term_cum_gpa IS NOT NULL
