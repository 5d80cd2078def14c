-- GPA over all levels since admission, where there is none at the census level.
-- uses: gpa_by_scope returning_without_gpa
SELECT pidm, census_year, gpa AS alt_term_cum_gpa
FROM gpa_by_scope
SEMI JOIN returning_without_gpa USING (pidm, census_year)
WHERE scope = 'since_admission'
