-- Undergraduate GPA before the census fall.
-- uses: gpa_by_scope
SELECT pidm, census_year, gpa AS term_cum_gpa_ug FROM gpa_by_scope WHERE scope = 'undergraduate'
