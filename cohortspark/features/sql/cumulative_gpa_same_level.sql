-- GPA at the census level before the census fall.
-- uses: gpa_by_scope
SELECT pidm, census_year, gpa AS term_cum_gpa FROM gpa_by_scope WHERE scope = 'same_level'
