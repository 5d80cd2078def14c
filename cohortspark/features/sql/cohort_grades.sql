-- Each student-year with every own or transferred grade row of the person that names a term.
-- uses: cohort_snapshot
SELECT
    s.census_year, s.levl, s.admit_term, s.program, g.*,
    g.term_code <= concat(s.census_year, '29') OR g.term_code = '100000' AS before_fall,
    g.term_code >= s.admit_term AND g.term_code < concat(s.census_year, '29') AS since_admission
FROM cohort_snapshot s
JOIN term_gpa g ON g.pidm = s.pidm
WHERE g.gpa_type_ind IN ('I', 'T') AND g.term_code <> ''
