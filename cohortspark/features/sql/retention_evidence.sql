-- What speaks for each student-year's retention.
-- uses: cohort_snapshot graduation_cohort_year signed_up_by_deadline
SELECT
    pidm, census_year,
    EXISTS (FROM graduation_cohort_year g WHERE g.pidm = s.pidm AND g.census_year = s.census_year) AS graduated,
    EXISTS (FROM cohort_snapshot n WHERE n.pidm = s.pidm AND n.census_year = s.census_year + 1) AS returned,
    EXISTS (
        FROM signed_up_by_deadline u WHERE u.pidm = s.pidm AND left(u.term_code, 4) = (s.census_year + 1)::TEXT
    ) AS signed_up
FROM cohort_snapshot s
