-- The awards from listed funds in each student-year's aid year.
-- uses: cohort_snapshot
SELECT s.census_year, a.*, f.ftyp_code, f.fed_fund_id
FROM cohort_snapshot s
JOIN aid_awards a ON a.pidm = s.pidm AND a.aidy_code = s.aidy_code
JOIN code_lists f ON f.list_name = 'fund' AND f.code = nullif(a.fund_code, '')
