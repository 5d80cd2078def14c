-- Nation, gender, citizenship and age per student-year.
-- uses: cohort_snapshot
SELECT
    pidm,
    s.census_year,
    if(n.code IS NOT NULL AND p.citz_code = 'Y', 'UNITED STATES OF AMERICA', nullif(n.descr, ''))
        AS nation_of_citizenship,
    MAP {'F': 1, 'M': 0}[p.gender] AS gender,
    MAP {'Y': 1, 'PR': 1, 'EN': 0, 'N': 0, 'PP': 0}[p.citz_code] AS citz_code,
    (year(s.fall_start) - year(p.birth_date)
        - (strftime(s.fall_start, '%m%d') < strftime(p.birth_date, '%m%d'))::INT)::INT AS age_at_start_fall
FROM cohort_snapshot s
JOIN persons p USING (pidm)
LEFT JOIN code_lists n ON n.list_name = 'nation' AND n.code = coalesce(nullif(p.natn_code_legal, ''), 'ZZ')
