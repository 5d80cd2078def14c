-- Dorm, online or commuter per student-year.
-- uses: cohort_snapshot
SELECT
    s.pidm,
    s.census_year,
    d.code AS dorm_code,
    coalesce(
        if(d.code <> 'CM', 'Dorm', NULL),
        if(c.campus NOT IN ('', '1'), 'Online', NULL),
        if(d.code = 'CM', 'Commuter', NULL)
    ) AS residency
FROM cohort_snapshot s
JOIN census c ON c.id = s.id AND c.census_year = s.census_year
LEFT JOIN student_codes d
    ON d.pidm = s.pidm AND d.record_type = 'dorm' AND d.term_code = concat(s.census_year, '30') AND d.code <> ''
QUALIFY row_number() OVER (
    PARTITION BY s.pidm, s.census_year ORDER BY d.activity_date DESC NULLS LAST, d.code DESC
) = 1
