-- Each person's latest valid high-school GPA with record counts.
-- uses: parsed_school_records
SELECT
    pidm,
    first(gpa_value ORDER BY activity_date DESC NULLS FIRST, gpa_value DESC) FILTER (valid_flag = 1) AS hs_gpa,
    count(*) FILTER (valid_flag = 1) AS n_valid,
    count(*) FILTER (valid_flag = 0) AS n_rejected
FROM parsed_school_records
WHERE pidm IS NOT NULL
GROUP BY pidm
