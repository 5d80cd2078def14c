-- Each person's latest valid high-school GPA and flags.
-- uses: parsed_school_records
SELECT
    pidm,
    if(valid_flag = 1, gpa_value, NULL) AS hs_gpa,
    if(valid_flag = 1, month(graduation_date), NULL)::INT AS high_school_grad_month,
    if(valid_flag = 1, year(graduation_date), NULL)::INT AS high_school_grad_year,
    max(ged_flag) OVER (PARTITION BY pidm) AS has_ged,
    max(invalid_gpa_flag) OVER (PARTITION BY pidm) AS had_invalid_gpa
FROM parsed_school_records
WHERE pidm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pidm
    ORDER BY valid_flag DESC, activity_date DESC NULLS FIRST, gpa_value DESC, graduation_date DESC NULLS LAST
) = 1
