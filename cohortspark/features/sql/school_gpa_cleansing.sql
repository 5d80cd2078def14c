-- Every high-school record, cleaned and flagged.
-- uses: parsed_school_records
SELECT
    pidm, activity_date, gpa_value, ged_flag, valid_flag, invalid_gpa_flag,
    month(graduation_date)::INT AS high_school_grad_month,
    year(graduation_date)::INT AS high_school_grad_year
FROM parsed_school_records
