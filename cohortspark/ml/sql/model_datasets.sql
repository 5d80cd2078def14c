-- The labelled, unambiguous student-years with their predictors.
-- uses: student_year_features
SELECT
    pidm, census_year,
    lower(concat(entering, '_', levl)) AS dataset,
    ((pidm % 5 + 5) % 5)::INT AS fold,
    retained,
    first_offer::DOUBLE AS first_offer,
    last_offer::DOUBLE AS last_offer,
    weighted_offer::DOUBLE AS weighted_offer,
    credit_hour_velocity::DOUBLE AS credit_hour_velocity,
    term_cum_gpa_same_level::DOUBLE AS term_cum_gpa_same_level,
    term_cum_gpa_ug::DOUBLE AS term_cum_gpa_ug,
    transfer_hours::DOUBLE AS transfer_hours,
    credit_hrs::DOUBLE AS credit_hrs,
    high_school_grad_year::DOUBLE AS high_school_grad_year,
    age_at_start_fall::DOUBLE AS age_at_start_fall,
    total_student_loan_in_season::DOUBLE AS total_student_loan_in_season,
    total_scholarships_in_season::DOUBLE AS total_scholarships_in_season,
    hs_gpa::DOUBLE AS hs_gpa,
    advantage::TEXT AS advantage,
    entering::TEXT AS entering,
    admit_term::TEXT AS admit_term,
    classification::TEXT AS classification,
    program::TEXT AS program,
    nation_of_citizenship::TEXT AS nation_of_citizenship,
    levl::TEXT AS levl,
    campus::TEXT AS campus,
    admit_code::TEXT AS admit_code,
    high_school_grad_month::TEXT AS high_school_grad_month,
    ipeds_race::TEXT AS ipeds_race,
    gender::TEXT AS gender,
    citz_code::TEXT AS citz_code,
    first_generation::TEXT AS first_generation,
    state_status::TEXT AS state_status,
    residency::TEXT AS residency,
    family_income_category_in_aidy::TEXT AS family_income_category_in_aidy,
    pell_grant_recipient::TEXT AS pell_grant_recipient,
    has_ged::TEXT AS has_ged,
    had_invalid_gpa::TEXT AS had_invalid_gpa,
    started_pave::TEXT AS started_pave
FROM student_year_features
WHERE census_year BETWEEN 2017 AND 2024 AND levl IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY pidm, census_year) = 1
