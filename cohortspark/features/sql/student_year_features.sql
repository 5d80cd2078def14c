-- All features and the label per student-year.
-- uses: cohort_snapshot student_demographics ipeds_race_class home_state_status housing_residency
-- uses: first_generation_link fall_loan_totals family_income_band gift_aid_offer_profile pell_recipients
-- uses: high_school_summary concurrent_student_flag bridge_attribute_flag transfer_hours_at_census
-- uses: cumulative_gpa_same_level fallback_gpa cumulative_gpa_undergraduate credit_hour_velocity retention_label
SELECT DISTINCT
    pidm, census_year, first_offer, last_offer, weighted_offer, v.credit_hour_velocity,
    coalesce(advantage, 0) AS advantage,
    entering,
    coalesce(term_cum_gpa, alt_term_cum_gpa) AS term_cum_gpa_same_level,
    term_cum_gpa_ug,
    coalesce(transfer_hours, 0) AS transfer_hours,
    admit_term, credit_hrs, classification, program, nation_of_citizenship,
    MAP {true: 'Undergraduate', false: 'Graduate'}[levl IN ('CD', 'UG')] AS levl,
    (campus = '1')::INT AS campus,
    admit_code, high_school_grad_month, high_school_grad_year, ipeds_race, gender, citz_code, first_generation,
    state_status, age_at_start_fall, residency,
    coalesce(total_student_loan_in_season, 0) AS total_student_loan_in_season,
    family_income_category_in_aidy,
    coalesce(total_scholarships_in_season, 0) AS total_scholarships_in_season,
    coalesce(pell_grant_recipient, 0) AS pell_grant_recipient,
    hs_gpa,
    coalesce(has_ged, 0) AS has_ged,
    coalesce(had_invalid_gpa, 0) AS had_invalid_gpa,
    coalesce(started_pave, 0) AS started_pave,
    retained
FROM cohort_snapshot
LEFT JOIN bridge_attribute_flag USING (pidm)
LEFT JOIN concurrent_student_flag USING (pidm)
LEFT JOIN first_generation_link USING (pidm)
LEFT JOIN high_school_summary USING (pidm)
LEFT JOIN home_state_status USING (pidm)
LEFT JOIN ipeds_race_class USING (pidm)
LEFT JOIN credit_hour_velocity v USING (pidm, census_year)
LEFT JOIN cumulative_gpa_same_level USING (pidm, census_year)
LEFT JOIN cumulative_gpa_undergraduate USING (pidm, census_year)
LEFT JOIN fall_loan_totals USING (pidm, census_year)
LEFT JOIN fallback_gpa USING (pidm, census_year)
LEFT JOIN family_income_band USING (pidm, census_year)
LEFT JOIN gift_aid_offer_profile USING (pidm, census_year)
LEFT JOIN housing_residency USING (pidm, census_year)
LEFT JOIN pell_recipients USING (pidm, census_year)
LEFT JOIN retention_label USING (pidm, census_year)
LEFT JOIN student_demographics USING (pidm, census_year)
LEFT JOIN transfer_hours_at_census USING (pidm, census_year)
