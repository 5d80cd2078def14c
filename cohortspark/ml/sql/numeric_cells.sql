-- One row per modelling row and numeric predictor.
-- uses: model_datasets
SELECT pidm, census_year, dataset, fold, retained, predictor, value
FROM model_datasets UNPIVOT INCLUDE NULLS (value FOR predictor IN (
    first_offer, last_offer, weighted_offer, credit_hour_velocity, term_cum_gpa_same_level, term_cum_gpa_ug,
    transfer_hours, credit_hrs, high_school_grad_year, age_at_start_fall, total_student_loan_in_season,
    total_scholarships_in_season, hs_gpa
))
