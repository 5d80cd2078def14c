-- One row per modelling row and categorical predictor.
-- uses: model_datasets
SELECT pidm, census_year, dataset, fold, retained, predictor, value
FROM model_datasets UNPIVOT INCLUDE NULLS (value FOR predictor IN (
    advantage, entering, admit_term, classification, program, nation_of_citizenship, levl, campus, admit_code,
    high_school_grad_month, ipeds_race, gender, citz_code, first_generation, state_status, residency,
    family_income_category_in_aidy, pell_grant_recipient, has_ged, had_invalid_gpa, started_pave
))
