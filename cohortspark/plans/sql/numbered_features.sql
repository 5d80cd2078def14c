-- The feature rows with their published number and the person's identifiers.
-- uses: student_year_features
SELECT
    row_number() OVER (ORDER BY
        p.id, f.census_year NULLS FIRST, f.first_offer NULLS FIRST, f.last_offer NULLS FIRST,
        f.weighted_offer NULLS FIRST, f.credit_hour_velocity NULLS FIRST, f.advantage NULLS FIRST,
        f.entering NULLS FIRST, f.term_cum_gpa_same_level NULLS FIRST, f.term_cum_gpa_ug NULLS FIRST,
        f.transfer_hours NULLS FIRST, f.admit_term NULLS FIRST, f.credit_hrs NULLS FIRST,
        f.classification NULLS FIRST, f.program NULLS FIRST, f.nation_of_citizenship NULLS FIRST,
        f.levl NULLS FIRST, f.campus NULLS FIRST, f.admit_code NULLS FIRST, f.high_school_grad_month NULLS FIRST,
        f.high_school_grad_year NULLS FIRST, f.ipeds_race NULLS FIRST, f.gender NULLS FIRST,
        f.citz_code NULLS FIRST, f.first_generation NULLS FIRST, f.state_status NULLS FIRST,
        f.age_at_start_fall NULLS FIRST, f.residency NULLS FIRST, f.total_student_loan_in_season NULLS FIRST,
        f.family_income_category_in_aidy NULLS FIRST, f.total_scholarships_in_season NULLS FIRST,
        f.pell_grant_recipient NULLS FIRST, f.hs_gpa NULLS FIRST, f.has_ged NULLS FIRST,
        f.had_invalid_gpa NULLS FIRST, f.started_pave NULLS FIRST, f.retained NULLS FIRST, f.pidm
    ) AS new_id,
    p.id, f.*
FROM student_year_features f
JOIN persons p ON p.pidm = f.pidm
