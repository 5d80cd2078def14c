-- Missing predictors filled with their dataset's training mean or mode.
-- uses: numeric_cells categorical_cells
WITH numbers AS (
    SELECT *, coalesce(value, avg(value) FILTER (fold <> 0) OVER (PARTITION BY dataset, predictor)) AS filled
    FROM numeric_cells
),
modes AS (
    SELECT dataset, predictor, value AS most_frequent
    FROM categorical_cells
    WHERE fold <> 0 AND value IS NOT NULL
    GROUP BY dataset, predictor, value
    QUALIFY row_number() OVER (PARTITION BY dataset, predictor ORDER BY count(*) DESC, value) = 1
),
categories AS (
    SELECT *, coalesce(value, most_frequent) AS filled
    FROM categorical_cells
    LEFT JOIN modes USING (dataset, predictor)
)
SELECT
    pidm, census_year, dataset, fold, retained,
    (n.n_filled + c.n_filled)::INT AS n_imputed,
    n.cell['first_offer'] AS first_offer,
    n.cell['last_offer'] AS last_offer,
    n.cell['weighted_offer'] AS weighted_offer,
    n.cell['credit_hour_velocity'] AS credit_hour_velocity,
    n.cell['term_cum_gpa_same_level'] AS term_cum_gpa_same_level,
    n.cell['term_cum_gpa_ug'] AS term_cum_gpa_ug,
    n.cell['transfer_hours'] AS transfer_hours,
    n.cell['credit_hrs'] AS credit_hrs,
    n.cell['high_school_grad_year'] AS high_school_grad_year,
    n.cell['age_at_start_fall'] AS age_at_start_fall,
    n.cell['total_student_loan_in_season'] AS total_student_loan_in_season,
    n.cell['total_scholarships_in_season'] AS total_scholarships_in_season,
    n.cell['hs_gpa'] AS hs_gpa,
    c.cell['advantage'] AS advantage,
    c.cell['entering'] AS entering,
    c.cell['admit_term'] AS admit_term,
    c.cell['classification'] AS classification,
    c.cell['program'] AS program,
    c.cell['nation_of_citizenship'] AS nation_of_citizenship,
    c.cell['levl'] AS levl,
    c.cell['campus'] AS campus,
    c.cell['admit_code'] AS admit_code,
    c.cell['high_school_grad_month'] AS high_school_grad_month,
    c.cell['ipeds_race'] AS ipeds_race,
    c.cell['gender'] AS gender,
    c.cell['citz_code'] AS citz_code,
    c.cell['first_generation'] AS first_generation,
    c.cell['state_status'] AS state_status,
    c.cell['residency'] AS residency,
    c.cell['family_income_category_in_aidy'] AS family_income_category_in_aidy,
    c.cell['pell_grant_recipient'] AS pell_grant_recipient,
    c.cell['has_ged'] AS has_ged,
    c.cell['had_invalid_gpa'] AS had_invalid_gpa,
    c.cell['started_pave'] AS started_pave
FROM (
    SELECT
        pidm, census_year, dataset, fold, retained,
        count(filled) - count(value) AS n_filled, map(list(predictor), list(filled)) AS cell
    FROM numbers
    GROUP BY ALL
) n
JOIN (
    SELECT pidm, census_year, count(filled) - count(value) AS n_filled, map(list(predictor), list(filled)) AS cell
    FROM categories
    GROUP BY ALL
) c USING (pidm, census_year)
