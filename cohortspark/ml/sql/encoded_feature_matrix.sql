-- Standard scores and one-hot positions, learned from each dataset's training rows.
-- uses: numeric_cells categorical_cells
WITH scales AS (
    SELECT dataset, predictor, avg(value) AS centre, stddev_pop(value) AS spread
    FROM numeric_cells
    WHERE fold <> 0
    GROUP BY ALL
    HAVING count(DISTINCT value) > 1
),
numbers AS (
    SELECT
        pidm, census_year, dataset, fold, retained,
        map(list(predictor), list(coalesce((value - centre) / spread, 0))) AS cell
    FROM numeric_cells
    LEFT JOIN scales USING (dataset, predictor)
    GROUP BY ALL
),
vocabularies AS (
    SELECT dataset, predictor, list(value ORDER BY n DESC, value NULLS FIRST) AS known
    FROM (SELECT dataset, predictor, value, count(*) AS n FROM categorical_cells WHERE fold <> 0 GROUP BY ALL)
    GROUP BY ALL
),
categories AS (
    SELECT
        pidm, census_year,
        map(list(predictor), list(coalesce(list_position(known, value) - 1, len(known), 0)::INT)) AS cell
    FROM categorical_cells
    LEFT JOIN vocabularies USING (dataset, predictor)
    GROUP BY ALL
)
SELECT
    pidm, census_year, dataset, fold, retained,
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
FROM numbers n
JOIN categories c USING (pidm, census_year)
