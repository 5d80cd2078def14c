-- Aid and retention per year and income band.
-- uses: retention_label family_income_band fall_loan_totals gift_aid_offer_profile pell_recipients
WITH bands AS (
    SELECT pidm, census_year, if(count(*) > 1, 'Conflicting', min(family_income_category_in_aidy)) AS band
    FROM family_income_band
    WHERE family_income_category_in_aidy IS NOT NULL
    GROUP BY ALL
),
gifts AS (
    SELECT pidm, census_year, sum(total_scholarships_in_season) AS gift FROM gift_aid_offer_profile GROUP BY ALL
)
SELECT
    census_year,
    coalesce(band, 'Unknown') AS income_band,
    count(*) AS n_students,
    count(pell_grant_recipient) AS n_pell,
    count(total_student_loan_in_season) AS n_borrowers,
    sum(retained)::BIGINT AS n_retained,
    coalesce(sum(total_student_loan_in_season), 0)::DECIMAL(28, 2) AS loan_total,
    coalesce(sum(gift), 0)::DECIMAL(28, 2) AS gift_total
FROM retention_label
LEFT JOIN bands USING (pidm, census_year)
LEFT JOIN gifts USING (pidm, census_year)
LEFT JOIN fall_loan_totals USING (pidm, census_year)
LEFT JOIN pell_recipients USING (pidm, census_year)
WHERE census_year BETWEEN 2017 AND 2024
GROUP BY ALL
