-- Student loans offered for the census fall.
-- uses: cohort_awards
SELECT pidm, census_year, sum(offer_amt)::DECIMAL(22, 2) AS total_student_loan_in_season
FROM cohort_awards
WHERE period_code LIKE '____3%' AND offer_amt > 0 AND ftyp_code = 'LOAN' AND fed_fund_id NOT IN ('', 'PLUS')
GROUP BY ALL
