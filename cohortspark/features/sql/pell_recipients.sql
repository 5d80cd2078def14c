-- Student-years with a Pell offer for the census fall.
-- uses: cohort_awards
SELECT DISTINCT pidm, census_year, 1 AS pell_grant_recipient
FROM cohort_awards
WHERE period_code LIKE '____3%' AND offer_amt > 0 AND fund_code = 'PELL'
