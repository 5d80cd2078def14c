-- The label with boundary year 2024.
-- uses: retention_evidence
SELECT
    pidm, census_year,
    (census_year <= 2024 AND (graduated OR if(census_year = 2024, signed_up, returned)))::INT AS retained
FROM retention_evidence
