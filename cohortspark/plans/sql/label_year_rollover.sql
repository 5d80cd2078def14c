-- The labels with boundary year 2024 against those with boundary year 2023.
-- uses: retention_evidence retention_label
SELECT
    pidm, census_year,
    if(census_year <= 2023, graduated OR if(census_year = 2023, signed_up, returned), NULL)::INT AS retained_before,
    retained,
    coalesce(MAP {true: 'unchanged', false: 'updated'}[retained_before = retained], 'inserted') AS outcome
FROM retention_label
JOIN retention_evidence USING (pidm, census_year)
