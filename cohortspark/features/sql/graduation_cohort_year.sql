-- Awards by the census year they count for, which runs from September through August.
SELECT DISTINCT pidm, year(grad_date - INTERVAL 8 MONTHS)::INT AS census_year
FROM degree_records
WHERE pidm IS NOT NULL AND starts_with(degs_code, 'A') AND grad_date >= TIMESTAMP '2017-08-31'
