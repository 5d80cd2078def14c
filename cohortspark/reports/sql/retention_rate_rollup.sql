-- Retention at five depths.
-- uses: cohort_snapshot retention_label
SELECT
    (4 - bit_count(GROUPING(census_year, entering, levl, program)))::INT AS depth,
    census_year, entering, levl, program,
    count(*) AS n_students,
    sum(retained)::BIGINT AS n_retained,
    sum(retained) / count(*) AS retention_rate
FROM cohort_snapshot
JOIN retention_label USING (pidm, census_year)
WHERE census_year BETWEEN 2017 AND 2024
GROUP BY ROLLUP (census_year, entering, levl, program)
HAVING count(*) > 0
