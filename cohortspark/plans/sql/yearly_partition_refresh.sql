-- The yearly partitions of one full build, which two runs that overlap in 2023 must equal.
-- uses: retention_label student_year_features
WITH stored AS (
    SELECT DISTINCT 'census' AS table_name, c.census_year, p.pidm, NULL::INT AS retained
    FROM census c
    JOIN persons p ON p.id = nullif(c.id, '')
    JOIN code_lists t ON t.list_name = 'term' AND t.code = concat(c.census_year, '30')
    UNION ALL
    SELECT 'labels', census_year, pidm, retained FROM retention_label
    UNION ALL
    SELECT 'features', census_year, pidm, retained FROM student_year_features
)
SELECT
    table_name, census_year, count(*) AS n_rows, count(DISTINCT pidm) AS n_students,
    sum(retained)::BIGINT AS n_retained, if(census_year < 2023, 1, 2) AS last_run
FROM stored
GROUP BY table_name, census_year
