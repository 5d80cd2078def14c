-- Census rows by what becomes of them.
SELECT census_year, outcome, count(DISTINCT id) AS n_students, count(*) - count(DISTINCT id) AS n_copies
FROM (
    SELECT
        id, census_year,
        CASE
            WHEN id = '' OR id NOT IN (SELECT id FROM persons) THEN 'unknown_id'
            WHEN concat(census_year, '30') NOT IN (SELECT code FROM code_lists WHERE list_name = 'term')
                THEN 'no_fall_term'
            WHEN coalesce(admit_code, '') = '' THEN 'no_admit_code'
            WHEN admit_code IN ('C', 'DE', 'N') THEN 'not_degree_seeking'
            ELSE 'kept'
        END AS outcome
    FROM census
)
GROUP BY ALL
