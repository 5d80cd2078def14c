-- The sets of predictors that are missing together.
-- uses: numeric_cells categorical_cells
WITH patterns AS (
    SELECT
        pidm, census_year, dataset, retained,
        coalesce(string_agg(predictor, ',' ORDER BY predictor) FILTER (value IS NULL), 'none') AS missing_columns,
        (count(*) - count(value))::INT AS n_missing
    FROM (SELECT * REPLACE (value::TEXT AS value) FROM numeric_cells UNION ALL FROM categorical_cells)
    GROUP BY ALL
)
SELECT
    dataset, missing_columns, n_missing,
    count(*) AS n_rows,
    sum(retained)::BIGINT AS n_retained,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS row_share
FROM patterns
GROUP BY dataset, missing_columns, n_missing
