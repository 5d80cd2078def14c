-- Nulls and distinct values per dataset and predictor.
-- uses: numeric_cells categorical_cells
SELECT
    dataset, predictor,
    count(*) AS n_rows,
    count(*) - count(value) AS n_null,
    (count(*) - count(value)) / count(*) AS null_share,
    count(DISTINCT value) AS n_distinct
FROM (
    SELECT dataset, predictor, (value + 0)::TEXT AS value FROM numeric_cells
    UNION ALL
    SELECT dataset, predictor, value FROM categorical_cells
)
GROUP BY ALL
