-- Pairwise correlations of the numeric predictors and the label.
-- uses: model_datasets numeric_cells
WITH variables AS (
    SELECT pidm, census_year, dataset, predictor, value FROM numeric_cells
    UNION ALL
    SELECT pidm, census_year, dataset, 'retained', retained FROM model_datasets
),
pairs AS (
    SELECT
        dataset, a.predictor AS column_a, b.predictor AS column_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM variables a
    JOIN variables b USING (pidm, census_year, dataset)
    WHERE a.predictor < b.predictor
)
SELECT
    dataset, column_a, column_b,
    count(x) AS n_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
