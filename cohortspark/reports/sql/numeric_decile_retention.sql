-- Retention per decile of each numeric predictor.
-- uses: numeric_cells
SELECT
    dataset, predictor,
    if(value IS NULL, 0, 1 + 10 * n_smaller // n_values)::INT AS decile,
    min(value) AS low,
    max(value) AS high,
    count(*) AS n_rows,
    sum(retained)::BIGINT AS n_retained,
    sum(retained) / count(*) AS retention_rate
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY dataset, predictor ORDER BY value NULLS LAST) - 1 AS n_smaller,
        count(value) OVER (PARTITION BY dataset, predictor) AS n_values
    FROM numeric_cells
)
GROUP BY ALL
