-- Retention per value of each categorical predictor.
-- uses: categorical_cells
SELECT
    dataset, predictor,
    value AS category,
    count(*) AS n_rows,
    sum(retained)::BIGINT AS n_retained,
    sum(retained) / count(*) AS retention_rate,
    sum(retained) / count(*) / nullif(any_value(dataset_rate), 0) AS lift
FROM categorical_cells
JOIN (SELECT dataset, sum(retained) / count(*) AS dataset_rate FROM model_datasets GROUP BY ALL) USING (dataset)
GROUP BY ALL
