-- How far each predictor of the unlabelled censuses has moved from the modelling rows.
-- uses: student_year_features
WITH sides AS (
    -- Old rows have the year 0.
    SELECT lower(concat(entering, '_', levl)) AS dataset, if(census_year >= 2025, census_year, 0) AS year, *
    FROM student_year_features
    WHERE census_year >= 2017 AND levl IS NOT NULL
    QUALIFY census_year >= 2025 OR count(*) OVER (PARTITION BY pidm, census_year) = 1
), cells AS (
    SELECT dataset, year, predictor, value, predictor IN (
        'first_offer', 'last_offer', 'weighted_offer', 'credit_hour_velocity', 'term_cum_gpa_same_level',
        'term_cum_gpa_ug', 'transfer_hours', 'credit_hrs', 'high_school_grad_year', 'age_at_start_fall',
        'total_student_loan_in_season', 'total_scholarships_in_season', 'hs_gpa'
    ) AS is_number, if(is_number, try_cast(value AS DOUBLE), NULL) AS number
    FROM (SELECT dataset, year, COLUMNS(* EXCLUDE (dataset, year, pidm, census_year, retained))::TEXT FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR predictor IN (COLUMNS(* EXCLUDE (dataset, year))))
), compared AS (
    SELECT *,
        count(number) FILTER (year = 0) OVER (whole ORDER BY number) - count(number) FILTER (year = 0) OVER same AS s,
        count(number) FILTER (year = 0) OVER whole AS n,
        number BETWEEN min(number) FILTER (year = 0) OVER whole
                   AND max(number) FILTER (year = 0) OVER whole AS in_range,
        count(*) FILTER (year = 0) OVER same > 0 AS is_known
    FROM cells
    WINDOW whole AS (PARTITION BY dataset, predictor), same AS (PARTITION BY dataset, predictor, value)
), sizes AS (
    SELECT dataset, year, count(*) AS n_rows FROM sides GROUP BY ALL
), segments AS (
    SELECT compared.dataset, new.year AS census_year, predictor, old.n_rows AS n_old, new.n_rows AS n_new,
        if(number IS NULL, value, least(10 * s // greatest(n, 1), 9)::TEXT) AS segment,
        count(*) FILTER (compared.year = 0) AS old_rows,
        count(*) FILTER (compared.year > 0) AS new_rows,
        count(value) FILTER (compared.year > 0 AND if(is_number, in_range, is_known) IS NOT TRUE) AS unseen
    FROM compared
    JOIN sizes new ON new.dataset = compared.dataset AND new.year > 0 AND compared.year IN (0, new.year)
    JOIN sizes old ON old.dataset = compared.dataset AND old.year = 0
    GROUP BY ALL
)
SELECT dataset, census_year, predictor, n_old, n_new,
       sum(abs(old_rows / n_old - new_rows / n_new)) / 2 AS shift, sum(unseen)::BIGINT AS n_unseen
FROM segments
GROUP BY ALL
