-- Credit hours per season for each student and level, rounded exactly in whole hundredths.
SELECT
    *,
    ((sign(credit_hrs) * (((abs(credit_hrs) * 1000)::HUGEINT + 5 * n_seasons) // (10 * n_seasons)))::DECIMAL(22, 0)
        * 0.01)::DECIMAL(22, 2) AS credit_hour_velocity
FROM (
    SELECT
        pidm, levl_code,
        count(DISTINCT left(term_code, 5)) AS n_seasons,
        max(left(term_code, 5)) AS last_season,
        sum(credit_hr)::DECIMAL(22, 3) AS credit_hrs
    FROM registrations
    WHERE rsts_code IN ('RE', 'WF', 'WP') AND pidm IS NOT NULL AND levl_code <> '' AND term_code <> ''
        AND credit_hr IS NOT NULL
    GROUP BY ALL
)
