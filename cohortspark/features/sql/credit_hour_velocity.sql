-- Mean course load per season, rounded exactly in whole hundredths.
-- uses: season_credit_hours
SELECT
    pidm, census_year,
    ((sign(total) * ((abs(total) + 5 * n) // (10 * n)))::DECIMAL(22, 0) * 0.01)::DECIMAL(22, 2)
        AS credit_hour_velocity
FROM (
    SELECT pidm, census_year, (sum(credit_hrs) * 1000)::HUGEINT AS total, nullif(count(credit_hrs), 0) AS n
    FROM season_credit_hours
    GROUP BY ALL
)
