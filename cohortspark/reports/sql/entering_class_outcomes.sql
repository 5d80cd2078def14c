-- Entering classes one to six years on.
-- uses: cohort_snapshot graduation_cohort_year
WITH followed AS (
    SELECT pidm, census_year AS class_year, unnest(range(1, 7))::INT AS years_after
    FROM cohort_snapshot
    WHERE entering = 'Entering' AND census_year >= 2017
),
outcomes AS (
    SELECT
        class_year, years_after,
        EXISTS (
            FROM graduation_cohort_year g
            WHERE g.pidm = f.pidm AND g.census_year BETWEEN f.class_year AND f.class_year + f.years_after - 1
        ) AS graduated,
        EXISTS (
            FROM cohort_snapshot s WHERE s.pidm = f.pidm AND s.census_year = f.class_year + f.years_after
        ) AS enrolled
    FROM followed f
    WHERE class_year + years_after <= 2025
)
SELECT
    class_year, years_after,
    count(*) AS n_entered,
    count(*) FILTER (graduated) AS n_graduated,
    count(*) FILTER (enrolled AND NOT graduated) AS n_enrolled,
    count(*) FILTER (NOT enrolled AND NOT graduated) AS n_away
FROM outcomes
GROUP BY ALL
