-- The GPA of each student-year over three sets of grades, rounded exactly in whole thousandths.
-- uses: cohort_grades
WITH scoped AS (
    SELECT 'same_level' AS scope, * FROM cohort_grades WHERE before_fall AND levl_code = levl
    UNION ALL
    SELECT 'undergraduate', * FROM cohort_grades WHERE before_fall AND levl_code = 'UG'
    UNION ALL
    SELECT 'since_admission', * FROM cohort_grades WHERE since_admission
),
totals AS (
    SELECT
        scope, pidm, census_year,
        (sum(quality_points) * 1000)::HUGEINT AS points,
        (sum(gpa_hours) * 1000)::HUGEINT AS hrs
    FROM scoped
    GROUP BY ALL
)
SELECT
    scope, pidm, census_year,
    (if(hrs = 0, 0, sign(points * hrs) * ((2000 * abs(points) + abs(hrs)) // (2 * abs(hrs))))::DECIMAL(22, 0)
        * 0.001)::DECIMAL(22, 3) AS gpa
FROM totals
