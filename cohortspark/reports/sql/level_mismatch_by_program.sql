-- Where returning students' grades are booked at another level.
-- uses: cohort_grades returning_without_gpa
SELECT
    program, levl, nullif(levl_code, '') AS levl_code,
    count(DISTINCT (pidm, census_year)) AS n_student_years,
    count(DISTINCT pidm) AS n_students
FROM cohort_grades
SEMI JOIN returning_without_gpa USING (pidm, census_year)
WHERE since_admission
GROUP BY ALL
