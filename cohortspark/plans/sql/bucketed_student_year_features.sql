-- How the histories are stored changes no feature.
-- uses: student_year_features
SELECT * FROM student_year_features
