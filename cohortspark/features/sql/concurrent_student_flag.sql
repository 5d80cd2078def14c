-- Persons ever declared concurrent high-school students.
SELECT DISTINCT pidm, 1 AS advantage
FROM student_codes
WHERE pidm IS NOT NULL AND record_type = 'student_type' AND code = '7'
