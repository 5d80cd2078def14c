-- Uses of codes that are not listed.
SELECT table_name, column_name, code, count(*) AS n_uses
FROM (
    SELECT 'census', 'admit_term', 'term', admit_term FROM census
    UNION ALL SELECT 'census', 'program_key', 'program', program_key FROM census
    UNION ALL SELECT 'aid_awards', 'period_code', 'term', period_code FROM aid_awards
    UNION ALL SELECT 'aid_awards', 'fund_code', 'fund', fund_code FROM aid_awards
    UNION ALL SELECT 'term_gpa', 'term_code', 'term', term_code FROM term_gpa
    UNION ALL SELECT 'registrations', 'term_code', 'term', term_code FROM registrations
    UNION ALL SELECT 'student_codes', 'term_code', 'term', term_code FROM student_codes
    UNION ALL SELECT 'student_codes', 'code', 'validation', code FROM student_codes WHERE record_type = 'validation'
    UNION ALL SELECT 'persons', 'natn_code_legal', 'nation', natn_code_legal FROM persons
    UNION ALL SELECT 'persons', 'stat_code', 'state', unnest([a.stat_code FOR a IN addresses]) FROM persons
) AS used (table_name, column_name, list_name, code)
ANTI JOIN code_lists USING (list_name, code)
WHERE code <> ''
GROUP BY ALL
