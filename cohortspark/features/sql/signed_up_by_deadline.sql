-- Persons and fall terms with a passed check and proper enrolment on May 21 of the term's year.
-- uses: status_changes
WITH checks AS (
    SELECT DISTINCT c.pidm, c.term_code, TRY_CAST(concat(left(c.term_code, 4), '-05-21') AS TIMESTAMP) AS deadline
    FROM student_codes c
    JOIN code_lists v ON v.list_name = 'validation' AND v.code = nullif(c.code, '')
    WHERE c.record_type = 'validation' AND v.active_ind = 'Y' AND v.valid_status = 'Y'
        AND regexp_matches(c.term_code, '^[0-9]{4}3')
)
SELECT pidm, term_code
FROM checks
JOIN status_changes USING (pidm, term_code)
WHERE effective_date <= deadline AND deadline < replaced_at AND enrolled = 'Y'
GROUP BY ALL
HAVING count(*) FILTER (test_kind = 'plain') = 1 AND count(*) FILTER (test_kind = 'flagged') = 0
