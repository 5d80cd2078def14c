-- Enrolment 90 days before each term and at its start.
-- uses: status_changes
WITH asked AS (
    SELECT DISTINCT e.pidm, e.term_code, t.start_date, t.start_date - INTERVAL 90 DAYS AS early_date
    FROM enrolment_status e
    JOIN code_lists t ON t.list_name = 'term' AND t.code = nullif(e.term_code, '')
    WHERE e.pidm IS NOT NULL AND t.start_date IS NOT NULL
),
standing AS (
    SELECT
        *,
        effective_date <= early_date AND early_date < replaced_at AS stood_early,
        effective_date <= start_date AND start_date < replaced_at AS stood_at_start
    FROM asked
    LEFT JOIN status_changes USING (pidm, term_code)
)
SELECT
    pidm, term_code,
    coalesce(max(enrolled) FILTER (test_kind = 'plain' AND stood_early), 'N') AS plain_90_days_before,
    coalesce(max(enrolled) FILTER (test_kind = 'plain' AND stood_at_start), 'N') AS plain_at_start,
    coalesce(max(enrolled) FILTER (test_kind = 'flagged' AND stood_at_start), 'N') AS flagged_at_start
FROM standing
GROUP BY ALL
