-- The usable rows of the status log, each with the time until which it stands. N wins ties.
SELECT
    pidm, term_code, test_kind, enrolled, effective_date,
    lead(effective_date, 1, 'infinity') OVER (
        PARTITION BY pidm, term_code, test_kind ORDER BY effective_date, enrolled DESC
    ) AS replaced_at
FROM enrolment_status
WHERE effective_date IS NOT NULL AND enrolled IN ('Y', 'N')
