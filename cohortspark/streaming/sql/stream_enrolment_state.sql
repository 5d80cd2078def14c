-- The latest status per person, term and test.
SELECT
    pidm, term_code, test_kind,
    first(enrolled ORDER BY effective_date DESC, enrolled) AS enrolled,
    max(effective_date) AS effective_date,
    count(*) AS n_changes,
    count(*) FILTER (recorded_at > effective_date + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT * FROM enrolment_status)
WHERE pidm IS NOT NULL AND term_code <> '' AND test_kind <> '' AND effective_date IS NOT NULL
    AND enrolled IN ('Y', 'N')
GROUP BY ALL
