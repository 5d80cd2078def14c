-- Student-years with several versions of a feature.
-- uses: cohort_snapshot linked_contacts family_income_band gift_aid_offer_profile
SELECT pidm, census_year, cause, count(*) AS n_versions
FROM (
    SELECT pidm, census_year, 'first_generation' AS cause
    FROM cohort_snapshot
    JOIN (SELECT DISTINCT * FROM linked_contacts) USING (pidm)
    UNION ALL
    SELECT pidm, census_year, 'income_band' FROM family_income_band
    UNION ALL
    SELECT pidm, census_year, 'term_start' FROM gift_aid_offer_profile
)
GROUP BY ALL
HAVING count(*) > 1
