-- The income bands on current federal applications.
-- uses: cohort_snapshot
WITH bands (name, above, through) AS (
    VALUES
        ('$0-30,000', -0.01, 30000),
        ('$30,001-48,000', 30000, 48000),
        ('$48,001-75,000', 48000, 75000),
        ('$75,001-110,000', 75000, 110000),
        ('$110,001 and more', 110000, 10000000000)
)
SELECT DISTINCT pidm, s.census_year, bands.name AS family_income_category_in_aidy
FROM cohort_snapshot s
JOIN aid_applications header USING (pidm, aidy_code)
JOIN aid_applications income USING (pidm, aidy_code, seq_no, infc_code)
LEFT JOIN bands ON income.fisap_inc > bands.above AND income.fisap_inc <= bands.through
WHERE header.record_type = 'header' AND header.curr_rec_ind = 'Y' AND header.infc_code = 'EDE'
    AND income.record_type = 'income'
