-- Fall aid offers per month and fund type.
SELECT
    date_trunc('month', a.orig_offer_date)::DATE AS offer_month,
    nullif(f.ftyp_code, '') AS ftyp_code,
    count(*) AS n_offers,
    sum(a.orig_offer_amt)::DECIMAL(22, 2) AS total_offered
FROM aid_awards a
LEFT JOIN code_lists f ON f.list_name = 'fund' AND f.code = nullif(a.fund_code, '')
WHERE a.orig_offer_amt > 0 AND a.orig_offer_date IS NOT NULL AND a.period_code LIKE '____3%'
GROUP BY ALL
