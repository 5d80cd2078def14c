-- Total and timing of fall gift aid. Whole-number arithmetic keeps the rounding exact.
-- uses: cohort_awards
WITH gifts AS (
    SELECT
        a.pidm, a.census_year, t.start_date AS term_start, a.orig_offer_amt, a.orig_offer_date,
        (a.orig_offer_amt * 100)::HUGEINT AS cents
    FROM cohort_awards a
    JOIN code_lists t ON t.list_name = 'term' AND t.code = a.period_code
    WHERE a.period_code LIKE '____30%' AND a.orig_offer_amt > 0
        AND a.ftyp_code IN ('BENE', 'GRNT', 'OTHR', 'REST', 'SCHL', 'WORK')
),
moments AS (
    SELECT
        pidm, census_year, term_start,
        sum(orig_offer_amt)::DECIMAL(22, 2) AS total,
        unnest(['first', 'last', 'weighted']) AS kind,
        unnest([10, 10, 1]) AS steps_per_month,
        unnest([
            min(orig_offer_date),
            max(orig_offer_date),
            make_timestamp(round(sum(epoch_us(orig_offer_date) * cents) // sum(cents) / 1e6)::BIGINT * 1000000)
        ]) AS moment
    FROM gifts
    GROUP BY pidm, census_year, term_start
),
distances AS (
    SELECT
        *,
        31 * 86400000000 AS month_micros,
        date_diff('month', term_start, moment) * month_micros + if(
            day(moment) = day(term_start)
                OR (moment::DATE = last_day(moment) AND term_start::DATE = last_day(term_start)),
            0,
            epoch_us(moment) - epoch_us(date_trunc('month', moment))
                - epoch_us(term_start) + epoch_us(date_trunc('month', term_start))
        ) AS micros,
        sign(micros) * ((2 * abs(micros) * steps_per_month + month_micros) // (2 * month_micros))
            / steps_per_month AS months
    FROM moments
)
SELECT
    pidm, census_year, term_start,
    total AS total_scholarships_in_season,
    max(months) FILTER (kind = 'first') AS first_offer,
    max(months) FILTER (kind = 'last') AS last_offer,
    max(months) FILTER (kind = 'weighted') AS weighted_offer
FROM distances
GROUP BY ALL
