-- Log-rank tests of leaving: each kind of new student against all others.
-- uses: first_run_life_tables
WITH sums AS (
    SELECT own.trait, own.value, max(own.n_at_risk) AS n_students, sum(own.n_left)::BIGINT AS n_observed,
           sum(everyone.n_left * own.n_at_risk / everyone.n_at_risk) AS n_expected,
           nullif(sum(
               own.n_at_risk / everyone.n_at_risk * (1 - own.n_at_risk / everyone.n_at_risk)
               * everyone.n_left * (everyone.n_at_risk - everyone.n_left) / nullif(everyone.n_at_risk - 1, 0)
           ), 0) AS spread
    FROM first_run_life_tables own JOIN first_run_life_tables everyone USING (semester_no)
    WHERE own.trait != 'everyone' AND everyone.trait = 'everyone'
    GROUP BY ALL
)
SELECT * EXCLUDE (spread), exp((n_observed - n_expected) / spread) AS hazard_ratio,
       (n_observed - n_expected) / sqrt(spread) AS z
FROM sums
