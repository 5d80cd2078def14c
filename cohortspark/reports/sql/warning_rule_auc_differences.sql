-- Paired ROC-AUC differences of three warning rules, with DeLong's standard errors from midranks.
-- uses: model_datasets
WITH rules(rule_no, model) AS (
    VALUES (1, 'gpa_rule'), (2, 'school_gpa_rule'), (3, 'course_load_rule')
), cases AS (
    SELECT dataset, pidm, census_year, retained, rule_no, model,
           -[term_cum_gpa_same_level, hs_gpa, credit_hrs][rule_no] AS risk
    FROM model_datasets, rules
), below AS (
    -- The midrank among all rows, less that within the own class, counts the less risky rows of the other class.
    SELECT *, (rank() OVER everyone + count(*) OVER everyone - rank() OVER alike - count(*) OVER alike) / 2 / nullif(
        count(*) OVER (PARTITION BY dataset, model) - count(*) OVER (PARTITION BY dataset, model, retained), 0
    ) AS share
    FROM cases
    WINDOW everyone AS (PARTITION BY dataset, model ORDER BY risk NULLS FIRST),
           alike AS (PARTITION BY dataset, model, retained ORDER BY risk NULLS FIRST)
), placed AS (
    SELECT *, if(retained = 0, share, 1 - share) AS placement FROM below
), classes AS (
    SELECT dataset, a.model AS model_a, b.model AS model_b, retained, count(*) AS n,
           avg(a.placement) AS mean_a, var_samp(a.placement) AS variance_a,
           avg(b.placement) AS mean_b, var_samp(b.placement) AS variance_b,
           var_samp(a.placement - b.placement) AS variance_between
    FROM placed a JOIN placed b USING (dataset, pidm, census_year, retained)
    WHERE a.rule_no < b.rule_no
    GROUP BY ALL
), sizes AS (
    SELECT dataset, model_a, model_b, sum(n)::BIGINT AS n_test, sum(n * (1 - retained))::BIGINT AS n_test_leavers
    FROM classes GROUP BY ALL
), figures AS (
    SELECT dataset, model_a, model_b,
           arg_min(mean_a, retained) AS auc_a, sqrt(sum(variance_a / n)) AS se_a,
           arg_min(mean_b, retained) AS auc_b, sqrt(sum(variance_b / n)) AS se_b,
           arg_min(mean_a - mean_b, retained) AS difference, sqrt(sum(variance_between / n)) AS se_difference
    FROM classes WHERE n >= 2
    GROUP BY ALL HAVING count(*) = 2
)
SELECT *, difference - 1.96 * se_difference AS low, difference + 1.96 * se_difference AS high
FROM sizes LEFT JOIN figures USING (dataset, model_a, model_b)
