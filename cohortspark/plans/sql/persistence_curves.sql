-- Kaplan-Meier and Aalen-Johansen estimates for the first runs, with standard errors by the delta method.
-- uses: first_run_life_tables
WITH rates AS (
    SELECT *, n_left / n_at_risk AS leaves, n_graduated / n_at_risk AS finishes,
           (n_at_risk - n_left - n_graduated) / n_at_risk AS stays
    FROM first_run_life_tables
), reached AS (
    SELECT *, coalesce(product(stays) OVER (
        PARTITION BY trait, value ORDER BY semester_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS reach
    FROM rates
), curves AS (
    SELECT *, reach * stays AS ongoing,
           sum(reach * leaves) OVER so_far AS gone, sum(reach * finishes) OVER so_far AS done
    FROM reached WINDOW so_far AS (PARTITION BY trait, value ORDER BY semester_no)
), variances AS (
    SELECT c.*, if(e.stays = 0, 0, (e.leaves + e.finishes) / e.stays / e.n_at_risk) AS of_ongoing,
           if(e.stays = 0, 0, (c.gone - e.gone) / e.stays) AS gone_later,
           if(e.stays = 0, 0, (c.done - e.done) / e.stays) AS done_later,
           (e.leaves * e.finishes * e.reach ** 2 + e.leaves * e.stays * (e.reach - gone_later) ** 2
               + e.finishes * e.stays * gone_later ** 2) / e.n_at_risk AS of_gone,
           (e.leaves * e.finishes * e.reach ** 2 + e.finishes * e.stays * (e.reach - done_later) ** 2
               + e.leaves * e.stays * done_later ** 2) / e.n_at_risk AS of_done
    FROM curves c
    JOIN curves e ON e.trait = c.trait AND e.value IS NOT DISTINCT FROM c.value AND e.semester_no <= c.semester_no
)
SELECT trait, value, semester_no, n_at_risk, n_left, n_graduated,
       min(ongoing) AS ongoing, min(ongoing) * sqrt(sum(of_ongoing)) AS se_ongoing,
       min(gone) AS "left", sqrt(sum(of_gone)) AS se_left, min(done) AS graduated, sqrt(sum(of_done)) AS se_graduated
FROM variances
GROUP BY ALL
