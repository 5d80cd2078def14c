-- The low-GPA rule per year and cutoff; the ROC-AUC comes from the stayers' sum of mid-ranks.
-- uses: gpa_cases
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY census_year ORDER BY gpa)
            + (count(*) OVER (PARTITION BY census_year, gpa) - 1) / 2 AS mid_rank
    FROM gpa_cases
),
counted AS (
    SELECT
        census_year, cutoff,
        count(*) FILTER (gpa < cutoff AND leaver) AS tp,
        count(*) FILTER (gpa < cutoff AND NOT leaver) AS fp,
        count(*) FILTER (gpa >= cutoff AND leaver) AS fn,
        count(*) FILTER (gpa >= cutoff AND NOT leaver) AS tn,
        sum(mid_rank) FILTER (NOT leaver) AS stayer_ranks
    FROM (SELECT *, unnest([2.0, 2.5, 3.0]) AS cutoff FROM ranked)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (stayer_ranks),
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    tp / nullif(tp + fp, 0) AS precision_value,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    (stayer_ranks - (fp + tn) * (fp + tn + 1) / 2) / nullif((fp + tn) * (tp + fn), 0) AS roc_auc
FROM counted
