-- Every point of the GPA rule's ROC and precision-recall curves.
-- uses: gpa_cases
SELECT DISTINCT
    gpa AS cutoff,
    count(*) FILTER (leaver) OVER (ORDER BY gpa) AS tp,
    count(*) FILTER (NOT leaver) OVER (ORDER BY gpa) AS fp,
    tp / nullif(count(*) FILTER (leaver) OVER (), 0) AS recall,
    fp / nullif(count(*) FILTER (NOT leaver) OVER (), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision_value
FROM gpa_cases
