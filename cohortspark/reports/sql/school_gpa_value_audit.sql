-- Unusable GPA texts by problem.
-- uses: parsed_school_records
SELECT
    CASE
        WHEN ged_flag = 1 THEN 'ged_score'
        WHEN gpa_value < 0.5 THEN 'too_low'
        WHEN gpa_value > 6 THEN 'too_high'
        ELSE coalesce(MAP {'': 'blank', '---': 'dashes'}[gpa_text], 'not_a_number')
    END AS problem,
    gpa_text,
    count(*) AS n_rows,
    count(DISTINCT pidm) AS n_persons
FROM (SELECT *, coalesce(trim(gpa, ' '), '') AS gpa_text FROM parsed_school_records WHERE valid_flag = 0)
GROUP BY ALL
