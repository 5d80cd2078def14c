-- High-school records with the number in their GPA text, unless that is a GED score.
SELECT
    *,
    if(sbgi_code = '10000A', 1, 0) AS ged_flag,
    if(
        ged_flag = 0 AND regexp_full_match(gpa, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'),
        TRY_CAST(trim(gpa, ' ') AS DOUBLE),
        NULL
    ) AS gpa_value,
    if(gpa_value BETWEEN 0.5 AND 6, 1, 0) AS valid_flag,
    if(gpa_value NOT BETWEEN 0.5 AND 6 AND sbgi_code <> '', 1, 0) AS invalid_gpa_flag
FROM school_records
