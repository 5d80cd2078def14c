-- The degree-seeking students of each fall census.
SELECT DISTINCT
    p.pidm,
    c.census_year,
    c.id,
    if(left(c.admit_term, 5) = concat(c.census_year, '3'), 'Entering', 'Returning') AS entering,
    printf('%02d%02d', c.census_year % 100, (c.census_year + 1) % 100) AS aidy_code,
    nullif(major.descr, '') AS program,
    fall.start_date AS fall_start,
    if(c.levl NOT IN ('', 'NA'), c.levl, NULL) AS levl,
    if(c.campus NOT IN ('', 'NA'), c.campus, NULL) AS campus,
    nullif(c.admit_code, 'NA') AS admit_code,
    nullif(c.classification, '') AS classification,
    nullif(c.admit_term, '') AS admit_term,
    c.credit_hrs
FROM census c
JOIN persons p ON p.id = nullif(c.id, '')
JOIN code_lists fall ON fall.list_name = 'term' AND fall.code = concat(c.census_year, '30')
LEFT JOIN code_lists major ON major.list_name = 'program' AND major.code = nullif(c.program_key, '')
WHERE c.admit_code NOT IN ('', 'C', 'DE', 'N')
