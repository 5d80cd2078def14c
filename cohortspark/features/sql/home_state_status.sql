-- Where each person's permanent address lies.
WITH homes AS (
    SELECT pidm, [a FOR a IN addresses IF a.atyp = 'PR'][1] AS home FROM persons
),
us_states AS (
    SELECT code
    FROM code_lists
    WHERE list_name = 'state' AND list_contains(regexp_split_to_array(
        'AA AE AK AL AP AR AS AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO
         MP MS MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UT VA VI VT WA WI WV WY', '\s+'), code)
)
SELECT
    pidm,
    nullif(home.stat_code, '') AS stat_code,
    nullif(home.natn_code, '') AS natn_code,
    CASE
        WHEN home.stat_code = 'OK' THEN 'In-State'
        WHEN us_states.code IS NOT NULL THEN 'Out-of-State'
        WHEN home.stat_code <> '' OR home.natn_code NOT IN ('', 'US') THEN 'Outside US'
    END AS state_status
FROM homes
LEFT JOIN us_states ON us_states.code = home.stat_code
