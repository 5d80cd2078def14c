-- Of all the classes that a person has evidence for, the one of highest precedence.
WITH classes (precedence, name, reported_codes, system_code) AS (
    VALUES
        (1, 'Non U.S. Citizen', ['N'], NULL),
        (2, 'Hispanic', ['H', 'L'], 'H'),
        (3, 'American Indian/Alaska Native', ['AI', 'I'], 'AI'),
        (4, 'Asian', ['A', 'AS'], 'AS'),
        (5, 'Hawaiian/Pacific Islander', ['HI', 'P'], NULL),
        (6, 'Black/African American', ['B', 'F'], 'B'),
        (7, 'Two or more races', ['M'], NULL),
        (8, 'White', ['W'], 'W')
),
recoded AS (
    SELECT *, coalesce(
        MAP {'A': 'AS', 'F': 'B', 'HI': 'X', 'I': 'AI', 'L': 'H', 'P': 'AS', 'R': 'X', 'V': 'AS'}[ethn_rc],
        nullif(ethn_rc, ''),
        'U'
    ) AS derived_race
    FROM persons
)
SELECT pidm, derived_race, arg_min(name, precedence) AS ipeds_race
FROM recoded
LEFT JOIN classes
    ON list_contains(reported_codes, ethn_c)
    OR (precedence = 1 AND citz_code IN ('EN', 'N', 'PP'))
    OR (precedence = 2 AND ethn_hd = 'Hispanic')
    OR (coalesce(ethn_c, '') IN ('', 'U') AND system_code = derived_race
        AND (precedence <> 2 OR ethn_hd = 'Unknown'))
GROUP BY ALL
