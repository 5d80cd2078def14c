-- The contacts whose number, read as text, is a person's.
SELECT p.pidm, nullif(c.first_generation_student, '') AS answer
FROM contacts c
JOIN persons p ON p.pidm = TRY_CAST(trim(c.banner_id, ' ') AS BIGINT)
WHERE regexp_full_match(c.banner_id, ' *[0-9]+ *')
