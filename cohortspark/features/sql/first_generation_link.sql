-- Each person's distinct first-generation answers.
-- uses: linked_contacts
SELECT p.pidm, if(c.answer = 'Yes', 1, 0) AS first_generation, count(c.pidm) AS n_contacts
FROM persons p
LEFT JOIN linked_contacts c ON c.pidm = p.pidm
GROUP BY ALL
