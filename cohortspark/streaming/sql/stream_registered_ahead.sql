-- Students signed up for the falls of 2018 to 2025.
-- uses: signed_up_by_deadline
SELECT * FROM signed_up_by_deadline WHERE left(term_code, 4) BETWEEN '2018' AND '2025'
