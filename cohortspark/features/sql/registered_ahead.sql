-- Students signed up for fall 2025.
-- uses: signed_up_by_deadline
SELECT * FROM signed_up_by_deadline WHERE starts_with(term_code, '20253')
