-- The new clients that the return model is judged on, with their true outcome.
-- uses: first_visit_returns
SELECT * FROM first_visit_returns WHERE first_visit BETWEEN DATE '2025-08-01' AND DATE '2026-05-03'
