-- The 90-day return rate per quarter, of clients whose window has elapsed on 2026-08-01.
-- uses: first_visit_returns
SELECT date_trunc('quarter', first_visit)::DATE AS cohort_quarter, count(*) AS new_clients,
       ((2000 * sum(returned_90d) + count(*)) // (2 * count(*))) / 10 AS pct_returned_90d
FROM first_visit_returns
WHERE first_visit <= DATE '2026-05-03'
GROUP BY ALL
