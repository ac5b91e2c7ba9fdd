-- The 90-day return rate by the stylist of the first visit, on 2026-08-01.
-- uses: first_visit_returns, client_visits
SELECT stylist_id, count(*) AS new_clients, sum(returned_90d)::BIGINT AS returned, avg(returned_90d) AS return_rate
FROM first_visit_returns JOIN client_visits USING (client_id)
WHERE visit_date = first_visit AND first_visit <= DATE '2026-05-03' AND stylist_id IS NOT NULL
GROUP BY stylist_id
