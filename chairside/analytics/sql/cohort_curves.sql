-- Monthly cohorts' return rates at each horizon that has elapsed on 2026-08-01.
-- uses: client_retention, client_visits
SELECT date_trunc('month', first_visit)::DATE AS cohort_month, horizon::BIGINT AS horizon_days,
       count(DISTINCT client_id) AS clients,
       count(DISTINCT client_id) FILTER (visit_date - first_visit BETWEEN 1 AND horizon) AS returned,
       ((2000 * returned + clients) // (2 * clients)) / 10 AS pct_returned
FROM (SELECT client_id, first_visit, unnest([30, 60, 90]) AS horizon FROM client_retention)
JOIN client_visits USING (client_id)
WHERE DATE '2026-08-01' - first_visit >= horizon
GROUP BY 1, 2
