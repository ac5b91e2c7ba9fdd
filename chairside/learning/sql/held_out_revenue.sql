-- Each client known on 2025-08-01, with their revenue in the year before and the year after.
-- uses: client_visits
SELECT client_id,
       ifnull(sum(service_revenue) FILTER (days BETWEEN -364 AND 0), 0)::DECIMAL(18, 2) AS past_revenue,
       ifnull(sum(service_revenue) FILTER (days BETWEEN 1 AND 365), 0)::DECIMAL(18, 2) AS actual_revenue
FROM (SELECT *, visit_date - DATE '2025-08-01' AS days FROM client_visits)
GROUP BY client_id
HAVING min(days) <= 0
