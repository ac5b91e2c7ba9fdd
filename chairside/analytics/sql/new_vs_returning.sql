-- Each month's clients and revenue, by whether it is their first month.
-- uses: client_retention, client_visits
WITH visits AS (
    SELECT client_id, service_revenue, date_trunc('month', visit_date)::DATE AS month, first_visit >= month AS is_new
    FROM client_visits JOIN client_retention USING (client_id)
)
SELECT month, count(DISTINCT client_id) FILTER (is_new) AS new_clients,
       count(DISTINCT client_id) FILTER (NOT is_new) AS returning_clients,
       ifnull(sum(service_revenue) FILTER (is_new), 0)::DECIMAL(18, 2) AS new_revenue,
       ifnull(sum(service_revenue) FILTER (NOT is_new), 0)::DECIMAL(18, 2) AS returning_revenue
FROM visits
GROUP BY month
