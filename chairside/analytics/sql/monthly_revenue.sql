-- Visits, service revenue and tips per month.
-- uses: service_lines
SELECT date_trunc('month', visit_date)::DATE AS month, count(DISTINCT (client_id, visit_date::DATE)) AS visits,
       round(sum(price))::DECIMAL(18, 0) AS service_revenue, round(sum(tip))::DECIMAL(18, 0) AS tips
FROM service_lines
GROUP BY ALL
