-- The monthly share of visits with an add-on.
-- uses: service_lines
SELECT date_trunc('month', visit_date)::DATE AS month, count(DISTINCT (client_id, visit_date::DATE)) AS visits,
       count(DISTINCT (client_id, visit_date::DATE)) FILTER (transaction_type = 'Service Add-on') AS addon_visits,
       addon_visits / visits AS attachment_rate
FROM service_lines
GROUP BY 1
