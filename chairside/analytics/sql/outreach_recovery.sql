-- Contacted clients who came back within 56 days, for contacts that old on 2026-08-01.
-- uses: client_visits
WITH attempts AS (
    SELECT client_id, date_trunc('month', contacted_at)::DATE AS month, min(contacted_at)::DATE AS day
    FROM outreach_contacts
    WHERE client_id IS NOT NULL AND contacted_at::DATE <= DATE '2026-06-06'
    GROUP BY ALL
), outcomes AS (
    SELECT DISTINCT ON (a.client_id, month) month, visit_date, service_revenue
    FROM attempts AS a LEFT JOIN client_visits AS v ON v.client_id = a.client_id AND visit_date - day BETWEEN 1 AND 56
    ORDER BY visit_date
)
SELECT month, count(*) AS contacted, count(visit_date) AS recovered, recovered / contacted AS recovery_rate,
       ifnull(sum(service_revenue), 0)::DECIMAL(18, 2) AS recovered_revenue
FROM outcomes
GROUP BY month
