-- The twelve months of revenue up to 2026-08-01, by the client's status on that day.
-- uses: client_retention, client_visits
WITH statuses AS (
    SELECT CASE WHEN typical_gap_days IS NULL THEN 'no_rhythm'
                WHEN days_since_last > 1.5 * typical_gap_days THEN 'churned' ELSE 'active' END AS status,
           count(DISTINCT client_id) AS clients,
           ifnull(sum(service_revenue) FILTER (visit_date BETWEEN DATE '2025-08-02' AND DATE '2026-08-01'),
               0)::DECIMAL(18, 2)
               AS trailing_revenue
    FROM client_retention JOIN client_visits USING (client_id)
    GROUP BY 1
)
SELECT *, trailing_revenue / nullif(sum(trailing_revenue) OVER (), 0) AS revenue_share FROM statuses
