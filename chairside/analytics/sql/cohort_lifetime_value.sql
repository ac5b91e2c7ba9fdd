-- Lifetime service revenue by month of first visit.
-- uses: client_retention
SELECT date_trunc('month', first_visit)::DATE AS cohort_month, count(*) AS clients,
       sum(ifnull(lifetime_revenue, 0))::DECIMAL(18, 2) AS total_revenue,
       avg(ifnull(lifetime_revenue, 0)) AS mean_revenue,
       quantile_cont(ifnull(lifetime_revenue, 0)::DOUBLE, 0.5) AS median_revenue
FROM client_retention
GROUP BY ALL
