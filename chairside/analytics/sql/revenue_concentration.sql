-- The Pareto curve of lifetime revenue.
-- uses: client_retention
WITH clients AS (SELECT client_id, ifnull(lifetime_revenue, 0)::DECIMAL(18, 2) AS revenue FROM client_retention)
SELECT client_id, revenue, row_number() OVER ranked AS revenue_rank, revenue_rank / count(*) OVER () AS client_share,
       sum(revenue) OVER ranked / nullif(sum(revenue) OVER (), 0) AS cumulative_share,
       CASE WHEN revenue_rank <= 10 THEN 'top_10' WHEN revenue_rank <= 20 THEN 'top_20' ELSE 'rest' END AS tier
FROM clients
WINDOW ranked AS (ORDER BY revenue DESC, client_id)
