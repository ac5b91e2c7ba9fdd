-- The three features that clients are segmented by.
-- uses: client_retention
SELECT client_id, ln(1 + greatest(days_since_last, 0)) AS recency, ln(n_visits) AS frequency,
       ln(1 + greatest(ifnull(lifetime_revenue, 0), 0)) AS spend
FROM client_retention
