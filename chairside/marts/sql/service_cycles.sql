-- The median gap after each category, and the return rate of visits a year old on 2026-08-01.
-- uses: next_visits
WITH counted AS (
    SELECT primary_category, count(*) AS visits, quantile_cont(days_to_next, 0.5)::DOUBLE AS median_days_to_next,
           count(*) FILTER (visit_date <= DATE '2025-08-01') AS mature,
           count(*) FILTER (visit_date <= DATE '2025-08-01' AND days_to_next <= 365) AS returned
    FROM next_visits
    GROUP BY primary_category
)
SELECT primary_category, visits, median_days_to_next,
       ((2000 * returned + mature) // nullif(2 * mature, 0)) / 10 AS pct_returned_within_year
FROM counted
