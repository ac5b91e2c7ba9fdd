-- Visits and revenue per month and category.
-- uses: visit_categories
SELECT date_trunc('month', visit_date)::DATE AS month, primary_category, count(*) AS visits,
       round(sum(revenue))::DECIMAL(18, 0) AS revenue
FROM visit_categories
GROUP BY ALL
