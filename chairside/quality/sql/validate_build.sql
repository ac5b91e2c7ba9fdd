-- The seven build checks with the bands of a single salon.
-- uses: client_visits, overdue_regulars, visit_categories
WITH checks (check_name, observed, low, high) AS (
    SELECT 'transaction_rows', count(*), 6000, 20000 FROM raw_transactions
    UNION ALL SELECT 'null_checkout_dates', count(*) - count(checkout_date), 0, 0 FROM raw_transactions
    UNION ALL SELECT 'total_revenue', sum(amount_paid), 700000, 2000000 FROM raw_transactions
    UNION ALL SELECT 'null_visit_clients', count(*) - count(client_id), 0, 0 FROM client_visits
    UNION ALL SELECT 'visits_below_lines', count(*), 0, (SELECT count(*) - 1 FROM raw_transactions) FROM client_visits
    UNION ALL SELECT 'outreach_rows', count(*), 1, 200 FROM overdue_regulars
    UNION ALL SELECT 'uncategorized_visits', count(*) - count(primary_category), 0, 0 FROM visit_categories
)
SELECT check_name, observed::DECIMAL(18, 2) AS observed, (observed BETWEEN low AND high) IS TRUE AS passed FROM checks
