-- The size and value of the outreach list.
-- uses: overdue_regulars
SELECT count(*) AS clients_overdue, sum(lifetime_revenue)::DECIMAL(18, 0) AS lifetime_value_at_risk
FROM overdue_regulars
