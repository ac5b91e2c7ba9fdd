-- The five findings as one long table.
-- uses: yearly_revenue, cohort_retention_yearly, service_cycles, unconverted_clients, value_at_risk
SELECT 'revenue' AS section, yr::VARCHAR AS label, unnest(['service_revenue', 'total_paid']) AS metric,
       unnest([service_revenue, total_paid])::DOUBLE AS value
FROM yearly_revenue
UNION ALL
SELECT 'conversion', cohort_year::VARCHAR, unnest(['new_clients', 'pct_returned_90d']),
       unnest([new_clients, pct_returned_90d])
FROM cohort_retention_yearly
UNION ALL
SELECT 'cycles', primary_category, unnest(['visits', 'median_days_to_next', 'pct_returned_within_year']),
       unnest([visits, median_days_to_next, pct_returned_within_year])
FROM service_cycles
WHERE visits >= 40
UNION ALL
SELECT 'unconverted', 'all', unnest(['one_visit_clients', 'never_bought_service']),
       unnest([one_visit_clients, never_bought_service])
FROM unconverted_clients
UNION ALL
SELECT 'overdue', 'all', unnest(['clients_overdue', 'lifetime_value_at_risk']),
       unnest([clients_overdue, lifetime_value_at_risk])
FROM value_at_risk
